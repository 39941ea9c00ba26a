"""Approximate analytics using fixed-size sketches and sampling."""
