"""Algorithms on document and query graphs built from open events, implemented with joins and aggregations."""
