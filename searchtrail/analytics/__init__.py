"""Exact (non-approximate) reports on searches, documents, sessions and log quality."""
