"""Input sources for logs and targets: text directories, delivered files and Parquet tables."""
