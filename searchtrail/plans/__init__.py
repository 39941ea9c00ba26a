"""End-to-end batch jobs that validate their arguments, compute results and write reports or tables."""
