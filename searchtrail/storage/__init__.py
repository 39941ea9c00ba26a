"""Storage layer: scratch tables, day-partitioned tables, atomically updated stores and text reports."""
