"""Storage layer: input files, date-partitioned folders, keyed tables and scratch space."""
