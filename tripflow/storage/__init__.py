"""Storage layer: Parquet stages, partitioned tables, catalog tables, CSV exports and scratch space."""
