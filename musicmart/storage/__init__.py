"""Storage layer: Parquet and CSV tables, the warehouse, the run log and shared scratch space."""
