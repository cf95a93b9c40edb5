"""Table definitions and I/O for Parquet, the table store, CSV and databases."""
