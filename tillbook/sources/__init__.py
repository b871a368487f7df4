"""I/O for delivered CSV files, Parquet tables, the warehouse and the shared scratch directory."""
