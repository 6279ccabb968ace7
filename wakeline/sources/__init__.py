"""I/O for Parquet tables, incoming CSV files, CSV exports and versioned output directories."""
