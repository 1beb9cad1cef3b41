"""Output storage: the shared workspace, published CSV files and versioned Parquet tables."""
