"""Data sources: Parquet inputs, incoming text files and literal values."""
