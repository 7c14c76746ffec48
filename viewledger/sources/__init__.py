"""Readers and writers for landed JSON, raw CSV directories, Parquet inputs and catalog tables."""
