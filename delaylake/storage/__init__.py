"""Storage for data and models: the lake's Parquet tables and shared scratch space."""
