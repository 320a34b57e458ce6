"""Readers for lab tables stored in Parquet, a catalog, SQL databases and CSV."""
