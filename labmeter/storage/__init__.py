"""Intermediate results and small state tables, stored as Parquet on the cluster's shared storage."""
