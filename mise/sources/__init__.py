"""Readers and writers: JSON dumps, dated Parquet snapshots, CSV reports and logs."""
