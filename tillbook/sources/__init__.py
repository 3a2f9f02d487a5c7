"""Readers for the shop's source data: CSV files, Parquet exports and raw sales records."""
