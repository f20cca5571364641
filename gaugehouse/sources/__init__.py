"""Readers and writers for Parquet folders, the landing zone and relational databases."""
