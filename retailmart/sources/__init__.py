"""Readers for the retailers' tables in Parquet folders and databases, with declared schemas."""
