"""Readers: Parquet tables by name, headerless CSV ratings, yearly name files, staged JSON and JDBC."""
