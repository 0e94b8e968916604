"""Schemas and Parquet and CSV readers for the shop's source tables."""
