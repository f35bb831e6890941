"""Readers for input tables, CSV files, the raw zone and the processed month folders."""
