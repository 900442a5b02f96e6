"""Readers for the order tables, CSV files and raw catalog update feeds."""
