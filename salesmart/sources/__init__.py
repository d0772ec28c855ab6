"""Readers for CSV, Parquet and streaming sources with explicit schemas."""
