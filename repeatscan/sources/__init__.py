"""Schemas, readers, loaders and data quality checks for the twelve source tables."""
