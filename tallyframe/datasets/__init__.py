"""Schemas and cleaning rules for the census, sales and audit datasets."""
