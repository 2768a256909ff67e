"""Audits of input data quality, ordering and key distribution."""
