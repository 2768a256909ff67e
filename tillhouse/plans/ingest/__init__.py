"""Warehouse ingestion jobs: feeds, cleaning, archives and mirrors."""
