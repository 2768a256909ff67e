"""Batch reports on trade, traffic and customers."""
