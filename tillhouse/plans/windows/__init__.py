"""Windowed aggregation layer: traffic, user and trade metrics over short tumbling windows."""
