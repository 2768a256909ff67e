"""Dimension tables and the rules that route changes into them."""
