"""Readers for the warehouse's inputs: two message topics, routing rules, word lists and dimension tables."""
