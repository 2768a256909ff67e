"""Search phrase tokenization and keyword counts."""
