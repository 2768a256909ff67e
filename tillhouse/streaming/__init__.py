"""Restartable streaming jobs and helpers that keep their results exact with late-arriving data."""
