"""Warehouse jobs and reports, organized by layer and subject area.

Each module contains the DataFrame transformations, the streaming job that keeps the result
up to date, and an entry point taking ``(spark, data_dir)`` that runs it once over a directory.
An accompanying ``<name>.sql`` file provides the equivalent reference query for the tests.
"""
