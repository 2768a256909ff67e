"""Builders for scalar Spark SQL expressions.

Each helper takes a SQL expression string, usually just a column name, and returns an expression
string. Helpers can therefore be nested and used in ``selectExpr``, ``where``, ``F.expr`` and
``spark.sql``. All of them compile to built-in functions; none uses a Python UDF.
"""
