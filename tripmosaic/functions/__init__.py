"""Row-level and aggregate Spark SQL expressions.

Expressions are plain strings, so they are easy to compose and work with ``selectExpr``, ``where`` and
``expr`` on both batch and streaming DataFrames.
"""
