"""Predefined analyses and jobs over a data directory. Each takes ``(spark, data_dir)``.

Queries that write tables also accept an ``output_dir``. If it is omitted, the tables are written to the
shared scratch space and kept until the Spark application ends.
"""
