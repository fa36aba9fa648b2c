"""Batch jobs that transform raw inputs into a result table.

Every job takes `(spark, source)` and returns a DataFrame. Jobs that write auxiliary tables, such
as quarantined records, models and summaries, also take an `output` directory.
"""
