"""Incremental jobs.

Every job is a function of `(spark, source, output)`. It processes all available input, stops, and
returns the current result. Rerunning it with the same `output` resumes from its checkpoint.
"""
