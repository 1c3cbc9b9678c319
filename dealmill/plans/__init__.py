"""Batch jobs.

Every job is a function that takes ``(spark, source, ...)`` and returns a DataFrame. ``source`` is the location of its
input tables. Jobs that write also take ``output``; if it is omitted, they write to scratch space as a dry run.
Each package's ``sql`` module defines equivalent DuckDB queries, which the tests compare with the job results.
"""
