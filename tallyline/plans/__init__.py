"""Batch jobs, grouped by subject area.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables, and returns a DataFrame.
A job that writes tables also takes ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each job's DataFrame transformations are defined alongside it.
"""
