"""Batch jobs. Each is a function of ``(spark, data_dir)`` that returns its result as a DataFrame.

Jobs that write tables also take an ``output_dir``; by default they write under
``spark.checkpoint.dir``. The ``sql`` directory has DuckDB SQL equivalents of the exact
(non-approximate) jobs.
"""
