"""Runnable jobs and queries, one package per subject area.

Each is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that write files also take
an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. The accompanying
`.sql` files are equivalent DuckDB queries, and the tests compare the two results.
"""
