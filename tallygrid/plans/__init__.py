"""Predefined jobs: each takes `(spark, data_dir)` and returns a DataFrame.

A job applies the library's operators to a directory of input tables with its scheduled
parameters. Jobs that write tables also take `out_dir`; if it is omitted, each run writes to a new
directory under `spark.checkpoint.dir`.

Each job module has a companion `_sql` module with simple, unoptimised reference implementations
in DuckDB SQL. The tests compare job output against them.
"""
