"""Predefined queries. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Reports can also read sales, customers, the forecast and the stock plan from a pipeline run's output store.
Queries that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module's ``*_sql`` counterpart computes the same results in plain DuckDB SQL,
as a reference implementation for the tests.
"""
