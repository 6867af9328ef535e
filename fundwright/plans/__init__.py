"""Built-in queries. Each is a function of `(spark, source_dir)` that returns a DataFrame.

`source_dir` contains the raw datasets. Queries that also write output, such as quarantined rows or a
report, write to `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `.sql` files next to each package's `queries.py` are independent reference implementations.
"""
