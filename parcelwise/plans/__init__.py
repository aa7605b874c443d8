"""Spark jobs. Each public `(spark, data_dir)` function reads its inputs from `data_dir` and returns a DataFrame."""
