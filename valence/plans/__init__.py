"""Built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent DuckDB
queries, which the tests use to validate the job results.
"""
