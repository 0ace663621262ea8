"""Query entry points: each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write never modify the data directory. They write to ``warehouse_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``; reusing the same one resumes or reruns the job.
Each module has a ``<module>_sql`` counterpart with the DuckDB reference queries used by the tests.
"""
