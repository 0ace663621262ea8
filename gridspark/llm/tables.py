"""Read tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``embeddings`` or ``benchmark`` from a Parquet file or directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
