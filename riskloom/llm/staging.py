"""Intermediate Parquet tables in new directories under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame

from riskloom.storage import bucketed, releasing_shuffles, new_work_path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back."""
    spark = df.sparkSession
    path = new_work_path(spark, purpose)
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int, purpose: str
) -> DataFrame:
    """Materialize ``df`` as a bucketed table, so joining or grouping by ``key`` does not shuffle it."""
    return bucketed(df.sparkSession, [df], key, num_buckets, purpose)
