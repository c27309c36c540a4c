"""A Parquet table with one row per key and idempotent batch merges."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from riskloom import storage


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored under ``<path>/rows``. Concurrent writers are not supported.

    ``day`` names a date partition column, whose value must never change for a given key. When it
    is set, a merge reads and rewrites only the partitions present in the batch.
    """

    path: str
    schema: str
    key: str
    day: str | None = None

    @property
    def _rows(self) -> str:
        return f"{self.path}/rows"

    @property
    def _staged(self) -> str:
        return f"{self.path}/staged"

    @property
    def _state(self) -> str:
        return f"{self.path}/merge_state"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, which is empty before the first write."""
        storage.make_folder(spark, self._rows)
        return spark.read.schema(self.schema).parquet(self._rows)

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch by key. Batch rows that share a key are assumed to be exact duplicates.

        The merged partitions are fully staged before any existing file is replaced. If a merge is
        interrupted, the next one first completes it from the staged data, so no stored row is lost.
        """
        spark = batch_df.sparkSession
        self._recover(spark)
        deduped_df = batch_df.dropDuplicates([self.key])
        if not storage.exists(spark, self._rows):
            self._write(deduped_df)
            return
        with storage.cached(batch_df):
            partition_filter, _ = self._reach(batch_df)
            unchanged_df = self._by_key(
                self.read(spark).filter(partition_filter), deduped_df, "left_anti"
            )
            unchanged_df.unionByName(deduped_df).write.parquet(
                self._staged, mode="overwrite"
            )
        storage.write_file(spark, self._state, "staged")
        self._apply_staged(spark)

    def insert_new(self, batch_df: DataFrame) -> None:
        """Insert one row for each key not already in the table. Existing files are never rewritten.

        Only existing keys within the batch's key range are read. When keys increase over time,
        Parquet min/max statistics let the scan skip nearly all earlier files.
        """
        spark = batch_df.sparkSession
        self._recover(spark)
        deduped_df = batch_df.dropDuplicates([self.key])
        if not storage.exists(spark, self._rows):
            self._write(deduped_df)
            return
        with storage.cached(batch_df):
            partition_filter, key_range_filter = self._reach(batch_df)
            # The semi join lets Spark broadcast a small batch instead of shuffling existing keys.
            existing_df = self._by_key(
                self.read(spark).filter(partition_filter & key_range_filter),
                deduped_df,
                "left_semi",
            )
            self._write(self._by_key(deduped_df, existing_df, "left_anti"))

    def _reach(self, batch_df: DataFrame) -> tuple[Column, Column]:
        """Return the partition filter and the key range filter that cover a batch."""
        key_col = col(self.key)
        day_col = col(self.day) if self.day else lit(None)
        days, min_key, max_key = batch_df.agg(
            collect_set(day_col), F.min(key_col), F.max(key_col)
        ).first()
        return (
            day_col.isin(days) | day_col.isNull(),
            key_col.between(min_key, max_key) | key_col.isNull(),
        )

    def _by_key(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        join_keys = right_df.select(col(self.key).alias("_key"))
        return left_df.join(join_keys, col(self.key).eqNullSafe(col("_key")), how)

    def _write(self, df: DataFrame, replace_days: bool = False) -> None:
        # Rebalance so a small partition gets one file and a large one is split across tasks.
        partition_cols = [self.day] if self.day else []
        df = df.hint("rebalance", *partition_cols)
        if replace_days:
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        else:
            writer = storage.append_writer(df)
        writer.partitionBy(partition_cols).parquet(self._rows)

    def _recover(self, spark: SparkSession) -> None:
        if (
            storage.exists(spark, self._state)
            and storage.read_text(spark, self._state) == "staged"
        ):
            self._apply_staged(spark)

    def _apply_staged(self, spark: SparkSession) -> None:
        self._write(
            spark.read.schema(self.schema).parquet(self._staged), replace_days=True
        )
        storage.write_file(spark, self._state, "applied")
