"""Split raw CSV into an offline set for training and an online set for replay."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from riskloom.functions.csv_cells import first_cell
from riskloom.layout import HEALTH, Layout
from riskloom.operators.lottery import SEED
from riskloom.operators.records import filter_data_lines
from riskloom.operators.text_split import split_by_text
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import read_lines, write_lines
from riskloom.storage import checkpoint

ONLINE_SHARE = 0.2


@dataclass(frozen=True)
class SplitFolders:
    """Output directories for the two splits and for rows that cannot be stratified."""

    offline: str
    online: str
    rejected: str

    @classmethod
    def under(cls, base_dir: str) -> "SplitFolders":
        """Build the three paths under ``base_dir``, each named after its split."""
        return cls(f"{base_dir}/offline", f"{base_dir}/online", f"{base_dir}/rejected")


def split_csv(
    spark: SparkSession,
    source_path: str,
    split_dirs: SplitFolders,
    online_fraction: float = ONLINE_SHARE,
    seed: int = SEED,
    layout: Layout = HEALTH,
) -> DataFrame:
    """Overwrite the three CSV outputs, and return the data lines with their split in ``side``.

    Lines are neither validated nor modified. The split is stratified by class, which is the exact
    text of a line's first cell. A line that is the only member of its class is rejected.
    """
    lines_df = filter_data_lines(read_lines(spark, source_path))
    side_expr = "CASE held_out WHEN true THEN 'online' WHEN false THEN 'offline' ELSE 'rejected' END"
    split_df = split_by_text(
        lines_df, "line_id", first_cell(col("line")), online_fraction, seed
    )
    split_df = checkpoint(split_df.withColumn("side", expr(side_expr)).drop("held_out"))
    run_concurrently(
        spark,
        [
            partial(
                write_lines, split_df.filter(col("side") == name), path, layout.columns
            )
            for name, path in vars(split_dirs).items()
        ],
    )
    return split_df


def count_split(
    spark: SparkSession, split_dirs: SplitFolders, layout: Layout = HEALTH
) -> DataFrame:
    """Count the rows in the written files per ``side`` and ``label_text``, excluding headers."""
    offline_df, online_df, rejected_df = (
        spark.read.text(path).select(
            lit(name).alias("side"), "_metadata.file_path", "value"
        )
        for name, path in vars(split_dirs).items()
    )
    header_count = (col("label_text") == layout.label).cast("int")
    return (
        offline_df.union(online_df)
        .union(rejected_df)
        .groupBy("side", "file_path", first_cell(col("value")).alias("label_text"))
        .count()
        .groupBy("side", "label_text")
        .agg(F.sum(col("count") - header_count).alias("row_count"))
        .filter("row_count > 0")
    )
