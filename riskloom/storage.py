"""Helpers for small files, work folders and checkpoints on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_WRITE_CHUNK_BYTES = 4 * 2**20
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Markers left in the output folder by completed and interrupted Spark writes, respectively.
_OUTPUT_MARKS = ("_SUCCESS", "_temporary")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Bypass checksum sidecar files so that manually edited files remain readable.
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if it does not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, typically to commit completed output."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"Cannot rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No file at {path}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")


def write_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Write in-memory content to a single file, overwriting any existing file."""
    data = content.encode("utf-8") if isinstance(content, str) else content
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        for offset in range(0, len(data), _WRITE_CHUNK_BYTES):
            stream.write(data[offset : offset + _WRITE_CHUNK_BYTES])


def write_file_atomically(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_file(spark, temp_path, content)
    rename(spark, temp_path, path)


def overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` holds data that is not Spark output."""
    fs, hadoop_path = _resolve_path(rows.sparkSession, path)
    has_files = fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()
    if has_files and not any(
        exists(rows.sparkSession, f"{path}/{marker}") for marker in _OUTPUT_MARKS
    ):
        raise FileExistsError(
            f"{path} holds files that no earlier job wrote; choose another path"
        )
    return rows.write.mode("overwrite")


def append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that is safe to retry after a crash.

    By default, all writes to a folder share one attempt id, so a retry would also commit the
    completed tasks of the crashed write and duplicate their rows.
    """
    attempt_id = 1 + uuid.uuid4().int % 2**30
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, the root folder for checkpoints and intermediate tables.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for the duration of a ``with`` block.

    A written table survives executor loss, so its shuffle files can be deleted immediately.
    """
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def bucketed(
    spark: SparkSession,
    parts: Iterable[DataFrame],
    key: str,
    buckets: int,
    purpose: str,
) -> DataFrame:
    """Append ``parts`` sequentially to a table bucketed by ``key`` and return it.

    Joins and aggregations on ``key`` then avoid a shuffle. Bucketing requires a catalog table, so
    one is created and immediately dropped, which leaves the data files in place.
    """
    table_name = f"riskloom_{uuid.uuid4().hex}"
    path = new_work_path(spark, purpose)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    try:
        with releasing_shuffles(spark):
            for df in parts:
                writer = df.write.bucketBy(min(buckets, max_buckets), key).options(
                    compression="zstd"
                )
                writer.saveAsTable(table_name, "parquet", "append", path=path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
