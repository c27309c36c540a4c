"""Tests for upserting and inserting batches into keyed tables."""

from datetime import date

import pytest

from riskloom.jobs.prediction_tables import (
    archive,
    archived_non_predictions_table,
    archived_predictions_table,
)
from riskloom.sources.keyed_table import KeyedTable
from tests.compare import assert_rows_equal
from tests.samples import TINY_LAYOUT, make_message, make_messages_df

SCHEMA = "id long, value string, day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
FRIDAY = date(2025, 3, 7)
FIRST_BATCH = [(1, "old", MONDAY), (2, "old", TUESDAY), (3, "old", TUESDAY)]
SECOND_BATCH = [(3, "new", TUESDAY), (4, "new", FRIDAY), (4, "new", FRIDAY)]


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(str(tmp_path), SCHEMA, "id", "day")
    keyed_table.upsert(spark.createDataFrame(FIRST_BATCH, SCHEMA))
    return keyed_table


def test_upsert_is_idempotent_and_preserves_unaffected_partitions(
    spark, table, tmp_path
):
    monday_files = set(tmp_path.glob(f"rows/day={MONDAY}/*"))
    for _ in range(2):
        table.upsert(spark.createDataFrame(SECOND_BATCH, SCHEMA))
        assert_rows_equal(table.read(spark), FIRST_BATCH[:2] + SECOND_BATCH[:2])
    assert monday_files and set(tmp_path.glob(f"rows/day={MONDAY}/*")) == monday_files


def test_insert_new_preserves_existing_rows(spark, table):
    for _ in range(2):
        table.insert_new(spark.createDataFrame(SECOND_BATCH, SCHEMA))
        assert_rows_equal(table.read(spark), FIRST_BATCH + SECOND_BATCH[1:2])


def test_upsert_recovers_from_failed_partition_overwrite(
    spark, table, tmp_path, monkeypatch
):
    def fail_during_overwrite(*args, **kwargs):
        for part in tmp_path.glob(f"rows/day={TUESDAY}/*.parquet"):
            part.unlink()
        raise OSError("lost the cluster")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patched.setattr(KeyedTable, "_write", fail_during_overwrite)
        table.upsert(spark.createDataFrame(SECOND_BATCH, SCHEMA))
    table.upsert(spark.createDataFrame(SECOND_BATCH, SCHEMA))
    assert_rows_equal(table.read(spark), FIRST_BATCH[:2] + SECOND_BATCH[:2])


def test_insert_new_ignores_uncommitted_files_from_failed_insert(
    spark, table, tmp_path
):
    batch_df = spark.createDataFrame(SECOND_BATCH, SCHEMA)
    stale_task_dir = tmp_path / "rows" / "_temporary" / "0" / "task_1_0001_m_000000"
    batch_df.write.partitionBy("day").parquet(str(stale_task_dir))
    table.insert_new(batch_df)
    assert_rows_equal(table.read(spark), FIRST_BATCH + SECOND_BATCH[1:2])


def test_upsert_is_null_safe_and_empty_batch_is_noop(spark, tmp_path):
    keyed_table = KeyedTable(str(tmp_path), "id long, value string", "id")
    assert keyed_table.read(spark).isEmpty()
    for batch in ([(None, "old"), (1, "old")], [(None, "new")], []):
        keyed_table.upsert(spark.createDataFrame(batch, keyed_table.schema))
    assert_rows_equal(keyed_table.read(spark), [(None, "new"), (1, "old")])


def test_archive_rejects_messages_without_ids(spark, tmp_path):
    with pytest.raises(Exception, match="with a message_id"):
        archive(
            make_messages_df(spark, [make_message(None, '{"c":1}')]),
            str(tmp_path),
            TINY_LAYOUT,
        )


def test_archive_deduplicates_and_stores_non_predictions_separately(spark, tmp_path):
    messages_df = make_messages_df(
        spark, [make_message(1, '{"c":1.7}', 3), make_message(2, "ping", 4)] * 2
    )
    for _ in range(2):
        archive(messages_df, str(tmp_path), TINY_LAYOUT)
    assert_rows_equal(
        archived_predictions_table(str(tmp_path)).read(spark), [(1, 1, None, MONDAY)]
    )
    assert_rows_equal(
        archived_non_predictions_table(str(tmp_path)).read(spark),
        [(2, "raw", b"ping", TUESDAY)],
    )
