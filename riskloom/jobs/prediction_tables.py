"""Prediction tables: batch scoring, message backfills and topic archiving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error

from riskloom.layout import HEALTH, Layout
from riskloom.models.bundle import Bundle
from riskloom.models.trees import TreeEnsemble
from riskloom.operators.messages import sent_date, with_features
from riskloom.operators.predictions import with_prediction
from riskloom.operators.responses import with_filled_features
from riskloom.operators.scoring import score
from riskloom.session import run_concurrently, repartition_if_small
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import write_table
from riskloom.storage import cached


def score_table(
    responses: DataFrame, key_col: str, bundle: Bundle, path: str
) -> DataFrame:
    """Write and return each row's key, model ``output``, ``prob`` and ``predicted`` class.

    ``responses`` needs a column for each of the bundle's features. Missing values are filled with 0.
    """
    if isinstance(bundle.model, TreeEnsemble):
        responses = repartition_if_small(responses)
    scored_df = score(with_filled_features(responses, bundle.features), bundle)
    return write_table(scored_df.select(key_col, "output", "prob", "predicted"), path)


def _build_daily_table(path: str, columns_ddl: str) -> KeyedTable:
    schema = f"message_id long, {columns_ddl}, sent_date date"
    return KeyedTable(path, schema, key="message_id", day="sent_date")


def _require_message_id() -> Column:
    """Return the ``message_id`` key, failing on nulls, which would be treated as duplicates."""
    missing_id_error = raise_error(
        "Only messages with a message_id can be stored; check the envelope"
    )
    return coalesce("message_id", missing_id_error).alias("message_id")


def scored_table(path: str) -> KeyedTable:
    """Return the table for ``score_input_messages`` output, with one row per message."""
    return _build_daily_table(path, "bundle_name string, prob double, predicted int")


def score_input_messages(messages: DataFrame, bundle: Bundle) -> DataFrame:
    """Score batch or streaming input messages with a bundle."""
    return score(with_features(messages, bundle.features), bundle).select(
        _require_message_id(),
        lit(bundle.name).alias("bundle_name"),
        "prob",
        "predicted",
        sent_date(),
    )


def backfill(messages: DataFrame, bundle: Bundle, path: str) -> None:
    """Score messages and upsert them into a ``scored_table``, leaving other rows unchanged."""
    scored_table(path).upsert(score_input_messages(messages, bundle))


def archived_predictions_table(archive_dir: str) -> KeyedTable:
    """Return the archive table of predictions."""
    return _build_daily_table(f"{archive_dir}/predictions", "pred long, prob double")


def archived_non_predictions_table(archive_dir: str) -> KeyedTable:
    """Return the archive table of non-prediction messages and their payloads."""
    return _build_daily_table(f"{archive_dir}/set_aside", "kind string, payload binary")


def archive(messages: DataFrame, archive_dir: str, layout: Layout = HEALTH) -> None:
    """Merge a batch from the prediction topic into an archive by ``message_id``.

    Messages are immutable, so only new IDs are inserted and batches may overlap or be replayed.
    """
    parsed_df = with_prediction(messages, layout).select(
        _require_message_id(),
        "kind",
        col("predicted").try_cast("long").alias("pred"),
        "prob",
        expr("if(kind = 'prediction', NULL, payload) AS payload"),
        sent_date(),
    )
    with cached(parsed_df):
        predictions_df = parsed_df.filter("kind = 'prediction'").drop("kind", "payload")
        non_predictions_df = parsed_df.filter("kind != 'prediction'").drop(
            "pred", "prob"
        )
        run_concurrently(
            messages.sparkSession,
            [
                lambda: archived_predictions_table(archive_dir).insert_new(
                    predictions_df
                ),
                lambda: archived_non_predictions_table(archive_dir).insert_new(
                    non_predictions_df
                ),
            ],
        )
