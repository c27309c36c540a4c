"""Streaming scorer that emits one prediction message per input message."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.layout import HEALTH, Layout
from riskloom.models.bundle import Bundle
from riskloom.operators.messages import with_features
from riskloom.operators.predictions import display_columns, build_prediction_payload
from riskloom.operators.scoring import score
from riskloom.sources.topics import Topic
from riskloom.streaming.control import (
    CONSOLE,
    Run,
    await_job,
    console_writer,
    start_queries,
)


def _get_envelope_columns(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name != "payload"]


@dataclass(frozen=True)
class Scorer:
    """Scores messages from ``source`` into ``sink`` using a model bundle fixed at startup.

    Missing features default to 0. If ``quarantine`` is set, incomplete and malformed messages are
    routed there instead, with their status and payload. ``display`` adds a human-readable summary,
    written to ``CONSOLE`` or a Parquet folder. Scoring is stateless and needs no shuffle, so the
    bundle can change between restarts. Each output has its own checkpoint, so a slow or newly added
    output does not block predictions.
    """

    bundle: Bundle
    source: Topic
    sink: Topic
    quarantine: Topic | None = None
    display: str | None = None
    layout: Layout = HEALTH

    def start(self, spark: SparkSession, run: Run) -> list[StreamingQuery]:
        """Start one query per output, all from the same source position."""
        outputs = {run.part("messages"): self._to_sink}
        if self.quarantine is not None:
            outputs[run.part("quarantine")] = self._to_quarantine
        if self.display is not None:
            outputs[run.part("display")] = self._to_display
        return start_queries(spark, self.source, run, outputs)

    def serve(self, spark: SparkSession, run: Run) -> None:
        """Run until the input is drained, or until any output query terminates or fails."""
        await_job(self.start(spark, run), run)

    def _scored(self, messages: DataFrame) -> DataFrame:
        decoded = with_features(messages, self.bundle.features)
        if self.quarantine is not None:
            decoded = decoded.filter("status = 'complete'")
        return score(decoded, self.bundle)

    def _to_sink(self, messages: DataFrame) -> DataStreamWriter:
        predictions = self._scored(messages).select(
            *_get_envelope_columns(messages),
            lit(self.bundle.name).alias("bundle_name"),
            build_prediction_payload(self.bundle.features, self.layout).alias(
                "payload"
            ),
        )
        return self.sink.stream_writer(predictions)

    def _to_quarantine(self, messages: DataFrame) -> DataStreamWriter:
        rejected = with_features(messages, self.bundle.features).filter(
            "status != 'complete'"
        )
        return self.quarantine.stream_writer(
            rejected.select(
                *_get_envelope_columns(messages), "status", "missing_count", "payload"
            )
        )

    def _to_display(self, messages: DataFrame) -> DataStreamWriter:
        scored = self._scored(messages)
        columns = display_columns(self.layout)
        if self.display == CONSOLE:
            return console_writer(scored.select(*columns))
        writer = scored.select(
            *_get_envelope_columns(messages), *columns
        ).writeStream.format("parquet")
        return writer.option("path", self.display)
