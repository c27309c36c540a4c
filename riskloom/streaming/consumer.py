"""Streaming consumer that formats each prediction message as a human-readable line."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom import storage
from riskloom.layout import HEALTH, Layout
from riskloom.operators.predictions import format_prediction_line, with_prediction
from riskloom.sources.topics import Topic
from riskloom.streaming.control import Run, await_job, console_writer, start_queries

_CONSUMED_SCHEMA = "run_no int, kind string, predicted double, prob double, line string"


@dataclass(frozen=True)
class Consumer:
    """Classifies and formats each message from ``source``, and appends it to a Parquet folder.

    With ``preview``, the first lines of each micro-batch are also printed to the console.
    ``run_no`` is added to each row to identify which scheduled run processed the message.
    """

    source: Topic
    output: str
    run_no: int | None = None
    layout: Layout = HEALTH
    preview: bool = False

    def next_run(self, spark: SparkSession) -> "Consumer":
        """Return a copy whose ``run_no`` is one greater than the maximum in the output."""
        if not storage.exists(spark, self.output):
            return replace(self, run_no=1)
        return replace(
            self, run_no=(self.handled(spark).agg(F.max("run_no")).first()[0] or 0) + 1
        )

    def start(self, spark: SparkSession, run: Run) -> list[StreamingQuery]:
        """Start the output query and, if enabled, the console preview query."""
        preview = {run.part("preview"): self._to_console} if self.preview else {}
        return start_queries(spark, self.source, run, {run: self._to_output} | preview)

    def consume(self, spark: SparkSession, run: Run) -> None:
        """Run until the input is drained, or until the query terminates or fails."""
        await_job(self.start(spark, run), run)

    def handled(self, spark: SparkSession) -> DataFrame:
        """Read the output of all runs: envelope, ``kind``, class, probability and ``line``."""
        schema = ", ".join(filter(None, [self.source.envelope, _CONSUMED_SCHEMA]))
        return spark.read.schema(schema).parquet(self.output)

    def count_by_run(self, spark: SparkSession) -> DataFrame:
        """Count processed messages and positive predictions by run and message kind."""
        agg_exprs = [
            "count(*) AS message_count",
            "count_if(predicted = 1) AS positive_count",
        ]
        return self.handled(spark).groupBy("run_no", "kind").agg(*map(expr, agg_exprs))

    def _lines(self, messages: DataFrame) -> DataFrame:
        return with_prediction(messages, self.layout).withColumns(
            {
                "line": format_prediction_line(self.layout),
                "run_no": lit(self.run_no).cast("int"),
            }
        )

    def _to_output(self, messages: DataFrame) -> DataStreamWriter:
        lines = self._lines(messages).drop("payload")
        return lines.writeStream.format("parquet").option("path", self.output)

    def _to_console(self, messages: DataFrame) -> DataStreamWriter:
        return console_writer(self._lines(messages).select("line"))
