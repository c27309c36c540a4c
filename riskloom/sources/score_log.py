"""A log of held-out scores for evaluating training runs after they finish."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.sources.tables import SCHEMAS, write_table

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ScoreLog:
    """One run's partition of the ``run_scores`` table at ``path``.

    Each fit has its own partition, which allows concurrent writes and partition pruning by run or
    stage. ``response_id`` holds the key of the training rows, which is the ``line_id`` for runs on
    CSV input.
    """

    path: str
    run_id: int

    @property
    def _folder(self) -> str:
        return f"{self.path}/run_id={self.run_id}"

    def check_unused(self, spark: SparkSession) -> None:
        """Raise if ``run_id`` is already logged, to avoid mixing the scores of two runs."""
        if storage.exists(spark, self._folder):
            raise FileExistsError(f"Run {self.run_id} is already logged in {self.path}")

    def write(
        self, scores: DataFrame, model_name: str, stage: str, fold: int | None = None
    ) -> DataFrame:
        """Log rows with an integer ``row_key``, a ``label`` and ``prob``; return them as stored."""
        partition_path = f"model_name={quote(model_name, '')}/fold={_NULL_PARTITION if fold is None else fold}"
        log_df = scores.selectExpr(
            "bigint(row_key) AS response_id", "int(label) AS label", "prob"
        )
        return write_table(log_df, f"{self._folder}/stage={stage}/{partition_path}")


def read_score_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the scores of all logged runs."""
    return spark.read.schema(SCHEMAS["run_scores"]).parquet(path)
