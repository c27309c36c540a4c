"""Small synthetic corpora and DataFrame helpers for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_WORDS = (
    "the of and to in is that with river garden window letter morning travel quiet bright market"
    " stone winter teacher harbour music answer village gentle follow number paper story light"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  two   spaces,\n\n  and WE'LL see  ",
    "<|endoftext|> a  <|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ Σ İstanbul ǅ ẞ e\u0301 \u0301 Å ﬁ",
    "日本語のテキスト、１２３。 한국어 🙂👍🏽 \U00030000 \U0001e4d0",
    "a\u00a0 b\u2003 \u3000c\u0085 d\x1c e\x00f \u200b \ufeff\u2028 \n",
    "aaaaaaaaaaaaaaaaaaaaaaaaa ........... 1234567890 ½ ²",
]


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate random plain text that is deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


def make_df(
    spark: SparkSession, rows, schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples with the given number of partitions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).repartition(num_partitions)


def make_documents_df(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), "doc_id long, text string", num_partitions)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
