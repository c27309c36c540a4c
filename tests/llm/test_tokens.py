"""Tests for token counting, encoding and decoding against the tokenizers library."""

import hashlib
import json
import random
import re
import string
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riskloom.llm import bpe, queries
from riskloom.llm.ragged_merging import MergeTable
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.vocabulary import Vocabulary, tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_df,
    physical_plan,
    make_prose,
)

BYTES, WORDS = map(
    tokenizer_path, (queries.TRAINING_TOKENIZER, queries.COUNTING_TOKENIZER)
)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}
VOCABULARIES = {path: Vocabulary(path) for path in (BYTES, WORDS)}

_FUZZ_FRAGMENTS = [
    *" \n\t\r\u00a0\u0085\u3000\x1caZ9.'Σé",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "\u0301",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    make_prose(1, 400_000),
    "".join(random.Random(0).choices(string.ascii_lowercase, k=500_000)),
    *(
        "".join(random.Random(seed).choices(_FUZZ_FRAGMENTS, k=30))
        for seed in range(300)
    ),
]


def reference_token_ids(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS])
@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("ab. ")))
def test_batched_encoding_matches_per_word_reference(path, words):
    ids, counts = VOCABULARIES[path].encode(words)
    expected = [reference_token_ids(path, word) for word in words]
    assert counts.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == sum(expected, [])


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="after the merges of its parts"):
        MergeTable([(2, 0, 3), (0, 1, 2)])


@pytest.mark.parametrize(
    "part, setting, value",
    [("model", "dropout", 0.1), ("pre_tokenizer", "add_prefix_space", True)],
)
def test_rejects_tokenizer_incompatible_with_per_word_encoding(
    tmp_path, part, setting, value
):
    spec = json.loads(Path(BYTES).read_text(encoding="utf-8"))
    spec[part][setting] = value
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        Vocabulary(str(tmp_path / "other.json"))


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_token_counts_match_reference(spark, path):
    counts = collect_by_doc_id(
        count_tokens(make_documents_df(spark, TEXTS), path), "n_tokens"
    )
    assert counts == [len(reference_token_ids(path, text)) for text in TEXTS]


@pytest.mark.parametrize("bound", [0, 5_000, bpe.MAX_BROADCAST_BYTES])
def test_ids_and_round_trip_are_independent_of_broadcast_limit(spark, bound):
    result = bpe.round_trip(
        make_documents_df(spark, TEXTS), BYTES, max_broadcast_bytes=bound
    )
    assert physical_plan(result).count("Exchange hashpartitioning") == 1
    rows = sorted(result.collect())
    assert [row.ids for row in rows] == [
        reference_token_ids(BYTES, text) for text in TEXTS
    ]
    assert [row.text for row in rows] == [text or "" for text in TEXTS]


def test_decoding_arbitrary_ids_matches_reference(spark):
    sequences = [random.Random(seed).choices(range(300), k=12) for seed in range(200)]
    sequences += [[], [50256, 99_999, 13]]
    df = make_df(
        spark, enumerate([*sequences, None, [None, 13]]), "doc_id long, ids array<int>"
    )
    expected = [
        REFERENCE_TOKENIZERS[BYTES].decode(ids, skip_special_tokens=False)
        for ids in sequences
    ]
    assert collect_by_doc_id(bpe.decode(df, BYTES), "text") == [*expected, "", "."]
    assert not re.search(
        "hashpartitioning|SortMergeJoin", physical_plan(bpe.decode(df, BYTES))
    )


def test_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "red fox"),
        (1, "red fox"),
        (1, "blue whale"),
        (None, "grey owl"),
        (None, "an elk"),
    ]
    conflicting_columns = [
        "row",
        "value",
        "digest",
        "word",
        "position",
        "rare",
        "id",
        "_fields",
    ]
    docs = make_df(spark, rows, "doc_id long, text string").withColumns(
        {name: lit(name) for name in [*conflicting_columns, "ids", "n_tokens"]}
    )
    encoded = bpe.encode(count_tokens(docs, BYTES), BYTES, max_broadcast_bytes=0)
    ids = {text: reference_token_ids(BYTES, text) for _, text in rows}
    expected = [
        (doc_id, *conflicting_columns, ids[text], len(ids[text]), text)
        for doc_id, text in rows
    ]
    assert_rows_equal(bpe.decode(encoded, BYTES), expected)


def test_empty_input_returns_no_tokens(spark):
    docs = make_documents_df(spark, [])
    assert count_tokens(docs, WORDS).collect() == []
    assert bpe.decode(bpe.encode(docs, BYTES), BYTES).collect() == []


def test_token_queries_match_reference_for_all_documents(spark, small_tables):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_counts, expected_round_trips = [], []
    for doc in queries.read_corpus_table(spark, small_tables, "documents").collect():
        count = len(reference_token_ids(WORDS, doc.text))
        ids = reference_token_ids(BYTES, doc.text)
        expected_counts.append(
            (doc.doc_id, len(doc.text.encode()), count, count > 2048)
        )
        expected_round_trips.append(
            (doc.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(doc.text))
        )
    assert_rows_equal(queries.token_counts(spark, small_tables), expected_counts)
    assert_rows_equal(queries.bpe_round_trip(spark, small_tables), expected_round_trips)
