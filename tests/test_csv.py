"""Cells, numbers, validation and CSV files. The broken lines are made up for the tests."""

import csv
import json
import math
import random

import pytest
from pyspark.sql.functions import col, transform

from riskloom.functions.csv_cells import (
    first_cell,
    parse_number,
    parse_numbers,
    split_cells,
)
from riskloom.jobs.load import InvalidLinesError, export_labelled, load_labelled
from riskloom.jobs.publish import publish_lines
from riskloom.operators import records
from riskloom.sources.csv_files import (
    infer_layout,
    read_lines,
    read_numeric_csv,
    write_lines,
)
from riskloom.sources.topics import FolderTopic
from tests.compare import assert_rows_equal
from tests.samples import TINY_LAYOUT, make_lines_df, physical_plan

DIRTY_LINES = [
    "y,a,b",
    '1.9," 2.5",+3.',
    "",
    "-0.5,\xa01e1\t,.5",
    "y,a,b",
    "1,2",
    "1,2,3,4",
    "2,NaN,",
    "0,1,1e999",
    "2,1,1",
    "-1,1,1",
    " ",
]


def generate_random_lines(alphabet: str, count: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(count)]


def create_lines_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "line string")


def test_split_cells_matches_stdlib_csv_reader(spark):
    line = col("line")
    lines_df = create_lines_df(spark, generate_random_lines('"",, a1é;\\', 3000))
    for text, cells, first in lines_df.select(
        line, split_cells(line), first_cell(line)
    ).collect():
        assert cells == next(csv.reader([text]))
        assert first == cells[0]


def test_split_cells_preserves_long_quoted_cell(spark):
    long_cell = 'said "x", ' * 30_000
    line = '1,"' + long_cell.replace('"', '""') + '",2'
    assert create_lines_df(spark, [line]).select(split_cells(col("line"))).first()[
        0
    ] == ["1", long_cell, "2"]


def test_parse_number_accepts_only_decimals_nan_and_infinity(spark):
    expected = {"+27": 27.0, "27.": 27.0, "2.7E1": 27.0, "-.5": -0.5, "\xa0 3\t": 3.0}
    expected |= {
        "-NaN": math.nan,
        "+Inf": math.inf,
        "-infinity": -math.inf,
        "1e999": math.inf,
    }
    expected |= dict.fromkeys(
        ["", ".", "3d", "1f", "27,5", "1_0", "0x1p3", "1e", "1 2", "\x011"]
    )
    parsed_df = create_lines_df(spark, expected).select(
        "line", parse_number(col("line"))
    )
    assert_rows_equal(parsed_df, expected.items())


def test_parse_numbers_fast_path_matches_per_cell_parsing(spark):
    line = col("line")
    parsed_df = create_lines_df(spark, generate_random_lines("0179.., ", 3000)).select(
        parse_numbers(line, split_cells(line)),
        transform(split_cells(line), parse_number),
    )
    assert all(actual == expected for actual, expected in parsed_df.collect())


def test_data_lines_are_valid_or_rejected_with_first_error(spark):
    lines_df = make_lines_df(spark, DIRTY_LINES)
    assert_rows_equal(
        records.parse_valid_records(lines_df, TINY_LAYOUT),
        [(102, 1, [2.5, 3.0]), (104, 0, [10.0, 0.5])],
    )
    assert_rows_equal(
        records.get_invalid_lines(lines_df, TINY_LAYOUT).select(
            "line_no", "reason", "column_name"
        ),
        [
            (5, "not_number", "y"),
            (6, "width", None),
            (7, "width", None),
            (8, "not_number", "a"),
            (9, "not_number", "b"),
            (10, "label", "y"),
            (11, "label", "y"),
            (12, "width", None),
        ],
    )


def test_valid_and_rejected_lines_are_disjoint_and_exhaustive(spark):
    lines_df = make_lines_df(
        spark, ["y,a,b", "1,1," + "9" * 400, *generate_random_lines("0011.,,", 5000)]
    )
    valid_df = records.parse_valid_records(lines_df, TINY_LAYOUT)
    rejected_df = records.get_invalid_lines(lines_df, TINY_LAYOUT)
    combined_df = valid_df.select("line_id").union(rejected_df.select("line_id"))
    assert valid_df.count() > 20
    assert_rows_equal(
        combined_df, records.filter_data_lines(lines_df).select("line_id").collect()
    )


def test_physical_plan_splits_each_line_once(spark):
    assert (
        physical_plan(
            records.parse_valid_records(make_lines_df(spark, DIRTY_LINES), TINY_LAYOUT)
        ).count("split(")
        == 1
    )


def test_validate_files_reports_status_per_file(spark):
    lines_df = make_lines_df(
        spark, DIRTY_LINES, ["y,a,b", "1,2,3"], ["y,a,b", ""], ["y;a;b", "1;2;3"], [""]
    )
    assert_rows_equal(
        records.validate_files(lines_df, TINY_LAYOUT),
        [
            (1, 3, 10, 8, 5, "bad_rows"),
            (2, 3, 1, 0, None, "ok"),
            (3, 3, 0, 0, None, "no_rows"),
            (4, 1, 1, 1, 2, "narrow_header"),
            (5, 0, 0, 0, None, "narrow_header"),
        ],
    )


def test_cell_type_counts_include_all_columns_even_without_data(spark):
    expected_counts = [("y", 8, 0, 1, 1, 0), ("a", 7, 1, 0, 1, 1), ("b", 5, 1, 1, 1, 2)]
    assert_rows_equal(
        records.count_cell_types(make_lines_df(spark, DIRTY_LINES), TINY_LAYOUT),
        expected_counts,
    )
    zero_counts = [(name, 0, 0, 0, 0, 0) for name in TINY_LAYOUT.columns]
    assert_rows_equal(
        records.count_cell_types(make_lines_df(spark, ["y,a,b"]), TINY_LAYOUT),
        zero_counts,
    )


def test_payloads_use_lenient_type_coercion(spark):
    lines_df = make_lines_df(
        spark, ["y,a,b", ' 1.5 , [x] ,"q""\\é"', "-inf,", "1e22", "1,2,3,4"]
    )
    payloads_df = records.with_payload(
        records.get_publishable_lines(lines_df, TINY_LAYOUT), TINY_LAYOUT
    )
    assert [
        json.loads(row.payload) for row in payloads_df.orderBy("line_id").collect()
    ] == [
        {"y": 1.5, "a": "[x]", "b": 'q"\\é'},
        {"y": -math.inf, "a": "", "b": None},
        {"y": 1e22, "a": None, "b": None},
    ]
    assert_rows_equal(
        records.get_lines_with_extra_cells(lines_df, TINY_LAYOUT).select("line"),
        [("1,2,3,4",)],
    )


def test_line_numbers_are_contiguous_across_file_partitions(spark, tmp_path):
    files = {"a.csv": [f"a{n}" for n in range(900)], "b.csv": ["head", "", " ", "tail"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    actual = read_lines(session, str(tmp_path)).orderBy("line_id").collect()
    expected = [pair for lines in files.values() for pair in enumerate(lines, start=1)]
    assert [(row.line_no, row.line) for row in actual] == expected
    assert [row.line_id for row in actual] == list(range(1, len(expected) + 1))
    assert len({row.file_id for row in actual}) == 2


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_lines(spark, str(tmp_path / "absent.csv"))


def test_infers_layout_from_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text('sick," blood.pressure",age\n1,2,3\n')
    (tmp_path / "2.csv").write_text("only\n")
    layout = infer_layout(spark, str(tmp_path))
    assert layout.columns == ("sick", "blood.pressure", "age")
    with pytest.raises(ValueError, match="at least one feature"):
        infer_layout(spark, str(tmp_path / "2.csv"))


def test_infers_layout_from_first_non_empty_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    (tmp_path / "b é 100%.csv").write_text("y,a\n")
    (tmp_path / "c.csv").write_text("y,other\n" + "1,2\n" * 100)
    assert infer_layout(spark, str(tmp_path)).columns == ("y", "a")


@pytest.mark.parametrize(
    ("limit", "published"), [(2, [102, 203]), (9, [102, 203, 204, 3002])]
)
def test_publish_scans_until_limit_or_end_of_input(spark, tmp_path, limit, published):
    first_file = ["y,a,b", "1,2,3", "1,2,3,4"]
    second_file = ["y,a,b", "", '0,"1,2",3', "0"]
    lines_df = make_lines_df(spark, first_file, second_file, *[[]] * 27, ["y,a,b", "1"])
    topic = FolderTopic(str(tmp_path / "topic"), "record_no int, line_id long")
    dead_letter_topic = FolderTopic(str(tmp_path / "aside"), "line_id long")
    publish_lines(lines_df, topic, dead_letter_topic, limit, TINY_LAYOUT)
    assert_rows_equal(topic.read(spark).drop("payload"), enumerate(published, start=1))
    assert [row.line_id for row in dead_letter_topic.read(spark).collect()] == [103]


@pytest.mark.parametrize("factor", [2, 8, 100])
def test_publish_does_not_dead_letter_lines_past_limit(
    spark, tmp_path, monkeypatch, factor
):
    monkeypatch.setattr("riskloom.jobs.publish._STRETCH_FACTOR", factor)
    lines_df = make_lines_df(spark, ["y,a,b", "1", "1,2,3,4", "1", *["1,2,3,4"] * 40])
    for limit, expected in ((2, 1), (3, 41)):
        topic, dead_letter_topic = (
            FolderTopic(f"{tmp_path}/{name}{limit}") for name in "ab"
        )
        publish_lines(lines_df, topic, dead_letter_topic, limit, TINY_LAYOUT)
        assert dead_letter_topic.read(spark).count() == expected


def test_headers_are_compared_exactly(spark):
    expected = {
        '"y",a,"b"': ([], [], [], True),
        "y,b,a": ([], [], ["a", "b"], False),
        "a,b": (["y"], [], ["a", "b"], False),
        "y,A,b,b, a,,b": (["a"], ["A", "b", " a", "", "b"], [], False),
        "y;a;b": (["y", "a", "b"], ["y;a;b"], [], False),
        "": (["y", "a", "b"], [], [], False),
        "absent": (["y", "a", "b"], [], [], False),
    }
    lines_df = make_lines_df(spark, *([header, "y,a,b"] for header in expected)).filter(
        "line != 'absent'"
    )
    expected_rows = [
        (file_id, *row) for file_id, row in enumerate(expected.values(), start=1)
    ]
    assert_rows_equal(
        records.find_header_mismatches(lines_df, TINY_LAYOUT), expected_rows
    )


def test_write_lines_preserves_content_and_adds_header_to_each_file(spark, tmp_path):
    lines = generate_random_lines('", \t#\\\0a;é', 500)
    write_lines(create_lines_df(spark, lines), str(tmp_path), ["y", "a,b"])
    written_parts = [
        part.read_text().split("\n")[:-1] for part in tmp_path.glob("*.csv")
    ]
    assert {part[0] for part in written_parts} == {'y,"a,b"'}
    assert sorted(line for part in written_parts for line in part[1:]) == sorted(lines)


def test_strict_load_reports_first_invalid_line_and_preserves_existing_table(
    spark, tmp_path
):
    table_path = str(tmp_path / "table")
    rejects_path = str(tmp_path / "rejects")
    load_labelled(
        make_lines_df(spark, ["y,a,b", "1,2,3"]),
        table_path,
        rejects_path,
        True,
        TINY_LAYOUT,
    )
    with pytest.raises(InvalidLinesError, match="'line_no': 5"):
        load_labelled(
            make_lines_df(spark, DIRTY_LINES),
            table_path,
            rejects_path,
            True,
            TINY_LAYOUT,
        )
    assert_rows_equal(spark.read.parquet(table_path), [(102, 1, 2.0, 3.0)])
    assert spark.read.parquet(rejects_path).count() == 8


def test_write_lines_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_lines(create_lines_df(spark, ["1,2"]), str(tmp_path), ["y", "a"])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_export_overwrites_previous_output_and_preserves_precision(spark, tmp_path):
    schema = "label int, features array<double>"
    export_labelled(
        spark.createDataFrame([(0, [9.0, 9.0])], schema), str(tmp_path), TINY_LAYOUT
    )
    export_labelled(
        spark.createDataFrame([(1, [1 / 3, 1e-300])] * 2, schema),
        str(tmp_path),
        TINY_LAYOUT,
    )
    assert (
        read_numeric_csv(spark, str(tmp_path), TINY_LAYOUT.columns).collect()
        == [(1.0, 1 / 3, 1e-300)] * 2
    )
