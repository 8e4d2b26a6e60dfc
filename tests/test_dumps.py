"""Parsing dump lines. The damaged lines are made up for the tests."""

from itertools import product

import pytest
from pyspark.sql.functions import col

from shelfsight.functions.fields import split_fields
from shelfsight.sources import dumps
from shelfsight.sources.tables import LINES_SCHEMA
from tests.support import assert_rows, make_df, get_physical_plan


def make_lines_df(spark, lines):
    return make_df(
        spark, [(i, "dump.csv", line) for i, line in enumerate(lines)], LINES_SCHEMA
    )


def split_fields_reference(line):
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ";":
            fields.append("")
            state = "start"
        elif character == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(line) for size in range(10) for line in product('\\";', repeat=size)
    ]
    fields_df = make_lines_df(spark, lines).select("line", split_fields(col("line")))
    assert dict(fields_df.collect()) == {
        line: split_fields_reference(line) for line in lines
    }


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 100_000 + '";b', "a;" * 100_000, '"' + "a;" * 100_000]
    fields_df = make_lines_df(spark, lines).select("line", split_fields(col("line")))
    assert dict(fields_df.collect()) == {
        line: split_fields_reference(line) for line in lines
    }


@pytest.mark.parametrize(
    "layout, compat, outcomes",
    [
        (
            dumps.RATINGS,
            False,
            {
                '" 01";"";"7.5";extra': (" 01", "", 7.5),
                "1;User-ID;-1": ("1", "User-ID", -1.0),
                "": "blank",
                '"1";"2";"3': "bad_quotes",
                "User-ID": "header",
                '"1";"2"': "field_count",
                '"1";"2";"7,5"': "bad_number",
                '"1";"2";"1e3"': "bad_number",
                '"1";"2";"7 "': "bad_number",
            },
        ),
        (
            dumps.USERS,
            False,
            {
                'NULL;"a;""b""";NULL': ("NULL", 'a;"b"', None),
                '"1";"x\\";"007"': ("1", "x\\", 7),
                '"1";"x";"30";': "field_count",
                '"1";"x";""': "bad_number",
                '"1";"x";"1234567890"': "bad_number",
            },
        ),
        (
            dumps.USERS,
            True,
            {
                '"1";"x";""30"': ('"1"', '"x"', 30),
                '"1;x";"NULL"': ('"1', 'x"', None),
                '"1";"a;b";"30"': "field_count",
                '"User-ID";"Location";"Age"': "header",
                '"1";"User-ID";"30"': "header_word",
            },
        ),
    ],
)
def test_parse_returns_expected_verdicts_and_values(spark, layout, compat, outcomes):
    parsed = dumps.parse(make_lines_df(spark, outcomes), layout, compat).collect()
    actual = {
        row.line: row[-3:] if row.verdict == "ok" else row.verdict for row in parsed
    }
    assert actual == outcomes


def test_filtering_on_verdict_splits_each_line_once(spark, odd_dir):
    parsed = dumps.parse(
        spark.read.parquet(f"{odd_dir}/rating_lines.parquet"), dumps.RATINGS
    )
    assert (
        get_physical_plan(parsed.filter("verdict = 'ok'")).count("regexp_extract_all")
        == 1
    )


def test_quarantine_records_line_source_and_reason(spark, output):
    lines = make_lines_df(spark, ["User-ID;ISBN;Book-Rating", "1;2;3", "1;2;good", ""])
    stored = dumps.store(lines, dumps.RATINGS, output)
    assert_rows(stored.rows(), [("1", "2", 3.0)])
    assert_rows(
        stored.rejected(),
        [(2, "dump.csv", "1;2;good", "bad_number"), (3, "dump.csv", "", "blank")],
    )
