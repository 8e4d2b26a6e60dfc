import gzip

import pytest

from shelfsight.sources import text_files
from shelfsight.sources.tables import LINES_SCHEMA
from tests.support import assert_rows, make_df, overridden, write_files


@pytest.mark.parametrize("n_parts", [1, 7])
def test_lines_round_trip_through_text_files(spark, output, n_parts):
    names = ["a.txt", "007", "with space+%=:/.csv", ""]
    lines = ["", "", " padded ", '"quoted"\t\\', "é \x85😀"]
    bom_lines = ["\ufeffa", "\ufeffa", "\ufeff\ufeff", "\ufffe", "\ufffe\ufeffb"]
    rows = [(name, line) for name in names for line in bom_lines + lines]
    df = make_df(spark, rows, "file_name STRING, line STRING").coalesce(n_parts)
    text_files.write_lines(df, output)
    assert_rows(text_files.read_lines(spark, output), rows)


def test_line_order_is_preserved_across_interleaved_files(spark, output):
    rows = [(3 * n - 500, "zay"[n // 40 % 3], str(n)) for n in range(1, 400)]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        text_files.write_lines(
            make_df(spark, rows[::-1], LINES_SCHEMA), output, in_order=True
        )
    expected = [(int(line), name, line) for _, name, line in rows]
    assert_rows(text_files.read_numbered_lines(spark, output), expected)


def test_read_lines_preserves_plain_and_compressed_file_names(spark, tmp_path):
    (tmp_path / "a b+c%.txt").write_bytes(b"one\r\ntwo")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"three\n"))
    expected = [
        ("a b+c%.txt", "one"),
        ("a b+c%.txt", "two"),
        ("packed.txt.gz", "three"),
    ]
    assert_rows(text_files.read_lines(spark, str(tmp_path)), expected)
    assert_rows(text_files.read_lines(spark, f"{tmp_path}/packed.txt.gz"), expected[2:])
    assert_rows(text_files.read_lines(spark, f"{tmp_path}/*.gz"), expected[2:])


def test_encodings(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes("coruña".encode("latin-1"))
    assert text_files.read_lines(spark, str(tmp_path)).first().line == "coru\ufffda"
    assert (
        text_files.read_lines(spark, str(tmp_path), "ISO-8859-1").first().line
        == "coruña"
    )


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    files = {
        "a.txt": range(1, 301),
        "b.txt": range(301, 303),
        "c.txt": range(303, 2001),
    }
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered = text_files.read_numbered_lines(spark, write_files(tmp_path, files))
    assert_rows(
        numbered,
        [(n, name, str(n)) for name, numbers in files.items() for n in numbers],
    )
