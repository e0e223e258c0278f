"""Tests for reading, casting and exporting snapshot files. The malformed JSON is synthetic."""

import csv
import json
import math
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plumbline.operators import staging
from plumbline.plans import ingest
from plumbline.sources import csv_extract, snapshots
from plumbline.sources.landing import LandedSnapshots
from plumbline.sources.raw_folder import FolderSnapshots
from plumbline.sources.warehouse import MissingInputError
from tests import awkward, build
from tests.build import create_df, raw_who, snapshot_file, text_file
from tests.compare import rows

# (JSON token, expected year, expected value)
TOKENS = [
    ("2003", 2003, 2003.0),
    ('"2003"', 2003, 2003.0),
    ('" 2003 "', 2003, 2003.0),
    ("2003.7", 2003, 2003.7),
    ("-2003.7", -2003, -2003.7),
    ('"2003.7"', None, 2003.7),
    ("1e3", 1000, 1000.0),
    ('"1e3"', None, 1000.0),
    ("true", 1, 1.0),
    ("false", 0, 0.0),
    ('"-nan"', None, math.nan),
    ('"inf"', None, math.inf),
    ("3000000000", None, 3e9),
    *(
        (token, None, None)
        for token in (
            '""',
            '"true"',
            '"12,5"',
            '"1.5d"',
            '"0x1p3"',
            '"2003-01"',
            "null",
            "[1]",
        )
    ),
]


def envelope_from_raw_json(rows_json: str) -> dict:
    """Build a snapshot file from literal JSON rows, for input that Python's serialiser would not produce."""
    file = snapshot_file("2025-01-06/who/deaths.json", [])
    return file | {"content": file["content"].replace("[]", f"[{rows_json}]")}


def staged(spark, file):
    return staging.stage_raw_rows(
        snapshots.raw_rows(create_df(spark, "snapshot_files", [file])),
        "who",
        by=["row_pos"],
    )


def test_numeric_casts_depend_on_json_type(spark):
    file = envelope_from_raw_json(
        ", ".join(
            f'{{"TimeDim": {token}, "NumericValue": {token}}}' for token, _, _ in TOKENS
        )
    )
    actual = [
        (TOKENS[pos - 1][0], *values)
        for pos, *values in rows(staged(spark, file), "row_pos", "year", "value")
    ]
    assert list(map(repr, actual)) == list(map(repr, TOKENS))


def test_strings_are_preserved_and_field_names_are_case_sensitive(spark):
    file = envelope_from_raw_json(
        '{"Dim1": ""}, {"Dim1": " a "}, {"Dim1": [1, "b"]}, {"Dim1": 2.5}, {"dim1": "a"}, 7'
    )
    expected = ["", " a ", '[1,"b"]', "2.5", None, None]
    assert rows(staged(spark, file), "row_pos", "sex_dimension") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("setting", ["true", "false"])
def test_duplicate_json_key_keeps_last_value_regardless_of_session_config(
    spark, configure, setting
):
    configure({"spark.sql.variant.allowDuplicateKeys": setting})
    assert rows(
        staged(spark, envelope_from_raw_json('{"TimeDim": 1999, "TimeDim": 2000}')),
        "year",
    ) == [(2000,)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == setting


def test_fallback_parser_matches_primary_parser(spark):
    tokens = [*(token for token, _, _ in TOKENS), '{"a": [null]}', '"\\u00e9\\n"']
    rows_json = ", ".join(
        [
            *(f'{{"TimeDim": {x}, "NumericValue": {x}, "Dim1": {x}}}' for x in tokens),
            *tokens,
            "{}",
        ]
    )
    fallback_df = staged(spark, envelope_from_raw_json(f"{rows_json}, {'9' * 5000}"))
    assert repr(rows(fallback_df)) == repr(
        rows(staged(spark, envelope_from_raw_json(f"{rows_json}, 9")))
    )


def test_reads_all_snapshot_files_regardless_of_name_or_size(spark, tmp_path):
    files = [
        file
        for file in awkward.tables()["snapshot_files"]
        if file["file_path"].startswith("raw/2025")
    ]
    names = [
        "_b.json",
        ".c.json",
        "_old/d.json",
        "e:f.json",
        "[g]*.json",
        "deep/er/and/deeper/h.json",
    ]
    files += [snapshot_file(f"2025-03-24/who/{name}", [raw_who(1)]) for name in names]
    build.write_files(tmp_path / "my data", files)
    files_df = FolderSnapshots(spark, str(tmp_path / "my data" / "raw")).files()
    assert rows(files_df, "file_path", "content") == sorted(
        (file["file_path"], file["content"]) for file in files
    )


def test_latest_only_reads_latest_run_folder(spark, tmp_path):
    paths = ["raw/2025-01-06/dhs/a.json", "raw/2025-01-13/who/b.json"]
    build.write_files(tmp_path, [text_file(path, "{}") for path in paths])
    assert rows(
        FolderSnapshots(spark, str(tmp_path / "raw"), latest_only=True).files(),
        "file_path",
    ) == [(paths[1],)]


def test_folder_without_runs_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        FolderSnapshots(spark, str(tmp_path))


def test_extract_is_standard_csv_sorted_across_files(spark, warehouse):
    texts = [text for text in awkward.EDGE_CASE_TEXTS if isinstance(text, str)]
    records = [raw_who(i, Dim1=text) for i, text in enumerate(texts)]
    files_df = create_df(
        spark,
        "snapshot_files",
        [snapshot_file("2025-01-06/who/deaths.json", records[::-1])],
    )
    table = warehouse.table("extract")
    flat_df = staging.flatten(snapshots.raw_rows(files_df), by=["file_path", "row_pos"])
    paths = sorted(
        Path(csv_extract.write_extract(flat_df, table, rows_per_file=2)).glob("*.csv")
    )

    csv_rows = []
    for path in paths:
        with path.open(newline="", encoding="utf-8") as handle:
            csv_rows += csv.DictReader(handle)
    assert len(paths) > 1 and list(csv_rows[0]) == staging.FLAT_COLUMNS
    assert [(row["breakdown"], row["low"]) for row in csv_rows] == [
        (text, "") for text in texts
    ]
    assert rows(csv_extract.read_extract(table), "position", "year") == [
        (n + 1, 2000 + n) for n in range(len(texts))
    ]


@pytest.mark.parametrize(("chosen", "limit"), [(None, 2**21), ("256k", 2**18)])
def test_arrow_batches_respect_default_or_configured_size_limit(
    spark, tmp_path, chosen, limit
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    files = [
        snapshot_file(f"a/who/{i}.json", [raw_who(1, Comments="x" * 100_000)])
        for i in range(60)
    ]
    build.write_files(tmp_path, files)

    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    parsed_df = snapshots.parse_envelopes(
        FolderSnapshots(session, str(tmp_path / "raw")).files().repartition(1)
    )
    sizes = [size for (size,) in rows(parsed_df.select(batch_bytes("content")))]
    assert len(sizes) == len(files) and max(sizes) < limit + 2**17


def reference_sample(raw_snapshots, size, seed):
    """Compute the expected sample for a single snapshot by ranking all of its rows by seeded hash."""
    sample_df = (
        raw_snapshots.rows_as_sent()
        .orderBy(F.xxhash64(F.lit(seed), "file_path", "row_pos"))
        .limit(size)
    )
    return [
        (rank, *row)
        for rank, row in enumerate(rows(sample_df, "n_rows", "row_pos", "row_json"), 1)
    ]
