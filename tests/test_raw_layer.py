"""Tests for raw-layer ingestion of delimited files and JSON Lines, against Python's `csv` and `json`."""

import csv
import io
import json
import random

import pytest
from pyspark.sql.functions import col, lit, octet_length

from optionledger.operators import records
from optionledger.plans.ingest import csv_files_to_raw, raw, raw_extra_columns
from optionledger.sources import landing
from optionledger.sources.catalog import SALES
from optionledger.sources.inputs import read_table
from optionledger.sources.store import TableStore
from optionledger.streaming import stream_files_to_raw
from tests import by_hand
from tests.support import assert_same_rows, read_rows, collect_rows, settings


def canonical(document: dict | str) -> str:
    parsed = json.loads(document) if isinstance(document, str) else document
    return json.dumps(parsed, sort_keys=True)


def random_file(rng: random.Random, num_rows: int) -> str:
    """Generate well-formed CSV text with random values full of quotes, delimiters and line breaks."""
    body = io.StringIO()
    writer = csv.writer(
        body,
        delimiter=rng.choice(",\t; :|"),
        lineterminator=rng.choice(["\n", "\r\n", "\r"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(rng.choices(["a", "b", "c", "A", "null", ""], k=3))
    for _ in range(num_rows):
        values = (
            "".join(rng.choices('xé"\\\n\n,;| \t', k=rng.randrange(6)))
            for _ in range(5)
        )
        writer.writerow(list(values)[: rng.choice([0, 1, 3, 3, 3, 3, 5])])
    return rng.choice(["", "\ufeff"]) + body.getvalue()


def test_parses_edge_case_records(spark):
    lines = [
        "\ufeffVIN,Desc,Price",
        'v1,"a\r\nb",1',
        "v2,,2",
        'v3,"",3',
        "",
        "v4,x",
        "v5,x,5,extra,more",
        'v6,"say ""hi"" \\ é",6',
        '" v7 ", 19" rim ,7',
    ]
    files = spark.createDataFrame([("\r\n".join(lines),)], "body string")
    assert [content for (content,) in collect_rows(records.files_to_raw(files))] == [
        '{"VIN":"v1","Desc":"a\\nb","Price":"1"}',
        '{"VIN":"v2","Desc":"","Price":"2"}',
        '{"VIN":"v3","Desc":"","Price":"3"}',
        '{"VIN":"v4","Desc":"x","Price":null}',
        '{"VIN":"v5","Desc":"x","Price":"5","null":["extra","more"]}',
        '{"VIN":"v6","Desc":"say \\"hi\\" \\\\ é","Price":"6"}',
        '{"VIN":" v7 ","Desc":" 19\\" rim ","Price":"7"}',
    ]


def test_random_csv_dialects_match_reference_parser(spark):
    rng = random.Random(1)
    bodies = [random_file(rng, rng.randrange(12)) for _ in range(400)]
    files = spark.createDataFrame(
        [(file_id, "f.csv", body) for file_id, body in enumerate(bodies)],
        "file_id bigint, file_name string, body string",
    )
    actual = collect_rows(records.landing_files_to_raw(files))
    assert_same_rows(
        [
            (file_id, fields, canonical(content))
            for file_id, _, fields, content in actual
        ],
        [
            (file_id, fields, canonical(document))
            for file_id, body in enumerate(bodies)
            for fields, document in by_hand.parse_records(body)
        ],
    )


def test_long_quoted_field_is_not_truncated(spark):
    value = 'a "quoted" word,\n' * 50_000
    body = 'x,y\n1,"' + value.replace('"', '""') + '"'
    [(content,)] = collect_rows(
        records.files_to_raw(spark.createDataFrame([(body,)], "body string"))
    )
    assert json.loads(content) == {"x": "1", "y": value}


def read_landing_files(
    spark, input_dir, **size_options
) -> tuple[list[tuple], list[int]]:
    """Return the documents parsed from a directory's files and the byte size of each chunk read."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        chunks = landing.read_files(spark, str(input_dir), **size_options)
        documents = [
            (canonical(content),)
            for (content,) in collect_rows(records.files_to_raw(chunks))
        ]
        return documents, [
            size for (size,) in collect_rows(chunks.select(octet_length("body")))
        ]


def write_landing_files(directory, bodies: list[str]) -> None:
    for i, body in enumerate(bodies):
        (directory / f"{i}.csv").write_bytes(body.encode())


@pytest.mark.parametrize("piece_bytes", [1, 60])
def test_large_files_are_split_at_record_boundaries(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    bodies = [random_file(rng, num_rows) for num_rows in (0, 1, 150, 150, 150)]
    bodies.append('\n\na,b\n1,"' + "long\n" * 40 + '"\n2,19" rim\n3,no final line end')
    write_landing_files(tmp_path, bodies)
    actual, chunk_sizes = read_landing_files(
        spark, tmp_path, whole_file_bytes=100, piece_bytes=piece_bytes
    )
    assert len(chunk_sizes) > 50
    assert_same_rows(
        actual,
        [
            (canonical(document),)
            for body in bodies
            for _, document in by_hand.parse_records(body)
        ],
    )


def test_malformed_quoting_parses_identically_whole_or_chunked(spark, tmp_path):
    rng = random.Random(1)
    write_landing_files(
        tmp_path, ["a,b\n" + "".join(rng.choices('x,,""\n\n', k=30)) for _ in range(40)]
    )
    whole_file_rows, _ = read_landing_files(spark, tmp_path)
    chunked_rows, _ = read_landing_files(
        spark, tmp_path, whole_file_bytes=0, piece_bytes=4
    )
    assert_same_rows(chunked_rows, whole_file_rows)


@pytest.mark.parametrize("whole_file_bytes", [0, 10_000], ids=["cut", "whole"])
def test_unterminated_quote_affects_only_one_field(spark, tmp_path, whole_file_bytes):
    write_landing_files(tmp_path, ['a,b\n1,"x\n' + '2,""\n' * 300])
    actual, chunk_sizes = read_landing_files(
        spark, tmp_path, whole_file_bytes=whole_file_bytes, piece_bytes=50
    )
    expected = [{"a": "1", "b": '"x'}, *[{"a": "2", "b": ""}] * 300]
    assert_same_rows(actual, zip(map(canonical, expected)))
    assert whole_file_bytes or max(chunk_sizes) < 60


def test_oversized_record_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "LONGEST_RECORD", 500)
    write_landing_files(tmp_path, ['a,b\n1,"x\n' + "2,3\n" * 300 + '4,19"\n'])
    with pytest.raises(ValueError, match="0.csv has over 500 characters"):
        read_landing_files(spark, tmp_path, whole_file_bytes=0, piece_bytes=50)


def test_space_and_colon_are_only_fallback_delimiters(spark):
    expected = {
        "Plant Code,Lines": ["Plant Code", "Lines"],
        "a:b c|d;e": ["a:b c", "d;e"],
        "Plant Code:Lines": ["Plant Code", "Lines"],
        '"a,""b"";\nc" "d:e"': ['a,"b";\nc', "d:e"],
        '19" rim;"b"': ['19" rim', "b"],
        "alone": ["alone"],
    }
    files = spark.createDataFrame(
        [(f"{line}\n1,2",) for line in expected], "body string"
    )
    assert collect_rows(records.with_header(files).select("header")) == [
        (tuple(names),) for names in expected.values()
    ]


@pytest.mark.parametrize("job", [csv_files_to_raw, stream_files_to_raw])
def test_ingested_landing_files_are_partitioned_by_source(spark, tmp_path, job, folder):
    stored = collect_rows(job(spark, folder, str(tmp_path)))
    assert_same_rows(
        [(*row, canonical(content)) for *row, content in stored],
        [
            (file["file_id"], file["file_name"][:-4], fields, canonical(document))
            for file in read_rows(folder, "landing_files")
            if file["file_name"].endswith(".csv")
            for fields, document in by_hand.parse_records(file["body"])
        ],
    )
    assert any("è" in content for *_, content in stored)
    assert list(tmp_path.glob("*/source=base_data/*.parquet"))


def test_json_lines_file_loads_atomically(spark, tmp_path):
    staging_dir = tmp_path / "staged"
    staging_dir.mkdir()
    (staging_dir / "good.json").write_text(
        '{"content": "a", "n": 1}\n \n{"content": ""}\r\n'
    )
    (staging_dir / "bad.json").write_text('{"content": "b"}\n{"content": 1}\n{"cont')
    loaded = raw.load_json_files(spark, str(staging_dir), str(tmp_path / "out"))
    assert_same_rows(collect_rows(loaded.select("content")), [("a",), ("",)])
    [(path, bad_lines)] = collect_rows(
        TableStore(spark, str(tmp_path / "out")).read(raw.REJECTED_FILES)
    )
    assert path.endswith("/bad.json") and bad_lines == 2


def test_rows_round_trip_through_json(spark, odd_dir):
    serialized = collect_rows(raw_extra_columns(spark, odd_dir, {"vin": col("vin")}))
    assert all(list(json.loads(content)) == SALES.headers for content, _ in serialized)
    assert_same_rows(
        [(*json.loads(content).values(), vin) for content, vin in serialized],
        [(*row.values(), row["vin"]) for row in read_rows(odd_dir, SALES.name)],
    )


def test_extra_columns_are_optional_and_never_replace_content(spark, odd_dir):
    sales = read_table(spark, odd_dir, SALES.name)
    base = records.texts_to_raw(sales, SALES)
    extended = records.texts_to_raw(sales, SALES, {"CONTENT": lit("x"), "one": lit(1)})
    assert (base.columns, extended.columns) == (["content"], ["content", "one"])
    assert collect_rows(extended.select("content")) == collect_rows(base)
