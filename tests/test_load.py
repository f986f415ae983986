"""End-to-end tests for loading a landing directory, including failures, retries and restarts."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, size

from optionledger.__main__ import main
from optionledger.plans.ingest import load
from optionledger.plans.profit.table import PROFIT_TABLE
from optionledger.sources.claim import FolderBusyError, claimed
from optionledger.sources.store import TableStore
from tests.support import assert_same_rows, collect_rows

FILES = {
    "base_data.csv": (
        "\ufeffSales_Price;VIN;Option_Quantities;Options_Code;Option_Desc;Model_Text\r\n"
        '100;v2;1;o1;"Tow\r\nbar";m1\r\n'
        "200;v1;2;o9;Mats;m1\r\n"
        "n/a;;1;o1;No VIN;m1\r\n"
    ),
    "options_data.csv": 'Model,Option_Code,Option_Desc,Material_Cost\nm1,o1,"Tow\nbar",30\n',
    "vehicle_line_mapping.csv": "nameplate_code|brand|platform|nameplate_display\nm1|North|P1|One",
}
PROFIT_ROWS = [
    ("v1", 2, "o9", "Mats", "m1", 200, 90, 110),
    ("v2", 1, "o1", "Tow", "m1", 100, 30, 70),
]
ROW_COUNTS = {
    "base_data_raw": 3,
    "base_data_structured": 2,
    "base_data_error": 1,
    "options_data_raw": 1,
    "options_data_structured": 1,
    "options_data_error": 1,
    "vehicle_line_mapping_raw": 1,
    "vehicle_line_mapping_structured": 1,
    "vehicle_line_mapping_error": 0,
    PROFIT_TABLE: 2,
}
OTHER_SALES = {"base_data.csv": "VIN,Sales_Price\n" + "old,1\n" * 5}


class SimulatedCrash(Exception):
    """Raised to deliberately abort a run."""


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    """Record the load's retry delays, in seconds, instead of sleeping."""
    delays = []
    monkeypatch.setattr(load, "time", SimpleNamespace(sleep=delays.append))
    return delays


def write_delivery(folder: Path, overrides: dict[str, str | None] | None = None) -> str:
    folder.mkdir()
    for name, body in (FILES | (overrides or {})).items():
        if body is not None:
            (folder / name).write_bytes(body.encode())
    return str(folder)


def row_counts(output_dir: Path) -> dict[str, int]:
    """Count rows in every entry except `_replaced`, so orphaned staging directories show up too."""
    return {
        p.name: pq.read_table(p).num_rows
        for p in output_dir.iterdir()
        if p.name != "_replaced"
    }


def load_until(spark, landing_dir: str, output_dir: Path, last_table: str) -> list[str]:
    written_tables = []

    def record_write(table: str) -> None:
        written_tables.append(table)
        if table == last_table:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        load.load_folder(spark, landing_dir, str(output_dir), on_written=record_write)
    return written_tables


def test_rerun_after_success_reloads_all_tables(spark, tmp_path):
    landing_dir = write_delivery(tmp_path / "in")
    output_dir = tmp_path / "out"
    for _ in range(2):
        written_tables = []
        profit_df = load.load_folder(
            spark, landing_dir, str(output_dir), on_written=written_tables.append
        )
        assert collect_rows(profit_df) == PROFIT_ROWS
        assert row_counts(output_dir) == ROW_COUNTS and sorted(
            written_tables
        ) == sorted(ROW_COUNTS)
    assert (
        not pq.read_table(output_dir / "base_data_raw").schema.field("content").nullable
    )


@pytest.mark.parametrize("last_table", ["base_data_raw", "options_data_structured"])
def test_restart_writes_only_remaining_tables(spark, tmp_path, last_table):
    landing_dir = write_delivery(tmp_path / "in")
    output_dir = tmp_path / "out"
    load.load_folder(
        spark, write_delivery(tmp_path / "earlier", OTHER_SALES), str(output_dir)
    )
    before = load_until(spark, landing_dir, output_dir, last_table)
    after = []
    profit_df = load.load_folder(
        spark, landing_dir, str(output_dir), on_written=after.append
    )
    assert sorted(before + after) == sorted(ROW_COUNTS)
    assert (
        collect_rows(profit_df) == PROFIT_ROWS and row_counts(output_dir) == ROW_COUNTS
    )


def test_restart_with_different_input_reloads_all_tables(spark, tmp_path):
    output_dir = tmp_path / "out"
    load_until(
        spark,
        write_delivery(tmp_path / "earlier", OTHER_SALES),
        output_dir,
        "base_data_raw",
    )
    load.load_folder(spark, write_delivery(tmp_path / "in"), str(output_dir))
    assert row_counts(output_dir) == ROW_COUNTS


def test_failed_step_is_retried_once(spark, tmp_path, monkeypatch, waits):
    attempts = []
    original_replace = TableStore.replace

    def fail_first_attempt(store, table, *args, **kwargs):
        attempts.append(table)
        if attempts.count(table) == 1:
            raise OSError("A made-up outage")
        return original_replace(store, table, *args, **kwargs)

    monkeypatch.setattr(TableStore, "replace", fail_first_attempt)
    load.load_folder(
        spark, write_delivery(tmp_path / "in"), str(tmp_path / "out"), retry_seconds=7
    )
    assert sorted(attempts) == sorted([*ROW_COUNTS] * 2) and waits == [7] * len(
        ROW_COUNTS
    )


def test_unparseable_number_fails_fast_without_partial_table(spark, tmp_path, waits):
    landing_dir = write_delivery(
        tmp_path / "in", {"base_data.csv": "VIN,Sales_Price\nv,1\nv,EUR 120\n"}
    )
    with pytest.raises(
        Exception, match="Unreadable Sales_Price in base_data: 'EUR 120'"
    ):
        load.load_folder(spark, landing_dir, str(tmp_path / "out"))
    unwritten_tables = {"base_data_structured", PROFIT_TABLE}
    assert (
        set(os.listdir(tmp_path / "out")) == set(ROW_COUNTS) - unwritten_tables
        and not waits
    )


def test_rejects_delivery_with_missing_file(spark, tmp_path):
    landing_dir = write_delivery(
        tmp_path / "in", {"options_data.csv": None, "options_data_v2.csv": "Model"}
    )
    with pytest.raises(FileNotFoundError, match="options_data.csv"):
        load.load_folder(spark, landing_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejects_concurrent_run(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    with claimed(TableStore(spark, output_dir).root), pytest.raises(FolderBusyError):
        load.load_folder(spark, write_delivery(tmp_path / "in"), output_dir)


def test_empty_files_produce_empty_tables(spark, tmp_path):
    landing_dir = write_delivery(tmp_path / "in", dict.fromkeys(FILES, ""))
    load.load_folder(spark, landing_dir, str(tmp_path / "out"))
    assert row_counts(tmp_path / "out") == dict.fromkeys(ROW_COUNTS, 0)


def test_extra_columns_are_added_to_raw_tables(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    extra_columns = {"width": size("fields"), "content": lit("x")}
    profit_df = load.load_folder(
        spark, write_delivery(tmp_path / "in"), output_dir, extra_columns=extra_columns
    )
    assert collect_rows(
        TableStore(spark, output_dir).read("options_data_raw").select("width")
    ) == [(4,)]
    assert collect_rows(profit_df) == PROFIT_ROWS


@pytest.mark.parametrize(
    ("setting", "body"),
    [
        ("", "Plant Code,Lines\n P7,3\n,4\n"),
        ('delimiter=":"', "a,b:Plant Code:Lines\n:P7:3\n::4"),
    ],
    ids=["found delimiter", "given delimiter"],
)
def test_cli_loads_additional_source_from_config(spark, tmp_path, setting, body):
    config_path = tmp_path / "sources.toml"
    output_dir = str(tmp_path / "out")
    config_path.write_text(
        '[plants]\nfields = [{header = "Plant Code", required = true},'
        ' {header = "Lines", kind = "whole"}]\n' + setting
    )
    landing_dir = write_delivery(tmp_path / "in", {"plants.csv": body})
    main(["load", landing_dir, output_dir, "--sources", str(config_path)])
    store = TableStore(spark, output_dir)
    assert store.read("plants_structured").columns == ["plant_code", "lines"]
    assert_same_rows(collect_rows(store.read("plants_structured")), [("P7", 3)])
    assert store.read("plants_error").count() == 1
