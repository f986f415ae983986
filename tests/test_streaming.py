"""Tests that streaming results are independent of batch boundaries, batch order and restarts."""

import json
import os
import random
import time
from pathlib import Path

import pytest

from optionledger import streaming
from optionledger.jobs import JOBS
from optionledger.plans.ingest import csv_files_to_raw
from optionledger.session import stream_defaults
from optionledger.sources.store import TableStore
from optionledger.streaming.history import HistoryTable
from optionledger.streaming.ingest import QUARANTINE_TABLE
from optionledger.streaming.profit import CURRENT_PROFIT_TABLE
from optionledger.streaming.runner import TriggerConfig
from tests.odd_tables import (
    cost_row,
    cost_feed_row,
    sale_feed_row,
    make_edge_case_rows,
    sale_row,
)
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    assert_same_rows,
    count_shuffles,
    collect_rows,
    run_checks_concurrently,
    run_sql,
    settings,
    capture_writes,
    write_file,
    write_tables,
)

STREAMED_TABLES = ("base_data_feed", "options_data_feed", "landing_files")
SECONDS_PER_DAY = 24 * 3600


def append_third_of_rows(input_dir: Path, part_index: int) -> None:
    """Append a random third of each streamed table, in a file backdated before the previous one."""
    for table in STREAMED_TABLES:
        rows = make_edge_case_rows()[table]
        random.Random(1).shuffle(rows)
        path = input_dir / f"{table}.parquet" / f"{part_index}.parquet"
        write_file(path, table, rows[part_index::3])
        os.utime(path, (0, time.time() - part_index * 100 * SECONDS_PER_DAY))


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash just after it wrote its tables."""
    [commits_dir] = output_dir.glob("_checkpoints/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_restart(name: str):
        input_dir = root / name / "in"
        output_dir = root / name / "out"
        for table in ("base_data", "options_data"):
            write_file(
                input_dir / f"{table}.parquet", table, make_edge_case_rows()[table]
            )
        append_third_of_rows(input_dir, 0)
        JOBS[name](spark, str(input_dir), str(output_dir))
        delete_checkpoint_commit(output_dir, 0)
        append_third_of_rows(input_dir, 1)
        append_third_of_rows(input_dir, 2)
        return JOBS[name](
            spark, str(input_dir), str(output_dir), TriggerConfig(files_per_batch=1)
        )

    with settings(spark, LARGE_DATA_CONFIG):
        return run_checks_concurrently(request, run_with_restart)


@pytest.mark.parametrize("name", streaming.__all__)
def test_results_are_unaffected_by_out_of_order_batches_and_crash(
    spark, odd_dir, interrupted, name
):
    result = interrupted[name].result()
    if name == "stream_files_to_raw":
        assert_same_rows(
            collect_rows(result), collect_rows(csv_files_to_raw(spark, odd_dir))
        )
    else:
        assert_matches_sql(result, JOBS[name], odd_dir)


def test_late_rows_are_quarantined(spark, tmp_path, odd_dir):
    streaming.stream_drop_redelivered(spark, odd_dir, str(tmp_path))
    quarantined_df = (
        TableStore(spark, str(tmp_path)).read(QUARANTINE_TABLE).drop("batch")
    )
    late_rows_sql = "FROM base_data_feed WHERE (landed_at <= extracted_at + INTERVAL 336 HOUR) IS NOT TRUE"
    assert_same_rows(
        collect_rows(quarantined_df), run_sql(late_rows_sql, odd_dir).fetchall()
    )


@pytest.fixture
def after_a_pause(spark, tmp_path, monkeypatch):
    """Run a job on two deliveries 60 days apart; return its rows and the periods its last run read."""

    def run_deliveries(
        job, *deliveries: dict[str, list[tuple]]
    ) -> tuple[list[tuple], set[int]]:
        periods_read = set()
        original_read = HistoryTable.read

        def read_spy(history, periods=None):
            periods_read.update(periods or ())
            return original_read(history, periods)

        monkeypatch.setattr(HistoryTable, "read", read_spy)
        for i, delivery in enumerate(deliveries):
            for table, rows in delivery.items():
                write_file(
                    tmp_path / "in" / f"{table}.parquet" / f"{i}.parquet", table, rows
                )
            backdate_checkpoint(tmp_path / "out", 60 * SECONDS_PER_DAY)
            periods_read.clear()
            result = collect_rows(
                job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
            )
        return result, periods_read

    return run_deliveries


def backdate_checkpoint(output_dir: Path, seconds: int) -> None:
    """Shift the batch timestamps in a stream's checkpoint back by `seconds`."""
    for file in output_dir.glob("_checkpoints/*/offsets/[0-9]*"):
        version, metadata_line, *offsets = file.read_text().split("\n")
        metadata = json.loads(metadata_line)
        metadata["batchTimestampMs"] -= seconds * 1000
        file.write_text("\n".join([version, json.dumps(metadata), *offsets]))
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def test_deduplicates_redelivery_after_downtime_reading_only_its_day(after_a_pause):
    redelivered, other, new = (
        sale_feed_row(row_id, hours) for row_id, hours in ((1, 0), (2, 500), (3, 1))
    )
    rows, days_read = after_a_pause(
        streaming.stream_drop_redelivered,
        {"base_data_feed": [redelivered, other]},
        {"base_data_feed": [redelivered, new]},
    )
    assert sorted(row[0] for row in rows) == [1, 2, 3] and len(days_read) == 1


def test_join_matches_after_downtime_reading_only_nearby_weeks(after_a_pause):
    sales = [sale_feed_row(1, 0), sale_feed_row(2, 5000)], [
        sale_feed_row(1, 0),
        sale_feed_row(3, 1),
    ]
    revisions = [cost_feed_row(7, 1, "5")], [
        cost_feed_row(8, 168, "6"),
        cost_feed_row(9, 170, "7"),
    ]
    rows, weeks_read = after_a_pause(
        streaming.stream_costs_after_sale,
        *[
            {"base_data_feed": s, "options_data_feed": r}
            for s, r in zip(sales, revisions)
        ],
    )
    assert sorted(row[:2] for row in rows) == [(1, 7), (1, 8), (3, 8)]
    assert max(weeks_read) - min(weeks_read) <= 2


def test_stream_defaults_preserve_caller_config_and_revert_on_exit(spark):
    original_conf = spark.conf.getAll
    with stream_defaults(spark):
        assert spark.conf.getAll.items() > original_conf.items()
    assert spark.conf.getAll == original_conf


def test_recosting_most_vehicles_does_not_shuffle_profit_rows(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        tmp_path,
        base_data=[sale_row(f"v{i}", "o" if i % 9 else "x", "9") for i in range(1500)],
        options_data=[cost_row("o", "3"), cost_row("x", "2")],
        base_data_feed=[sale_feed_row(1, 0, vin="v9"), sale_feed_row(2, 0, vin="new")],
        options_data_feed=[cost_feed_row(1, 0, "4")],
    )
    written = capture_writes(monkeypatch, CURRENT_PROFIT_TABLE)
    with settings(spark, LARGE_DATA_CONFIG):
        result = streaming.stream_feeds_to_profit(spark, input_dir)
        assert count_shuffles(written[0], "sales_price") == 1
        assert [count_shuffles(df, "profit") for df in (*written, result)] == [0, 0, 0]
    assert_matches_sql(result, streaming.stream_feeds_to_profit, input_dir)
