"""Tests that stored tables reach the same state however feeds are batched, ordered or replayed."""

import random
from pathlib import Path

import pytest

from optionledger.plans.changes import (
    cost_revision_upsert,
    profit_restatement,
    vehicle_redelivery_merge,
)
from optionledger.plans.changes.costs import CURRENT_COSTS
from optionledger.plans.changes.vehicles import CURRENT_SALES
from optionledger.plans.ingest import base_data_structured
from optionledger.plans.profit.table import PROFIT_TABLE, production_cost_and_profit
from optionledger.sources.catalog import COSTS, SALES
from optionledger.sources.store import TableStore
from optionledger.streaming.profit import get_profit_changelog, stream_feeds_to_profit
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
    run_sql,
    settings,
    read_stored_column,
    capture_writes,
    write_file,
    write_tables,
)

USABLE_SALES_SQL = "FROM {{feed_sales}} WHERE vin <> '' AND extracted_at IS NOT NULL"
FULL_REBUILD_SQL = """
    WITH sales AS {{sales}}, costs AS (SELECT * EXCLUDE (revised_at) FROM {{cost_revision_upsert}})
    SELECT * EXCLUDE (rule) FROM {{cost_rule}}
"""


@pytest.mark.parametrize(
    ("job", "source", "table", "usable"),
    [
        (cost_revision_upsert, COSTS, CURRENT_COSTS, "FROM {{revisions}}"),
        (vehicle_redelivery_merge, SALES, CURRENT_SALES, USABLE_SALES_SQL),
    ],
    ids=["costs", "sales"],
)
def test_incremental_load_matches_sql_and_is_idempotent(
    spark, tmp_path, odd_dir, job, source, table, usable
):
    tables = make_edge_case_rows()
    output_dir = str(tmp_path / "out")
    feed = tables[source.feed_table]
    distinct_rows = sorted(set(feed), key=repr)
    sampled = set(random.Random(1).sample(distinct_rows, len(distinct_rows) // 2))
    first, second = (
        [row for row in feed if (row in sampled) is in_sample]
        for in_sample in (True, False)
    )

    for index, batch in enumerate([first, second, first]):
        input_dir = write_tables(
            tmp_path / str(index), **tables | {source.feed_table: batch}
        )
        result_df = job(spark, input_dir, output_dir)
    assert_matches_sql(result_df, job, odd_dir)
    store = TableStore(spark, output_dir)
    assert store.read(table).filter("batch = 3").isEmpty(), "the repeat writes no row"
    rejected_count = len(feed) - len(run_sql(usable, odd_dir).fetchall())
    assert store.read(f"{table}_error").count() == rejected_count


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of every file under `directory`, keyed by path."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in directory.rglob("*")
        if file.is_file()
    }


def restate_and_check(
    spark, input_dir: str, output_dir: Path, feed: list[tuple]
) -> set[str]:
    """Restate with the given cost feed, check the stored table, and return the reported codes."""
    write_file(Path(input_dir, f"{COSTS.feed_table}.parquet"), COSTS.feed_table, feed)
    report = collect_rows(profit_restatement(spark, input_dir, str(output_dir)))
    stored_df = TableStore(spark, str(output_dir)).read(PROFIT_TABLE)
    assert_same_rows(
        collect_rows(stored_df), run_sql(FULL_REBUILD_SQL, input_dir).fetchall()
    )
    vins = [
        vin
        for file_vins in read_stored_column(output_dir / PROFIT_TABLE, "vin")
        for vin in file_vins
    ]
    assert vins == sorted(vins)
    return {code for _, code, *_ in report}


@pytest.mark.parametrize(
    "changes", [{}, {COSTS.name: []}], ids=["usual", "empty cost list"]
)
def test_restatement_matches_full_rebuild_and_rerun_writes_nothing(
    spark, tmp_path, changes
):
    tables = make_edge_case_rows() | changes
    output_dir = tmp_path / "out"
    input_dir = write_tables(tmp_path / "in", **tables)
    feed = tables[COSTS.feed_table]
    with settings(spark, LARGE_DATA_CONFIG):
        assert (
            len(
                restate_and_check(
                    spark,
                    input_dir,
                    output_dir,
                    [row for row in feed if "B1" not in row[-1]],
                )
            )
            > 1
        )
        assert restate_and_check(spark, input_dir, output_dir, feed) == {"B1"}
        before = get_file_mtimes(output_dir)
        assert (
            restate_and_check(spark, input_dir, output_dir, feed) == {"B1"}
            and get_file_mtimes(output_dir) == before
        )


def test_restatement_does_not_reuse_tables_from_other_jobs_or_extracts(spark, tmp_path):
    tables = make_edge_case_rows()
    output_dir = tmp_path / "out"
    input_dir = write_tables(tmp_path / "in", **tables)
    feed = tables[COSTS.feed_table]
    base_data_structured(spark, input_dir, str(output_dir))
    for _ in range(2):
        production_cost_and_profit(spark, input_dir, str(output_dir))
        restate_and_check(spark, input_dir, output_dir, feed)
    write_file(
        Path(input_dir, "base_data.parquet"), SALES.name, tables[SALES.name][:50]
    )
    restate_and_check(spark, input_dir, output_dir, feed)


def test_update_rewrites_only_affected_vin_ranges_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    sales = [
        sale_row(f"v{index:03}", "rare" if index == 299 else "o", "9")
        for index in range(300)
    ]
    input_dir = write_tables(tmp_path / "in", base_data=sales)
    output_dir = tmp_path / "out"
    feed = [
        cost_feed_row(1, 0, "1"),
        cost_feed_row(2, 0, "2", "rare"),
        cost_feed_row(3, 1, "3"),
    ]
    with settings(spark, LARGE_DATA_CONFIG):
        restate_and_check(spark, input_dir, output_dir, feed[:1])
        before = set((output_dir / PROFIT_TABLE).glob("part-*"))
        restate_and_check(spark, input_dir, output_dir, feed[:2])
        assert (
            len(before) == 3
            and len(before & set((output_dir / PROFIT_TABLE).glob("part-*"))) == 2
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(TableStore, "replace_parts", None)
        restate_and_check(spark, input_dir, output_dir, feed)
    restate_and_check(spark, input_dir, output_dir, feed)


def test_restatement_shuffles_sales_once_per_cost_calculation(
    spark, tmp_path, monkeypatch
):
    sales = [sale_row(f"v{index:03}", "oxy"[index % 3], "9") for index in range(300)]
    input_dir = write_tables(
        tmp_path / "in", base_data=sales, options_data=[cost_row("x", "2")]
    )
    written_dfs = capture_writes(monkeypatch, PROFIT_TABLE)
    with settings(spark, LARGE_DATA_CONFIG):
        assert restate_and_check(
            spark, input_dir, tmp_path / "out", [cost_feed_row(1, 0, "1")]
        ) == {"o"}
        assert [count_shuffles(df, "sales_price") for df in written_dfs] == [1, 1]


def test_streaming_profit_writes_only_vehicles_affected_by_batch(spark, tmp_path):
    sales = [
        sale_row("sent", "x", "9"),
        sale_row("recosted", "y", "9", "n"),
        sale_row("left", "x", "9"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        base_data=sales,
        options_data=[cost_row("o", "30")],
        base_data_feed=[
            sale_feed_row(1, 0, vin="sent"),
            sale_feed_row(2, 0, "n/a", vin="left"),
        ],
        options_data_feed=[cost_feed_row(1, 0, "4", "y")],
    )
    stream_feeds_to_profit(spark, input_dir, str(tmp_path / "out"))
    store = TableStore(spark, str(tmp_path / "out"))
    written_df = (
        get_profit_changelog(store)
        .written_since(1)
        .select("vin", "options_code", "profit")
    )
    assert_same_rows(
        collect_rows(written_df), [("sent", "o", 70), ("recosted", "y", 5)]
    )
    assert store.read(f"{CURRENT_SALES}_error").count() == 1
