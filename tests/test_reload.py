"""Tests for reloading tables from delivered extracts and for the delivery log."""

from datetime import timedelta

from optionledger.plans.ingest import delivery_reload_log, landing_zone_to_profit
from optionledger.plans.plain_sql import load_plain_sql
from optionledger.plans.profit.table import PROFIT_TABLE
from optionledger.sources.catalog import CORE_SOURCES
from optionledger.sources.store import TableStore
from tests import by_hand
from tests.odd_tables import at_hour
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

SALES_HEADER = "VIN,Model_Text,Options_Code,Sales_Price\n"
COSTS_HEADER = "Model;Option_Code;Material_Cost\n"


def make_delivery(
    delivery_id: int, start_hour: int, sales: str, costs: str = "", wait: float = 0
) -> list[tuple]:
    """Build a delivery's three file rows; the empty master data file arrives `wait` seconds later."""
    bodies = SALES_HEADER + sales, COSTS_HEADER + costs, ""
    arrival_times = (
        at_hour(start_hour),
        at_hour(start_hour),
        at_hour(start_hour) + timedelta(seconds=wait),
    )
    return [
        (
            10 * delivery_id + i,
            delivery_id,
            source.file_name,
            arrival_times[i],
            bodies[i],
        )
        for i, source in enumerate(CORE_SOURCES)
    ]


def test_deliveries_load_independently_and_only_latest_valid_is_stored(spark, tmp_path):
    # The unparseable numbers are synthetic test data.
    valid_files = [
        *make_delivery(
            1, 0, "v,m,o,100\nv,n,o,100\nv,m,x,100\n,m,o,n/a", "m;o;10\nm;o;20", 10_000
        ),
        *make_delivery(2, 1, "v,m,o,100", "m;;10"),
        *make_delivery(3, 1, "w,m,,100"),
    ]
    invalid_files = [
        *make_delivery(4, 2, "v,m,o,100", wait=10_000.001),
        *make_delivery(5, 3, "v,m,o,100")[1:],
        *make_delivery(6, 4, "v,m,o,100", "m;unsold;n/a"),
        *make_delivery(7, 9, "v,m,o,100"),
        (79, 7, "notes.txt", at_hour(5), ""),
    ]
    input_dir = write_tables(
        tmp_path / "all", extract_files=valid_files + invalid_files
    )
    output_dir = str(tmp_path / "out")
    assert_same_rows(
        collect_rows(delivery_reload_log(spark, input_dir, output_dir)),
        [
            (1, at_hour(0), "loaded", 6, 1, 4, 90 + 80 + 85 + 55, False),
            (2, at_hour(1), "loaded", 2, 0, 1, None, False),
            (3, at_hour(1), "loaded", 1, 0, 1, 55, True),
            (4, at_hour(2), "incomplete", None, None, None, None, False),
            (5, at_hour(3), "incomplete", None, None, None, None, False),
            (6, at_hour(4), "failed", None, None, None, None, False),
            (7, at_hour(5), "incomplete", None, None, None, None, False),
        ],
    )
    delivery_reload_log(
        spark, write_tables(tmp_path / "bad", extract_files=invalid_files), output_dir
    )
    stored = TableStore(spark, output_dir).read(PROFIT_TABLE)
    assert collect_rows(stored.select("vin", "profit")) == [("w", 55)]


def test_logged_delivery_totals_match_standalone_load(spark, tmp_path, folder):
    files = read_rows(folder, "extract_files")
    core_names = [source.file_name for source in CORE_SOURCES]
    loaded = delivery_reload_log(spark, folder).filter("status = 'loaded'").collect()
    assert loaded
    for run in loaded:
        delivery_files = [
            f
            for f in files
            if f["delivery_id"] == run.delivery_id and f["file_name"] in core_names
        ]
        delivery_dir = write_tables(
            tmp_path, landing_files=[file.values() for file in delivery_files]
        )
        totals_sql = f"SELECT count(*), sum(profit) FROM ({load_plain_sql(landing_zone_to_profit)})"
        assert run_sql(totals_sql, delivery_dir).fetchall() == [
            (run.profit_rows, run.profit)
        ]
        assert run.raw_rows == sum(
            len(by_hand.parse_records(file["body"])) for file in delivery_files
        )
