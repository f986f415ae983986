"""Test how often a load shuffles the sales when the cost table is too large to broadcast."""

from pathlib import Path

import pytest

from optionledger.operators import joins
from optionledger.plans.ingest.load import load_folder
from optionledger.plans.profit.table import PROFIT_TABLE
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    count_shuffles,
    collect_rows,
    settings,
    read_stored_column,
    capture_writes,
)
from tests.test_load import FILES, PROFIT_ROWS


@pytest.fixture
def folders(spark, tmp_path):
    """Yield landing and output directories, with the session configured for large-table plans."""
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    for name, body in FILES.items():
        (landing_dir / name).write_bytes(body.encode())
    with settings(spark, LARGE_DATA_CONFIG):
        yield str(landing_dir), str(tmp_path / "out")


def test_load_shuffles_sales_once(spark, folders, monkeypatch):
    written_dfs = capture_writes(monkeypatch, PROFIT_TABLE)
    assert_same_rows(collect_rows(load_folder(spark, *folders)), PROFIT_ROWS)
    assert [count_shuffles(df, "sales_price") for df in written_dfs] == [1]


def test_frequent_options_are_dictionary_encoded_before_shuffle(
    spark, folders, monkeypatch
):
    landing_dir, output_dir = folders
    sales = [
        (f"v{n:03}", 1, "o1", f"Mat {n}" if n < 20 else "Tow", "m1", 100)
        for n in range(200)
    ]
    files = {
        "base_data.csv": [
            "VIN,Option_Quantities,Options_Code,Option_Desc,Model_Text,Sales_Price",
            *(",".join(map(str, sale)) for sale in reversed(sales)),
        ],
        "options_data.csv": [
            "Model,Option_Code,Option_Desc,Material_Cost",
            *(f"m{n},o1,Tow,30" for n in range(20)),
        ],
    }
    for name, lines in files.items():
        Path(landing_dir, name).write_text("\n".join(lines))

    dataframe_cls = type(spark.range(0))
    shuffled_rows = []
    original_repartition = dataframe_cls.repartitionById

    def spy_repartition(df, *args):
        if "sales_price" in df.columns:
            shuffled_rows.extend(collect_rows(df.select("options_code", "option_desc")))
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionById", spy_repartition)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    written_dfs = capture_writes(monkeypatch, PROFIT_TABLE)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert_same_rows(
            collect_rows(load_folder(spark, landing_dir, output_dir)),
            [(*sale, 30, 70) for sale in sales],
        )
        assert [count_shuffles(df, "sales_price") for df in written_dfs] == [1]
    assert sum(read_stored_column(Path(output_dir, PROFIT_TABLE), "vin"), []) == [
        sale[0] for sale in sales
    ]
    assert_same_rows(
        shuffled_rows, [sale[2:4] for sale in sales[:20]] + [(None, None)] * 180
    )


def test_restarted_load_shuffles_sales_once(spark, folders, monkeypatch):
    def interrupt_after_raw_layer(table: str) -> None:
        if not table.endswith("_raw"):
            raise InterruptedError(table)

    written_dfs = capture_writes(monkeypatch, PROFIT_TABLE)
    with pytest.raises(InterruptedError):
        load_folder(spark, *folders, on_written=interrupt_after_raw_layer)
    assert_same_rows(collect_rows(load_folder(spark, *folders)), PROFIT_ROWS)
    assert [count_shuffles(df, "sales_price") for df in written_dfs] == [1]
