"""Tests for physical plan properties that results on small datasets would not reveal."""

import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, spark_partition_id, when

from optionledger.jobs import JOBS
from optionledger.operators import joins
from optionledger.plans.extracts import read_cost_rule, read_sales
from optionledger.plans.profit.table import sort_by_vin, build_profit_table
from tests.odd_tables import cost_row, sale_row
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    collect_rows,
    settings,
    write_tables,
)

# The JVM does not JIT-compile methods above this size, so they run several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skew_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    df = spark.range(90_000, numPartitions=8).select(
        key, sha2(F.hex("id"), 256).alias("text")
    )
    with settings(spark, LARGE_DATA_CONFIG | skew_config):
        joined = joins.lookup(df, df.groupBy("key").count(), ["key"])
        result = joined.groupBy("key").agg(F.max("text"), F.max("count"))
        result.collect()
    assert "skew=true" in explain_plan(result)


def test_sort_spreads_duplicate_rows_across_partitions(spark):
    vin = when(col("id") % 3 == 0, "5hot").otherwise(col("id").cast("string"))
    df = spark.range(30_000, numPartitions=32).select(vin.alias("vin"))
    with settings(spark, LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": "20"}):
        partition_sizes = sort_by_vin(df).groupBy(spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < 3000


def test_large_cost_list_join_spreads_duplicate_sales_across_partitions(
    spark, tmp_path
):
    rows = [sale_row(str(i) if i % 3 else "5hot", "o", "9") for i in range(30_000)]
    input_dir = write_tables(
        tmp_path, base_data=rows, options_data=[cost_row("o", "4")]
    )
    sales = read_sales(spark, input_dir).repartition(32)
    with settings(spark, LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": "20"}):
        table = build_profit_table(sales, read_cost_rule(spark, input_dir))
        vins, profits, partition_ids = zip(
            *collect_rows(table.select("vin", "profit", spark_partition_id()))
        )
    assert list(vins) == sorted(vins) and profits == (5,) * 30_000
    assert max(Counter(partition_ids).values()) < 4000


def test_semi_and_anti_joins_handle_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    keys = [(None,), *((str(i),) for i in range(500))]
    left, right = (
        spark.createDataFrame(rows, "key string") for rows in (keys * 2, keys[:40])
    )
    assert_same_rows(collect_rows(joins.semi_join(left, right, ["key"])), keys[:40] * 2)
    assert_same_rows(collect_rows(joins.anti_join(left, right, ["key"])), keys[40:] * 2)


def test_cost_list_is_broadcast_only_below_size_threshold(spark, data_dir, monkeypatch):
    assert read_cost_rule(spark, data_dir).is_small
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert not read_cost_rule(spark, data_dir).is_small


def test_large_cost_list_avoids_broadcast_and_nested_loop_joins(spark, data_dir):
    with settings(spark, LARGE_DATA_CONFIG):
        plan = explain_plan(
            build_profit_table(
                read_sales(spark, data_dir), read_cost_rule(spark, data_dir)
            )
        )
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_sales_are_scanned_once_when_large_cost_list_has_few_distinct_codes(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    rule = read_cost_rule(spark, data_dir)
    plan = explain_plan(rule.apply(read_sales(spark, data_dir)), "formatted")
    assert not rule.is_small and plan.count("base_data.parquet") == 1
    job = JOBS["production_cost_and_profit"]
    assert_matches_sql(job(spark, data_dir), job, data_dir)


def test_fallback_share_sensitivity_scans_sales_once(spark, data_dir):
    with settings(spark, LARGE_DATA_CONFIG):
        plan = explain_plan(
            JOBS["fallback_share_sensitivity"](spark, data_dir), "formatted"
        )
    assert plan.count("base_data.parquet") == 1


def test_reports_prune_unused_columns(spark, data_dir):
    plan = explain_plan(JOBS["mapping_coverage"](spark, data_dir), "formatted")
    assert "struct<vin:string,model_text:string,sales_price:string>" in plan
    assert "body" not in explain_plan(
        JOBS["landing_readiness"](spark, data_dir), "formatted"
    )


def test_per_sale_codegen_stays_within_jit_method_size_limit(spark, data_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            read_cost_rule(spark, data_dir).apply(read_sales(spark, data_dir)),
            JOBS["profit_one_row_per_sale"](spark, data_dir),
            JOBS["profit_per_vehicle"](spark, data_dir),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
