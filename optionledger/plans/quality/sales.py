"""Checks on the sales extract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    when,
)

from optionledger.functions import numbers, text
from optionledger.operators.costing import SALES_KEYS, has_positive_price
from optionledger.operators.joins import lookup
from optionledger.operators.ordering import SlicedWindow
from optionledger.plans.extracts import (
    count_vehicles,
    read_costs,
    read_nameplates,
    read_sales,
)
from optionledger.sources.catalog import SALES
from optionledger.sources.inputs import read_table
from optionledger.sources.scratch import materialize


def base_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each uncleaned sales field, counting values cleaning would drop, trim or truncate."""
    value = col("value")
    line = col("line")
    cleaned = col("clean")
    checks = {
        "null_rows": value.isNull(),
        "empty_rows": value.isNotNull() & line.isNull(),
        "blank_rows": cleaned == "",
        "padded_rows": (cleaned != "") & (cleaned != line),
        "cut_rows": btrim(value, lit("\n")).contains("\n"),
    }
    profile = (
        read_table(spark, data_dir, SALES.name)
        .unpivot([], SALES.columns, "field", "value")
        .groupBy("field", "value")
        .count()
        .withColumn("line", text.first_line(value))
        .withColumn("clean", text.trim(line))
        .groupBy("field")
        .agg(
            *[
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in checks.items()
            ],
            count_distinct(cleaned).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )
    # Return a row for every field, even if the extract is empty.
    fields = spark.range(1).select(explode(lit(SALES.columns)).alias("field"))
    return fields.join(profile, "field", "left").fillna(0, [*checks, "distinct_values"])


def repeated_option_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find options booked more than once on a vehicle, and the revenue exact duplicates add."""
    return (
        read_sales(spark, data_dir, having=("vin", "options_code"))
        .groupBy(SALES.columns)
        .count()
        .groupBy("vin", "options_code")
        .agg(
            F.sum("count").alias("sale_count"),
            count("*").alias("distinct_sales"),
            F.min("sales_price").alias("min_price"),
            F.max("sales_price").alias("max_price"),
            F.sum(numbers.times("sales_price", col("count") - 1)).alias(
                "repeated_revenue"
            ),
        )
        .filter(col("sale_count") > 1)
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each model as `mapped`, `unmapped`, `ambiguous` or `unsold` against master data."""
    model_sales = (
        read_sales(spark, data_dir)
        .groupBy(col("model_text").alias("model"))
        .agg(
            count("*").alias("sale_count"),
            count_vehicles(),
            F.sum("sales_price").alias("revenue"),
        )
    )
    variant_counts = (
        read_nameplates(spark, data_dir)
        .distinct()
        .groupBy(col("nameplate_code").alias("model"))
        .agg(count("*").alias("variants"))
    )
    status = (
        when(col("variants") == 0, "unmapped")
        .when(col("sale_count") == 0, "unsold")
        .when(col("variants") > 1, "ambiguous")
        .otherwise("mapped")
    )
    count_columns = ["variants", "sale_count", "vehicles"]
    return (
        model_sales.join(variant_counts, "model", "full")
        .fillna(0, count_columns)
        .withColumns({"status": status, "revenue": numbers.or_zero("revenue")})
        .select("model", "status", *count_columns, "revenue")
    )


def repair_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a value for a sale's missing model or option code if there is exactly one candidate.

    The model is inferred from the vehicle's other sales, and the code from the cost rows with the
    same model and description.
    """
    sales = read_sales(spark, data_dir)
    model = text.null_if_empty("model_text")
    code = text.null_if_empty("options_code")
    incomplete_sales = materialize(sales.filter(model.isNull() | code.isNull()))
    vins_missing_model = (
        incomplete_sales.filter(model.isNull() & (col("vin") != ""))
        .select("vin")
        .distinct()
    )
    vehicle_models = (
        lookup(sales, vins_missing_model, ["vin"], "semi")
        .groupBy("vin")
        .agg(_single_distinct_value(model).alias("vehicle_model"))
    )
    codes_by_description = (
        read_costs(spark, data_dir)
        .filter(col("option_desc") != "")
        .groupBy(col("model").alias("repaired_model"), "option_desc")
        .agg(
            _single_distinct_value(text.null_if_empty("option_code")).alias(
                "described_code"
            )
        )
    )
    with_model = lookup(incomplete_sales, vehicle_models, ["vin"])
    with_model = with_model.withColumn(
        "repaired_model", coalesce(model, "vehicle_model")
    )
    return lookup(
        with_model, codes_by_description, ["repaired_model", "option_desc"]
    ).select(
        *SALES.columns,
        "repaired_model",
        coalesce(code, "described_code").alias("repaired_code"),
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 3, min_sales: int = 5
) -> DataFrame:
    """Flag paid sales priced more than `factor` times above or below their pair's median.

    Uses the exact lower median, and only checks pairs with at least `min_sales` paid sales.
    """
    sales = (
        read_sales(spark, data_dir)
        .filter(has_positive_price())
        .dropna(subset=SALES_KEYS)
    )
    price_window = SlicedWindow(SALES_KEYS, ["sales_price"])
    histogram = price_window.slice(sales.groupBy(*SALES_KEYS, "sales_price").count())
    price = col("sales_price")
    median = col("median_price")
    medians = (
        price_window.with_running_sums(histogram, rank=col("count"))
        .groupBy(*SALES_KEYS)
        .agg(
            F.min(when(col("rank") * 2 >= col("rank_total"), price)).alias(
                "median_price"
            ),
            F.sum("count").alias("group_sales"),
        )
        .filter(col("group_sales") >= min_sales)
    )
    direction = when(price > numbers.times(median, lit(factor)), "high").when(
        numbers.times(price, lit(factor)) < median, "low"
    )
    # Find outliers among the distinct prices first, so only a small table is joined to the sales.
    outlier_prices = materialize(
        lookup(histogram, medians, SALES_KEYS, "inner")
        .select(*SALES_KEYS, price, median, "group_sales", direction.alias("direction"))
        .dropna(subset="direction")
    )
    return lookup(
        sales.select("vin", *SALES_KEYS, price),
        outlier_prices,
        [*SALES_KEYS, "sales_price"],
        "inner",
    )


def _single_distinct_value(value: Column) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if it has none or several."""
    return when(F.min(value) == F.max(value), F.min(value))
