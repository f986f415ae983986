"""Readers for the current cleaned extracts, the input to most jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from optionledger.functions.text import null_if_empty
from optionledger.operators import feeds, layers
from optionledger.operators.costing import CostRule, rename_to_sales_keys
from optionledger.sources.catalog import COSTS, LIST_PRICES, NAMEPLATES, SALES
from optionledger.sources.inputs import PRICE_LIST, read_table


def read_sales(
    spark: SparkSession, data_dir: str, *, having: tuple[str, ...] = ()
) -> DataFrame:
    """Read option sales that have a VIN, a price and non-empty values in the `having` columns.

    Unused columns are pruned, so only the numeric columns that a job uses must be parseable.
    """
    sales = layers.structured(read_table(spark, data_dir, SALES.name), SALES)
    for column in having:
        sales = sales.filter(col(column) != "")
    return sales


def read_costs(
    spark: SparkSession, data_dir: str, *, check_all: bool = False
) -> DataFrame:
    """Read the full cost list. With `check_all`, even unused costs must be parseable."""
    return layers.structured(read_table(spark, data_dir, COSTS.name), COSTS, check_all)


def read_cost_rule(spark: SparkSession, data_dir: str) -> CostRule:
    """Build the cost rule from the current cost list."""
    return CostRule.of(read_costs(spark, data_dir))


def read_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read price list rows that have a model, code and price, with keys renamed to match sales."""
    return rename_to_sales_keys(
        layers.structured(read_table(spark, data_dir, PRICE_LIST), LIST_PRICES)
    )


def read_nameplates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nameplate master data, excluding incomplete rows."""
    return layers.structured(read_table(spark, data_dir, NAMEPLATES.name), NAMEPLATES)


def read_vehicle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one `brand` and `platform` per `model_text`, keeping the first in sort order."""
    return (
        read_nameplates(spark, data_dir)
        .groupBy(col("nameplate_code").alias("model_text"))
        .agg(F.min(struct("brand", "platform")).alias("line"))
        .select("model_text", "line.*")
    )


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the cost feed."""
    return feeds.filter_valid(
        feeds.route_revisions(read_table(spark, data_dir, COSTS.feed_table))
    )


def count_vehicles() -> Column:
    """Return an aggregate expression that counts distinct non-empty VINs as `vehicles`."""
    return count_distinct(null_if_empty("vin")).alias("vehicles")
