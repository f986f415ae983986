"""Detect mistyped and renamed option codes that refer to the same option."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    sha2,
    substr,
    transform,
    xxhash64,
)

from optionledger.functions import numbers
from optionledger.functions.text import ascii_upper
from optionledger.operators.components import connected_components
from optionledger.operators.costing import SALES_KEYS, rename_to_sales_keys
from optionledger.operators.joins import lookup
from optionledger.plans.extracts import read_costs, read_sales
from optionledger.sources.scratch import materialize


def near_miss_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each sold but unlisted code to the model's codes within edit distance 1.

    Matching ignores ASCII case. `distance` is 0 for a case-only difference, and 1 for a single
    insertion, deletion or substitution.
    """
    listed_pairs = (
        rename_to_sales_keys(read_costs(spark, data_dir)).select(*SALES_KEYS).distinct()
    )
    sale_counts = (
        read_sales(spark, data_dir, having=SALES_KEYS)
        .groupBy(*SALES_KEYS)
        .agg(count("*").alias("sale_count"))
    )
    unmatched = lookup(
        sale_counts,
        listed_pairs.select("options_code").distinct(),
        ["options_code"],
        "anti",
    )
    candidates = listed_pairs.filter(col("options_code") != "").toDF(
        "model_text", "candidate_code"
    )
    distance = levenshtein(
        ascii_upper("options_code"), ascii_upper("candidate_code"), 1
    )
    return (
        lookup(
            _with_deletion_variants(unmatched, "options_code"),
            _with_deletion_variants(candidates, "candidate_code"),
            ["model_text", "shortening"],
            "inner",
        )
        .select(*SALES_KEYS, "candidate_code", distance.alias("distance"), "sale_count")
        .filter(col("distance") >= 0)
        .distinct()
    )


def option_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes into families by shared descriptions and compute each family's mean cost.

    A renamed option gets a new code while some models keep the old description, so each connected
    component tracks one option across renames. A family is identified by its smallest code.
    """
    costs = read_costs(spark, data_dir, check_all=True)
    costs = materialize(costs.filter(col("option_code") != "").distinct())
    # Model descriptions as nodes so that a shared one adds an edge per code, not per pair of codes.
    code_node = concat(lit("code:"), "option_code")
    edges = costs.filter(col("option_desc") != "").select(
        code_node, concat(lit("text:"), sha2("option_desc", 256))
    )
    code_totals = costs.groupBy("option_code").agg(
        F.sum("material_cost").alias("total"), count("material_cost").alias("costs")
    )
    members = materialize(
        lookup(
            code_totals.withColumn("node", code_node),
            connected_components(edges),
            ["node"],
        )
        .withColumn("component", coalesce("component", "node"))
        .drop("node")
    )
    families = members.groupBy("component").agg(
        F.min("option_code").alias("family"),
        count("*").alias("family_codes"),
        numbers.divide(F.sum("total"), F.sum("costs")).alias("family_cost"),
    )
    return lookup(members, families, ["component"]).select(
        "option_code", "family", "family_codes", "family_cost"
    )


def _with_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode each code into itself and its single-character deletions, hashed as `shortening`.

    Two codes within edit distance 1 always share a variant, so it serves as a blocking key: an
    equi-join finds the candidates without an all-pairs comparison of a model's codes.
    """
    code = col("_upper")
    variant_hashes = transform(
        sequence(lit(0), length(code)),
        lambda prefix_len: xxhash64(
            concat(left(code, prefix_len), substr(code, prefix_len + 2))
        ),
    )
    return (
        df.withColumn("_upper", ascii_upper(column))
        .withColumn("shortening", explode(array_distinct(variant_hashes)))
        .drop("_upper")
    )
