"""The cost rule, which determines the production cost and profit of each vehicle option sold.

The first matching branch sets the cost:

1. `not_positive`: the sales price is zero or negative. The cost is zero.
2. `matched`: the cost list contains the model and code. The sale uses that row's cost, even if
   null, and appears once per matching row.
3. `code_average`: the code is listed for other models. The cost is the mean over the code's
   distinct rows.
4. `price_share`: the code is definitely not listed. The cost is 45% of the sales price.
5. `no_rule`: the sale's code or a listed code is null, so it is unknown whether the code is
   listed. The cost is null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from optionledger.functions import numbers
from optionledger.operators.codebook import Codebook
from optionledger.operators.joins import lookup, can_broadcast
from optionledger.sources.scratch import materialize

# The cost of an unlisted option, as a percentage of its price.
FALLBACK_PERCENT = 45

NOT_POSITIVE = "not_positive"
MATCHED = "matched"
CODE_AVERAGE = "code_average"
PRICE_SHARE = "price_share"
NO_RULE = "no_rule"

# The (model, option code) join keys, as named in the sales and in the cost list.
SALES_KEYS = ("model_text", "options_code")
COST_KEYS = ("model", "option_code")

# Overhead per cost row in a join's hash table, excluding the key strings.
_BYTES_PER_ROW = 128
# Maximum size of a partition's cost rows for a hash join; above it, a sort-merge join is used.
_MAX_HASH_JOIN_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class CostRule:
    """The cost rule for one cost list. Create with `CostRule.of`."""

    listed: DataFrame  # cost rows, with join keys renamed to `SALES_KEYS`
    codes: DataFrame  # each listed code with its mean cost, `code_cost`
    unlisted_is_certain: (
        Column  # whether a sale's code missing from `codes` is definitely unlisted
    )
    is_small: bool  # whether the cost list is small enough to broadcast
    has_few_codes: bool  # whether `codes` is small enough to broadcast

    @classmethod
    def of(cls, costs: DataFrame) -> CostRule:
        """Build the rule from structured cost rows.

        The list is scanned once to estimate its size, so any unparseable cost fails the job here.
        """
        row_count, non_null_code_count, _, size_bytes = costs.agg(
            count("*"),
            count("option_code"),
            count("material_cost"),
            _estimate_hash_table_bytes(*COST_KEYS),
        ).first()
        listed_costs = rename_to_sales_keys(costs)
        codes = (
            listed_costs.distinct()
            .groupBy("options_code")
            .agg(
                numbers.mean("material_cost").alias("code_cost"),
                lit(True).alias("code_listed"),
            )
        )
        can_broadcast_costs = can_broadcast_codes = can_broadcast(
            costs.sparkSession, size_bytes
        )
        if not can_broadcast_costs:
            # Codes repeat across models, so they may be broadcastable even if the full list is not.
            codes = materialize(codes)
            [size_bytes] = codes.agg(_estimate_hash_table_bytes("options_code")).first()
            can_broadcast_codes = can_broadcast(costs.sparkSession, size_bytes)
        return cls(
            listed=listed_costs,
            codes=codes,
            unlisted_is_certain=is_definitely_unlisted(
                lit(row_count), lit(non_null_code_count)
            ),
            is_small=can_broadcast_costs,
            has_few_codes=can_broadcast_codes,
        )

    def materialized(self) -> CostRule:
        """Return a copy of the rule with its tables materialized for reuse."""
        return replace(
            self, listed=materialize(self.listed), codes=materialize(self.codes)
        )

    def narrowed_to(self, sales: DataFrame) -> CostRule:
        """Restrict the rule to the codes in a small set of sales to avoid shuffling a large list."""
        if self.is_small:
            return self
        sold_codes = sales.select("options_code").distinct()
        return replace(
            self,
            listed=lookup(self.listed, sold_codes, ["options_code"], "semi"),
            codes=lookup(self.codes, sold_codes, ["options_code"], "semi"),
        )

    def apply(self, sales: DataFrame) -> DataFrame:
        """Return the profit rows: the sales with `production_costs` and `profit` added.

        A small cost list is broadcast, which avoids a shuffle and preserves the sales partitioning.
        """
        return self._profit_rows(
            self._join_to_sales(sales, self._each_row()), sales.columns
        )

    def apply_in_partitions(
        self,
        sales: DataFrame,
        partition_col: str,
        num_partitions: int,
        sold_pairs: DataFrame | None = None,
        codebook: Codebook = Codebook(),
    ) -> DataFrame:
        """Like `apply`, but place each row in the partition whose ID is in `partition_col`.

        Sales are shuffled once regardless of the cost list's size: each partition receives the
        costs of its (model, code) pairs. If given, `sold_pairs` supplies those pairs (or a superset)
        per `partition_col` instead of `sales`. Strings in `codebook` are encoded for the shuffle.
        """
        # Spark would add another shuffle when joining two single-partition DataFrames.
        num_partitions = max(num_partitions, 2)
        encoded_sales = codebook.encode(sales).repartitionById(
            num_partitions, partition_col
        )
        partitioned_sales = codebook.decode(encoded_sales).select(sales.columns)
        if self.is_small:
            return self.apply(partitioned_sales)
        required_keys = (
            (sales if sold_pairs is None else sold_pairs)
            .select(partition_col, *SALES_KEYS)
            .distinct()
        )
        costs = materialize(self._join(required_keys, self._each_row()))
        [max_bytes] = (
            costs.groupBy(partition_col)
            .agg(_estimate_hash_table_bytes(*SALES_KEYS).alias("size"))
            .agg(F.max("size"))
            .first()
        )
        join_hint = (
            "shuffle_hash" if (max_bytes or 0) <= _MAX_HASH_JOIN_BYTES else "merge"
        )
        partitioned_sales, costs = (
            df.withColumn("_pair", struct(*SALES_KEYS))
            for df in (
                partitioned_sales,
                costs.repartitionById(num_partitions, partition_col),
            )
        )
        joined_df = partitioned_sales.join(
            costs.drop(*SALES_KEYS).hint(join_hint), [partition_col, "_pair"], "left"
        )
        return self._profit_rows(joined_df, sales.columns)

    def totals_per_pair(
        self, sales: DataFrame, *extra_keys: str, **measures: Column
    ) -> DataFrame:
        """Compute totals per model, code, `rule` and `extra_keys` without building the profit rows.

        Both sides are aggregated before the join, so duplicate keys on either side cause no
        fan-out. The totals are `row_count`, `uncosted_rows` and `revenue`, plus `costed_revenue`,
        `production_costs` and `profit` over rows with a known cost. `measures` are additional
        aggregates over each group's sales.
        """
        groups = sales.groupBy(
            *SALES_KEYS, *extra_keys, has_positive_price().alias("paid")
        ).agg(
            count("*").alias("sale_count"),
            F.min("sales_price").alias("lowest_price"),
            F.sum("sales_price").alias("prices"),
            F.sum(_price_share()).alias("shares"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        classified_df = self._join(groups, self._per_pair()).withColumn(
            "rule", self._rule(col("paid"))
        )
        return _with_totals(
            classified_df,
            "prices",
            col("shares"),
            lambda cost: numbers.times(cost, "sale_count"),
        )

    def totals_per_sale(self, sales: DataFrame) -> DataFrame:
        """Like `totals_per_pair`, but with one group per sale, for aggregating by vehicle."""
        classified_df = self._join_to_sales(sales, self._per_pair()).withColumns(
            {"rule": self._rule(has_positive_price()), "sale_count": lit(1)}
        )
        return _with_totals(
            classified_df, "sales_price", _price_share(), lambda cost: cost
        )

    def with_mean_costs(self, df: DataFrame) -> DataFrame:
        """Add the mean non-null cost per (model, code) as `pair_cost` and per code as `code_cost`."""
        mean_cost = numbers.mean("material_cost").alias("pair_cost")
        pair_costs = self.listed.distinct().groupBy(*SALES_KEYS).agg(mean_cost)
        return self._join_to_sales(df, pair_costs).drop("code_listed")

    def _each_row(self) -> DataFrame:
        return self.listed.select(*SALES_KEYS, "material_cost", lit(1).alias("matches"))

    def _profit_rows(self, joined_df: DataFrame, sale_columns: list[str]) -> DataFrame:
        cost = _select_by_rule(
            {
                NOT_POSITIVE: numbers.zero(),
                MATCHED: col("material_cost"),
                CODE_AVERAGE: col("code_cost"),
                PRICE_SHARE: _price_share(),
            }
        )
        return (
            joined_df.withColumn("rule", self._rule(has_positive_price()))
            .select(*sale_columns, cost.alias("production_costs"))
            .withColumn("profit", numbers.minus("sales_price", "production_costs"))
        )

    def _per_pair(self) -> DataFrame:
        return self.listed.groupBy(*SALES_KEYS).agg(
            count("*").alias("matches"),
            count("material_cost").alias("costed_matches"),
            F.sum("material_cost").alias("matched_costs"),
            F.max("material_cost").alias("highest_cost"),
        )

    def _join(self, df: DataFrame, pair_costs: DataFrame) -> DataFrame:
        """Join `df` to `pair_costs` on model and code, then to `codes` on code."""
        df = lookup(
            df, broadcast(pair_costs) if self.is_small else pair_costs, SALES_KEYS
        )
        codes = broadcast(self.codes) if self.has_few_codes else self.codes
        return lookup(df, codes, ["options_code"])

    def _join_to_sales(self, sales: DataFrame, pair_costs: DataFrame) -> DataFrame:
        """Like `_join`, but if `codes` is large, join distinct keys first to shuffle sales once."""
        if self.has_few_codes:
            return self._join(sales, pair_costs)
        sold_pair_costs = self._join(sales.select(*SALES_KEYS).distinct(), pair_costs)
        return lookup(sales, sold_pair_costs, SALES_KEYS, match_nulls=True)

    def _rule(self, is_paid: Column) -> Column:
        return (
            when(~is_paid, NOT_POSITIVE)
            .when(isnotnull("matches"), MATCHED)
            .when(col("code_listed"), CODE_AVERAGE)
            .when(self.unlisted_is_certain, PRICE_SHARE)
            .otherwise(NO_RULE)
        )


def rename_to_sales_keys(costs: DataFrame) -> DataFrame:
    """Rename the cost list's model and code columns to match the sales join keys."""
    return costs.withColumnsRenamed(dict(zip(COST_KEYS, SALES_KEYS)))


def is_definitely_unlisted(row_count: Column, non_null_code_count: Column) -> Column:
    """Return whether an unmatched code is definitely unlisted, using SQL `NOT IN` null semantics."""
    return isnotnull("options_code") & (non_null_code_count == row_count) | (
        row_count == 0
    )


def find_affected_sales(changed_costs: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the sales whose cost may depend on the changed cost rows.

    A cost row affects other models through the code average, so all sales of its code are included.
    Sales with a null code are included too, as their cost depends on whether the list is empty.
    """
    codes = explode(array("option_code", lit(None))).alias("options_code")
    affected_codes = changed_costs.select(codes).distinct()
    return lookup(sales, affected_codes, ["options_code"], "semi", match_nulls=True)


def has_positive_price() -> Column:
    """Return whether a sale has a positive price."""
    return col("sales_price") > 0


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def get_known_costs(costs: DataFrame) -> DataFrame:
    """Return distinct cost rows with a non-null code and cost, with keys renamed to `SALES_KEYS`."""
    return rename_to_sales_keys(
        costs.dropna(subset=["option_code", "material_cost"]).distinct()
    )


def _with_totals(
    groups: DataFrame,
    price_col: str,
    fallback_cost: Column,
    scale_to_group: Callable[[Column], Column],
) -> DataFrame:
    """Add totals to grouped sales. `scale_to_group` converts a per-sale cost to a group total."""
    rows_per_sale = coalesce("matches", lit(1))
    sale_count = col("sale_count")
    costed_rows_expr = _select_by_rule(
        {
            NOT_POSITIVE: rows_per_sale,
            MATCHED: col("costed_matches"),
            CODE_AVERAGE: isnotnull("code_cost").cast("bigint"),
            PRICE_SHARE: lit(1),
            NO_RULE: lit(0),
        }
    )
    listed_cost = _select_by_rule(
        {MATCHED: col("matched_costs"), CODE_AVERAGE: col("code_cost")}
    )
    cost = _select_by_rule({NOT_POSITIVE: numbers.zero(), PRICE_SHARE: fallback_cost})
    costed_per_sale = col("costed_copies")
    return (
        groups.withColumns(
            {"costed_copies": costed_rows_expr, "listed_cost": listed_cost}
        )
        .withColumns(
            {
                "row_count": sale_count * rows_per_sale,
                "uncosted_rows": sale_count * (rows_per_sale - costed_per_sale),
                "revenue": numbers.times(price_col, rows_per_sale),
                "costed_revenue": when(
                    costed_per_sale > 0, numbers.times(price_col, costed_per_sale)
                ),
                "production_costs": cost.otherwise(scale_to_group(col("listed_cost"))),
            }
        )
        .withColumn("profit", numbers.minus("costed_revenue", "production_costs"))
    )


def _estimate_hash_table_bytes(*keys: str) -> Column:
    """Return an aggregate estimating the size of the rows in a join's hash table, in bytes."""
    return zeroifnull(F.sum(octet_length(concat_ws("", *keys)) + _BYTES_PER_ROW))


def _price_share() -> Column:
    return numbers.percent_of("sales_price", FALLBACK_PERCENT)


def _select_by_rule(values_by_rule: dict[str, Column]) -> Column:
    """Return the value mapped to the row's `rule`, or null if the rule is not mapped."""
    (rule, value), *remaining = values_by_rule.items()
    case_expr = when(col("rule") == rule, value)
    for rule, value in remaining:
        case_expr = case_expr.when(col("rule") == rule, value)
    return case_expr
