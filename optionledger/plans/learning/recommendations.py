"""Top-k recommendations of additional options for each vehicle."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from optionledger.functions import numbers
from optionledger.functions.text import digest, null_if_empty
from optionledger.operators.cooccurrence import count_pairs
from optionledger.operators.joins import lookup, repartition_by_keys
from optionledger.operators.ordering import SlicedWindow
from optionledger.plans.extracts import read_sales
from optionledger.sources.scratch import materialize
from optionledger.sources.store import TableStore

log = logging.getLogger(__name__)

RECOMMENDATIONS_TABLE = "option_recommendations"
HIT_RATES_TABLE = "option_recommendation_hit_rates"

TOP_K = 5
MIN_CODES_TO_TEST = 3
# An association rule a -> b must meet all three thresholds: support, confidence and lift.
MIN_RULE_VEHICLES = 5
MIN_CONFIDENCE = 0.25
MIN_LIFT = 2.0

# Added to the denominator of each rate to down-weight rates based on few vehicles.
_CONFIDENCE_SMOOTHING = 5
# Sentinel `chart` value for the global popularity ranking. It never matches a model name.
_ALL_MODELS = ""
_RANKS_PER_ROW = 10_000
# Vehicles with up to this many sales are aggregated into one row. Larger ones span multiple tasks.
_SALES_PER_ROW = 256
_VEHICLE_OPTION_KEY = ["vin", "options_code"]


def option_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend five additional options per vehicle and evaluate them against a held-out option.

    An option's score is the higher of its take rate on the vehicle's model and the confidence of an
    association rule from an option already fitted. Models with too little history fall back to the
    globally most popular options. `HIT_RATES_TABLE` reports how often the held-out option was
    recommended, alongside a popularity-only baseline.
    """
    store = TableStore(spark, output_dir)
    sales = read_sales(spark, data_dir, having=tuple(_VEHICLE_OPTION_KEY)).select(
        *_VEHICLE_OPTION_KEY, "model_text"
    )
    sales = materialize(sales)
    skewed_vehicles = materialize(
        sales.groupBy("vin").count().filter(col("count") > _SALES_PER_ROW)
    )
    baskets = materialize(
        _build_holdout_baskets(lookup(sales, skewed_vehicles, ["vin"], "anti"))
    )
    vehicles = baskets.drop("codes")
    train_df = baskets.select(
        "vehicle", explode("codes").alias("options_code"), "chart"
    )
    if has_skew := not skewed_vehicles.isEmpty():
        skewed_train_df = materialize(
            _hold_out_one_option(lookup(sales, skewed_vehicles, ["vin"], "semi"))
        )
        skewed_vehicles = materialize(
            skewed_train_df.groupBy("vin", "hidden_code")
            .agg(F.min("model").alias("chart"), count("*").alias("fitted"))
            .withColumn("vehicle", -1 - monotonically_increasing_id())
        )
        vehicles = vehicles.unionByName(skewed_vehicles)
        train_df = train_df.union(
            lookup(
                skewed_train_df.select(_VEHICLE_OPTION_KEY), skewed_vehicles, ["vin"]
            )[train_df.columns]
        )

    rankings = materialize(_rank_by_popularity(train_df, vehicles))
    rules = _mine_association_rules(train_df, vehicles)
    recommendations, baseline_hits = _recommend_from_baskets(baskets, rankings, rules)
    if has_skew:
        recommendations = recommendations.union(
            _recommend_from_rows(skewed_vehicles, skewed_train_df, rankings, rules)
        )
        baseline_hits = baseline_hits.union(
            _find_baseline_hits(skewed_train_df, rankings).select("vin")
        )
    recommendations = store.replace(RECOMMENDATIONS_TABLE, recommendations)

    test_vehicles = vehicles.dropna(subset="hidden_code")
    report = store.replace(
        HIT_RATES_TABLE,
        _compute_hit_rates(test_vehicles, recommendations, baseline_hits),
    )
    log.info("Recommendations tested on hidden options: %s", report.first())
    return recommendations


def _build_holdout_baskets(sales: DataFrame) -> DataFrame:
    """Like `_hold_out_one_option`, but return a row per `vehicle` ID with its training `codes`."""
    entry = struct("options_code", null_if_empty("model_text").alias("model"))
    codes = array_distinct("entries.options_code")
    hidden_code = col("hidden_code")
    train_entries = F.filter(
        "entries", lambda sale: ~sale["options_code"].eqNullSafe(hidden_code)
    )
    return (
        repartition_by_keys(sales, "vin")
        .withColumn("entry", entry)
        # The aggregation sorts by key. VINs share prefixes, so a leading hash sorts much faster.
        .groupBy(xxhash64("vin"), "vin")
        .agg(
            min_by(
                "options_code", sha2(concat_ws("|", *_VEHICLE_OPTION_KEY), 256)
            ).alias("drawn"),
            collect_list("entry").alias("entries"),
        )
        .withColumn("hidden_code", when(size(codes) >= MIN_CODES_TO_TEST, col("drawn")))
        .withColumn("entries", train_entries)
        .withColumns({"chart": array_min("entries.model"), "codes": codes})
        .select("vin", "hidden_code", "chart", size("codes").alias("fitted"), "codes")
        .withColumn("vehicle", monotonically_increasing_id())
    )


def _hold_out_one_option(sales: DataFrame) -> DataFrame:
    """Return a row per vehicle and code, minus each test vehicle's hash-selected `hidden_code`."""
    fitted_options = materialize(
        sales.groupBy(_VEHICLE_OPTION_KEY).agg(
            F.min(null_if_empty("model_text")).alias("model")
        )
    )
    key_hash = digest(concat_ws("|", *_VEHICLE_OPTION_KEY))
    hidden_code = when(
        count("*") >= MIN_CODES_TO_TEST, min_by("options_code", key_hash)
    )
    holdout_df = fitted_options.groupBy("vin").agg(hidden_code.alias("hidden_code"))
    is_held_out = col("options_code").eqNullSafe(col("hidden_code"))
    return lookup(fitted_options, holdout_df, ["vin"]).filter(~is_held_out)


def _rank_by_popularity(train_df: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rank all codes per model and globally, with the smoothed take rate as `score`."""
    ranking_key = explode(array_compact(array("chart", lit(_ALL_MODELS))))
    option_counts = (
        train_df.groupBy("chart", "options_code")
        .count()
        .withColumn("chart", ranking_key)
        .groupBy("chart", "options_code")
        .agg(F.sum("count").alias("count"))
    )
    vehicle_groups = vehicles.select(ranking_key.alias("chart"))
    group_sizes = vehicle_groups.groupBy("chart").agg(count("*").alias("size"))
    scored = lookup(option_counts, group_sizes, ["chart"]).select(
        "chart",
        "options_code",
        (-col("count")).alias("most_first"),
        (col("count") / (col("size") + _CONFIDENCE_SMOOTHING)).alias("score"),
    )
    rank_window = SlicedWindow(["chart"], ["most_first", "options_code"])
    ranked = rank_window.with_running_sums(rank_window.slice(scored), rank=lit(1))
    return ranked.select("chart", "rank", "options_code", "score")


def _recommend_from_baskets(
    baskets: DataFrame, rankings: DataFrame, rules: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return recommendations for vehicles with a `codes` array, and the VINs of baseline hits."""
    test_vehicles = baskets.dropna(subset="hidden_code")
    max_rank = col("fitted") + TOP_K
    rank_window = Window.partitionBy("options_code").orderBy(desc("score"), "implied")
    ranked_rules = rules.withColumn("rank", row_number().over(rank_window))
    top_by_code = _collect_top_codes(ranked_rules, "options_code", "implied")
    top_by_model = _collect_top_codes(rankings, "chart", "options_code")
    best_sellers = (
        top_by_model.filter(col("chart") == _ALL_MODELS).select("head").scalar()
    )
    best_sellers = F.slice(best_sellers, 1, max_rank)

    def take_top_k_unfitted(entries: Column) -> Column:
        return F.slice(array_except(entries["code"], "codes"), 1, TOP_K)

    fitted_options = test_vehicles.select(
        "vehicle", explode("codes").alias("options_code")
    )
    rule_candidates = (
        lookup(fitted_options, top_by_code, ["options_code"], "inner")
        .groupBy("vehicle")
        .agg(flatten(collect_list("head")).alias("implied"))
    )
    needs_fallback = zeroifnull(array_size("head")) < max_rank
    sources = col("head"), when(needs_fallback, best_sellers), col("implied")
    candidates = sort_array(concat(*[coalesce(source, array()) for source in sources]))
    recommendations = (
        lookup(
            test_vehicles.join(rule_candidates, "vehicle", "left"),
            top_by_model,
            ["chart"],
        )
        .withColumn("head", F.slice("head", 1, max_rank))
        .select("vin", "hidden_code", posexplode(take_top_k_unfitted(candidates)))
        .select("vin", col("pos") + 1, "col", "hidden_code")
        .toDF("vin", "position", "options_code", "hidden_code")
    )
    baseline_hits = test_vehicles.filter(
        array_contains(take_top_k_unfitted(best_sellers), col("hidden_code"))
    )
    return recommendations, baseline_hits.select("vin")


def _collect_top_codes(ranked: DataFrame, key: str, code_col: str) -> DataFrame:
    """Collect each key's top codes as `head`, enough to give any basket `TOP_K` unfitted codes."""
    entry = struct((-col("score")).alias("best_first"), col(code_col).alias("code"))
    top_ranked = ranked.filter(col("rank") <= _SALES_PER_ROW + TOP_K)
    return materialize(
        top_ranked.groupBy(key).agg(sort_array(collect_list(entry)).alias("head"))
    )


def _recommend_from_rows(
    vehicles: DataFrame, train_df: DataFrame, rankings: DataFrame, rules: DataFrame
) -> DataFrame:
    """Recommend options for vehicles with any number of codes, given a row per vehicle and code."""
    test_vehicles = vehicles.dropna(subset="hidden_code")
    ranking_lengths = rankings.groupBy("chart").agg(count("*").alias("length"))
    needs_fallback = zeroifnull("length") < col("fitted") + TOP_K
    fallback_vehicles = (
        lookup(test_vehicles, ranking_lengths, ["chart"])
        .filter(needs_fallback)
        .drop("length")
    )
    vehicles_to_score = test_vehicles.unionByName(
        fallback_vehicles.withColumn("chart", lit(_ALL_MODELS))
    )
    scores = _score_by_popularity(vehicles_to_score, rankings).unionByName(
        _score_by_rules(train_df, rules)
    )
    return _top_k_unfitted_options(scores, train_df)


def _score_by_popularity(vehicles: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each vehicle to just enough of its ranking to guarantee `TOP_K` unfitted codes."""
    max_rank = col("fitted") + TOP_K
    chunk_start = col("first")
    chunk_starts = explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    ranks = explode(
        sequence(chunk_start, least(chunk_start + _RANKS_PER_ROW - 1, max_rank))
    )
    vehicle_ranks = repartition_by_keys(
        vehicles.withColumn("first", chunk_starts), "vin", "first"
    ).withColumn("rank", ranks)
    candidates = lookup(vehicle_ranks, rankings, ["chart", "rank"], "inner")
    return candidates.select(*_VEHICLE_OPTION_KEY, "hidden_code", "score")


def _mine_association_rules(train_df: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Mine `options_code` -> `implied` rules, with the smoothed confidence as `score`."""
    pairs = count_pairs(
        train_df, basket="vehicle", item="options_code", at_least=MIN_RULE_VEHICLES
    )
    vehicle_count = vehicles.agg(count("*")).scalar()
    lift = col("baskets") / col("baskets_a") / col("baskets_b") * vehicle_count
    directed_rules = [
        struct(
            col(antecedent).alias("options_code"),
            col(consequent).alias("implied"),
            (
                col("baskets") / (col(f"baskets_{antecedent}") + _CONFIDENCE_SMOOTHING)
            ).alias("score"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    rules = pairs.filter(lift >= MIN_LIFT).select(inline(array(directed_rules)))
    return materialize(rules.filter(col("score") >= MIN_CONFIDENCE))


def _score_by_rules(train_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Score candidates by applying the association rules to each test vehicle's options."""
    return lookup(
        train_df.dropna(subset="hidden_code"), rules, ["options_code"], "inner"
    ).select("vin", col("implied").alias("options_code"), "hidden_code", "score")


def _top_k_unfitted_options(scores: DataFrame, train_df: DataFrame) -> DataFrame:
    # Give fitted options a sentinel score above any rate to filter them out after aggregation.
    fitted_options = train_df.dropna(subset="hidden_code").select(
        *_VEHICLE_OPTION_KEY, "hidden_code", lit(2.0)
    )
    rank_window = Window.partitionBy("vin").orderBy(desc("score"), "options_code")
    return (
        scores.union(fitted_options)
        .groupBy(*_VEHICLE_OPTION_KEY, "hidden_code")
        .agg(F.max("score").alias("score"))
        .filter(col("score") <= 1)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= TOP_K)
        .select("vin", "position", "options_code", "hidden_code")
    )


def _find_baseline_hits(train_df: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return vehicles whose held-out code is among their `TOP_K` best-selling unfitted codes."""
    global_ranks = rankings.filter(col("chart") == _ALL_MODELS).select(
        "options_code", "rank"
    )
    ranked = lookup(
        train_df,
        global_ranks.toDF("hidden_code", "hidden_rank"),
        ["hidden_code"],
        "inner",
    )
    return (
        lookup(ranked, global_ranks, ["options_code"])
        .groupBy("vin", "hidden_rank")
        .agg(count_if(col("rank") < col("hidden_rank")).alias("fitted_ahead"))
        .filter(col("hidden_rank") - col("fitted_ahead") <= TOP_K)
    )


def _compute_hit_rates(
    test_vehicles: DataFrame, recommendations: DataFrame, baseline_hits: DataFrame
) -> DataFrame:
    def compute_rate(hits: DataFrame) -> Column:
        return numbers.ratio(hits.agg(count("*")).scalar(), "vehicles")

    recommender_hits = recommendations.filter(col("options_code") == col("hidden_code"))
    return test_vehicles.agg(count("*").alias("vehicles")).withColumns(
        {
            "hit_rate": compute_rate(recommender_hits),
            "baseline_hit_rate": compute_rate(baseline_hits),
        }
    )
