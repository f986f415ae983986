"""Evaluate the fitted models on held-out data or synthetic data with a known ground truth."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from optionledger.plans import learning
from optionledger.plans.learning import recommendations
from optionledger.plans.learning.recommendations import HIT_RATES_TABLE
from optionledger.sources.store import TableStore
from tests.odd_tables import make_edge_case_rows, sale_row
from tests.support import (
    assert_same_rows,
    explain_plan,
    collect_rows,
    run_sql,
    capture_writes,
    write_tables,
)

LISTED_COSTS_SQL = """
    SELECT model, option_code, avg(DISTINCT material_cost) AS cost FROM {{costs}}
    WHERE material_cost > 0 AND model IS NOT NULL AND option_code IS NOT NULL GROUP BY ALL
"""
PRICES_AND_COSTS_SQL = """
    SELECT model_text, options_code, avg(sales_price),
           (SELECT avg(DISTINCT material_cost) FROM {{costs}}
            WHERE model = model_text AND option_code = options_code)
    FROM {{sales}}
    WHERE sales_price > 0 AND model_text IS NOT NULL AND options_code IS NOT NULL
    GROUP BY model_text, options_code
"""
BASKETS_SQL = """
    SELECT vin, list(DISTINCT options_code) FROM {{sales}}
    WHERE vin <> '' AND options_code <> '' GROUP BY vin
"""
VEHICLES_SQL = """
    SELECT vin, count(*), sum(greatest(sales_price, 0)), avg((sales_price <= 0)::INTEGER)
    FROM {{sales}} WHERE vin <> '' GROUP BY vin
"""


def test_cost_factors_match_reference_alternating_fit(spark, folder):
    listed = (
        run_sql(LISTED_COSTS_SQL, folder)
        .df()
        .pivot(index="model", columns="option_code")["cost"]
    )
    costs = listed.fillna(0).to_numpy()
    observed = listed.notna().to_numpy()
    model_factors, connected = np.ones(len(listed)), observed
    for _ in range(200):
        code_factors = costs.sum(axis=0) / (model_factors @ observed)
        model_factors = costs.sum(axis=1) / (observed @ code_factors)
        connected = connected @ observed.T @ observed

    sold_pairs = set(
        run_sql("SELECT model_text, options_code FROM {{sales}}", folder).fetchall()
    )
    assert_same_rows(
        collect_rows(learning.cost_factor_fit(spark, folder)),
        [
            (model, code, costs[m, c] or None, model_factors[m] * code_factors[c])
            for m, model in enumerate(listed.index)
            for c, code in enumerate(listed.columns)
            if observed[m, c] or (connected[m, c] and (model, code) in sold_pairs)
        ],
        rel=1e-6,
    )


def test_cost_factors_propagate_only_within_connected_component(spark, tmp_path):
    def true_cost(model: int, code: int) -> float:
        return (1 + model / 4) * (10 + 90 * (code % 3))

    chain = [
        (f"m{m}", f"o{c}", "", str(true_cost(m, c)))
        for m in range(10)
        for c in (m, m + 1)
    ]
    sales = [
        ("v", "1", code, "", "m0", "1") for code in ("o10", "island", "unlisted", None)
    ]
    disconnected_row = ("x", "island", "", "5")
    folder = write_tables(
        tmp_path, base_data=sales, options_data=[*chain, disconnected_row]
    )
    unlisted_df = learning.cost_factor_fit(spark, folder).where("listed_cost is null")
    assert collect_rows(unlisted_df) == [
        ("m0", "o10", None, pytest.approx(true_cost(0, 10), rel=1e-4))
    ]


def test_predicts_cost_for_every_paid_pair(spark, folder):
    rows = collect_rows(learning.learned_material_cost(spark, folder))
    assert_same_rows(
        [row[:4] for row in rows], run_sql(PRICES_AND_COSTS_SQL, folder).fetchall()
    )
    assert all(0 <= predicted < np.inf for *_, predicted in rows)


def test_predicted_costs_outperform_fixed_ratio_baseline(spark, data_dir):
    rows = collect_rows(learning.learned_material_cost(spark, data_dir))
    price, listed, predicted = np.array([row[2:] for row in rows], dtype=float).T
    assert np.nanmean(abs(predicted - listed)) <= 0.9 * np.nanmean(
        abs(0.45 * price - listed)
    )


def test_cost_predictions_have_no_target_leakage(spark, tmp_path, odd_dir):
    tables = make_edge_case_rows()
    other_costs = [row for row in tables["options_data"] if "B1" not in row[1]]
    modified_dir = write_tables(
        tmp_path, **tables | {"options_data": [*other_costs, ("M1", "B1", "", "77")]}
    )
    before, after = (
        {
            row[:2]: row[-1]
            for row in collect_rows(learning.learned_material_cost(spark, folder))
        }
        for folder in (odd_dir, modified_dir)
    )
    changed_codes = {
        code for model, code in before if before[model, code] != after[model, code]
    }
    assert changed_codes and "B1" not in changed_codes


def test_recommendations_against_popularity_baseline(spark, tmp_path, folder):
    baskets = dict(run_sql(BASKETS_SQL, folder).fetchall())
    held_out = {
        vin: min(
            codes, key=lambda code: hashlib.sha256(f"{vin}|{code}".encode()).digest()
        )
        for vin, codes in baskets.items()
        if len(codes) >= 3
    }
    train_baskets = {
        vin: set(codes) - {held_out.get(vin)} for vin, codes in baskets.items()
    }
    vehicle_counts = Counter(code for codes in train_baskets.values() for code in codes)
    ranked_codes = sorted(
        vehicle_counts, key=lambda code: (-vehicle_counts[code], code)
    )

    recommended = defaultdict(list)
    result_df = learning.option_recommendations(spark, folder, str(tmp_path))
    for vin, position, code, held_out_code in sorted(collect_rows(result_df)):
        recommended[vin].append(code)
        assert (position, held_out_code) == (len(recommended[vin]), held_out[vin])

    hits = baseline_hits = 0
    for vin, code in held_out.items():
        candidates = [
            other for other in ranked_codes if other not in train_baskets[vin]
        ]
        assert (
            len(set(recommended[vin]) & set(candidates))
            == len(recommended[vin])
            == len(candidates[:5])
        )
        hits += code in recommended[vin]
        baseline_hits += code in candidates[:5]
    assert hits > baseline_hits or len(held_out) < 1000
    hit_rates = collect_rows(TableStore(spark, str(tmp_path)).read(HIT_RATES_TABLE))
    assert_same_rows(
        hit_rates,
        [(len(held_out), hits / len(held_out), baseline_hits / len(held_out))],
    )


def test_in_row_ranking_avoids_window_and_matches_large_basket_fallback(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    sales = [
        sale_row(
            f"v{vehicle_id}", f"{package}{part}", "9", rng.choice([model, model, None])
        )
        for vehicle_id in range(300)
        for model in [f"m{vehicle_id % 3}" if vehicle_id % 10 else f"rare{vehicle_id}"]
        for package in rng.choices("abcdefghijkl", k=rng.randint(1, 3))
        for part in range(rng.randint(1, 4))
    ]
    folder = write_tables(tmp_path / "in", base_data=sales)
    written_dfs = capture_writes(monkeypatch, recommendations.RECOMMENDATIONS_TABLE)

    def collect_recommendations_and_hit_rates(output_dir: str) -> list[tuple]:
        rows = collect_rows(learning.option_recommendations(spark, folder, output_dir))
        return sorted(rows) + collect_rows(
            TableStore(spark, output_dir).read(HIT_RATES_TABLE)
        )

    in_row_results = collect_recommendations_and_hit_rates(str(tmp_path / "small"))
    assert len(in_row_results) > 500 and "Window" not in explain_plan(written_dfs[0])
    monkeypatch.setattr(recommendations, "_SALES_PER_ROW", 4)
    assert (
        collect_recommendations_and_hit_rates(str(tmp_path / "large")) == in_row_results
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, folder):
    rows = collect_rows(learning.vehicle_segments(spark, folder))
    assert_same_rows(
        [row[:4] for row in rows], run_sql(VEHICLES_SQL, folder).fetchall()
    )
    count, revenue, free_share, segment = np.array(
        [row[1:] for row in rows], dtype=float
    ).T
    features = np.column_stack([np.log1p(count), np.log1p(revenue), free_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(6))

    centroids = np.array(
        [features[segment == label].mean(axis=0) for label in range(6)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segment.astype(int)]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.45 * (features**2).sum()


@pytest.mark.parametrize(("alike", "distinct"), [(1, 2), (3000, 1), (3000, 6)])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, tmp_path, alike, distinct
):
    prices = [1] * alike + list(range(2, distinct + 1))
    sales = [
        (f"v{index}", "1", "o", "", "m", str(price))
        for index, price in enumerate(prices)
    ]
    result_df = learning.vehicle_segments(
        spark, write_tables(tmp_path, base_data=sales)
    )
    assert result_df.select("segment").distinct().count() == distinct


def simulate_price_response(spark, folder, elasticity: float, price_spread: float):
    """Fit the price response to random purchases of 150 options by 40 models of 5 to 83 vehicles.

    Expensive models have higher option prices and take rates. Some buyers get a discount, 10% of
    model-option pairs have no list price, and every option costs 70% of its base price.
    """
    rng = random.Random(1)
    sales = []
    costs = []
    prices = []
    for model, code in product(range(40), range(150)):
        base_price = (20 + model) * (5 + code)
        price_factor = rng.lognormvariate(0, price_spread)
        price = round(base_price * price_factor, 2)
        pair = (f"m{model}", f"o{code}")
        costs.append((*pair, "", str(0.7 * base_price)))
        prices += [(*pair, "2025-01", str(price))] * (rng.random() < 0.9)
        take_rate = (
            (0.005 + code % 5 / 100) * (1 + model / 40) * price_factor**elasticity
        )
        for vin in (f"{model}-{index}" for index in range(5 + 2 * (model * 7 % 40))):
            sales += [(vin, "1", "standard", "", pair[0], "0")] * (code == 0)
            if rng.random() < take_rate:
                sales.append(
                    (vin, "1", pair[1], "", pair[0], str(price * rng.choice([1, 0.8])))
                )
    folder = write_tables(
        folder, base_data=sales, options_data=costs, price_list=prices
    )
    result = learning.option_price_response(spark, folder).toPandas()
    assert len(result) == 40 * 151 and (result.paid_vehicles == 0).mean() > 0.3
    return result.dropna(subset="current_price")


def test_recovers_known_elasticity_from_sparse_counts(spark, tmp_path):
    result = simulate_price_response(spark, tmp_path, elasticity=-3, price_spread=0.15)
    assert (
        result.elasticity.mean() == pytest.approx(-3, abs=0.15)
        and result.responds.all()
    )
    assert (abs(result.elasticity + 3) < 3 * result.elasticity_error).all()
    current = result.current_price
    best = result.best_price
    proposed = result.proposed_price
    optimum = np.clip(1.5 * result.unit_cost, 0.8 * current, 1.2 * current)
    assert (abs(best / optimum - 1) < 0.04).mean() > 0.9
    assert ((proposed - current) * (best - proposed) >= 0).all() and (
        proposed != current
    ).any()
    assert (result.expected_profit >= result.current_profit - 1e-6).all()


@pytest.mark.parametrize(
    ("elasticity", "price_spread"),
    [(0, 0.15), (-3, 0)],
    ids=["no response", "no price tried"],
)
def test_prices_are_unchanged_without_elasticity_signal(
    spark, tmp_path, elasticity, price_spread
):
    result = simulate_price_response(spark, tmp_path, elasticity, price_spread)
    assert not result.responds.any() and (
        price_spread > 0 or (result.elasticity_error > 1).all()
    )
    assert result.best_price.equals(result.current_price)
    assert result.proposed_price.equals(result.current_price)


def test_price_fit_converges_in_few_iterations(spark, folder, monkeypatch):
    monkeypatch.setattr("optionledger.plans.learning.elasticity.MAX_SWEEPS", 15)
    assert learning.option_price_response(spark, folder).where("responds").isEmpty()


def test_price_fit_raises_on_non_convergence(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("optionledger.plans.learning.elasticity.MAX_SWEEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        learning.option_price_response(spark, odd_dir)
