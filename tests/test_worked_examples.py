"""Test report jobs on small synthetic datasets against hand-computed tie and boundary results."""

import hashlib
from decimal import Decimal

import pytest

from optionledger.jobs import JOBS
from optionledger.sources.catalog import COSTS, SALES
from tests.odd_tables import (
    cost_row,
    document,
    cost_feed_row,
    sale_feed_row,
    at_hour,
    sale_row,
)
from tests.support import assert_same_rows, collect_rows, write_tables


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job and compares the selected columns with the expected rows."""

    def assert_job_output(
        job_name: str, expected: list[tuple], columns: str = "*", **tables
    ) -> None:
        result_df = JOBS[job_name](spark, write_tables(tmp_path, **tables)).select(
            columns.split()
        )
        assert_same_rows(collect_rows(result_df), expected)

    return assert_job_output


def make_raw_rows(source, rows: list[tuple]) -> list[tuple]:
    return [(document(source, row),) for row in rows]


def test_profit_bridge_counts_pair_in_both_loads_as_neither_added_nor_dropped(check):
    # Profit for "kept" changes from 1 x (100 - 40) to 2 x (110 - 45).
    # The null cost for "gains" is populated, and the cost for "loses" becomes null.
    shared_sales = [
        sale_row("v", "gains", "50"),
        sale_row("v", "gains", "0"),
        sale_row("v", "loses", "20"),
    ]
    old_costs = [
        cost_row("kept", "40"),
        cost_row("gains", None),
        cost_row("loses", "15"),
        cost_row("old", "3"),
    ]
    check(
        "profit_bridge",
        [("m", 60 + 5 + 7, 60, 20, -10, 30 - 5, 11, -7, 130 + 30 + 11)],
        base_data_raw=make_raw_rows(
            SALES,
            [*shared_sales, sale_row("v", "kept", "100"), sale_row("v", "old", "10")],
        ),
        options_data_raw=make_raw_rows(COSTS, old_costs),
        base_data=[
            *shared_sales,
            *[sale_row("v", "kept", "110")] * 2,
            sale_row("v", "new", "20"),
        ],
        options_data=[
            cost_row("kept", "45"),
            cost_row("gains", "20"),
            cost_row("loses", None),
        ],
    )


def test_list_price_discounts_uses_latest_period_and_keeps_sales_without_list_price(
    check,
):
    prices = [
        ("2025-01", "200"),
        ("2025-02", "90"),
        ("2025-02", "100"),
        ("2025-03", "0"),
    ]
    check(
        "list_price_discounts",
        [
            ("m", "o", "2025-02", 100, 30, 70, 2, 150, 50, 0.25),
            ("n", "o", None, None, 30, None, 1, 80, None, None),
        ],
        base_data=[
            *(sale_row("v", "o", p) for p in ("100", "50", "0")),
            sale_row("w", "o", "80", "n"),
        ],
        options_data=[cost_row("o", "30")],
        price_list=[("m", "o", *price) for price in prices],
    )


def test_platform_cost_savings_compares_within_platform_and_picks_first_cheapest_model(
    check,
):
    models = "abcde"
    platforms = "PPPQP"
    costs = ("10", "10", "14", "1", "0")
    check(
        "platform_cost_savings",
        [("P", "c", "o", 14, "a", 10, 2, 8)],
        base_data=[
            sale_row("v", "o", price, model)
            for model in models
            for price in ("50", "0")
        ],
        options_data=[
            cost_row("o", amount, model) for model, amount in zip(models, costs)
        ],
        vehicle_line_mapping=[
            (m, "Brand", p, "Name") for m, p in zip(models, platforms)
        ],
    )


def test_landing_header_drift_groups_identical_headers_and_flags_missing_required_field(
    check,
):
    original_header = SALES.headers
    renamed_header = ["Vin", *SALES.headers[1:]]
    bodies = [
        ",".join(original_header),
        ";".join(original_header),
        "|".join(renamed_header),
        "",
    ]
    check(
        "landing_header_drift",
        [
            ("base_data", original_header, 2, at_hour(0), at_hour(1), [], [], False),
            (
                "base_data",
                renamed_header,
                1,
                at_hour(2),
                at_hour(2),
                ["VIN"],
                ["Vin"],
                True,
            ),
        ],
        landing_files=[
            (n, n, "base_data.csv", at_hour(n), body) for n, body in enumerate(bodies)
        ],
    )


def test_feed_timeliness_uses_earliest_arrival_per_record(check):
    arrivals = [(1, 5, 6), (1, 5, 400), (2, 5, 53.001), (3, 5, 4), (4, None, 7)]
    check(
        "feed_timeliness",
        [
            ("base_data_feed", at_hour(0).date(), 3, 1, 1, 2, 2, 3, 3, at_hour(53.001)),
            ("base_data_feed", None, 1, 0, 0, 0, 0, 0, 0, at_hour(7)),
        ],
        base_data_feed=[
            (row_id, at_hour(extracted), at_hour(landed), "{}")
            for row_id, extracted, landed in arrivals
        ],
    )


def test_profit_at_extract_time_applies_revision_at_or_after_its_timestamp(check):
    sales = [(1, 0), (2, 1), (2, 1), (3, 9), (4, 9, "-5"), (5, None)]
    check(
        "profit_at_extract_time",
        [
            (1, 90, None),
            (2, 70, at_hour(1)),
            (3, 60, at_hour(2)),
            (4, -5, at_hour(2)),
            (5, 90, None),
        ],
        "row_id profit revised_at",
        base_data_feed=[sale_feed_row(*row) for row in sales],
        options_data=[cost_row("o", "10")],
        options_data_feed=[
            cost_feed_row(*row)
            for row in [(7, 1, "99"), (8, 1, "20"), (8, 1, "30"), (1, 2, "40")]
        ],
    )


def test_cost_history_intervals_merges_only_consecutive_equal_costs(check):
    revisions = [
        (1, 0, "5"),
        (2, 1, "5.00"),
        (3, 2, "9"),
        (4, 2, "7"),
        (4, 2, "7"),
        (5, 3, "5"),
    ]
    check(
        "cost_history_intervals",
        [
            (at_hour(0), at_hour(2), 5, 2),
            (at_hour(2), at_hour(3), 7, 1),
            (at_hour(3), None, 5, 1),
        ],
        "valid_from valid_to material_cost revisions",
        options_data_feed=[cost_feed_row(*row) for row in revisions],
    )


def test_material_cost_index_uses_end_of_day_costs_for_days_with_any_revision(check):
    revisions = [
        (1, 1, "99"),
        (2, 23, "15"),
        (3, 24, "1", "o", "other"),
        (4, 72, "20", "p"),
    ]
    check(
        "material_cost_index",
        [
            ("m", at_hour(0).date(), 3, 2, 40, 50, 125.0),
            ("m", at_hour(24).date(), 3, 2, 40, 50, 125.0),
            ("m", at_hour(72).date(), 3, 3, 40, 50, 125.0),
        ],
        base_data=[
            *(sale_row("v", code, "50") for code in "oopx"),
            sale_row("v", "o", "0"),
        ],
        options_data=[cost_row("o", "10"), cost_row("p", "20")],
        options_data_feed=[cost_feed_row(*row) for row in revisions],
    )


def test_sales_drift_compares_distributions_and_has_null_distance_for_model_in_one_load(
    check,
):
    check(
        "sales_drift_between_loads",
        [("model", "m", 2, 4, 0.5, 0.25), ("model", None, 0, 1, None, None)]
        + [("total", None, 2, 5, 0.4, 0.3)],
        base_data_raw=make_raw_rows(
            SALES, [sale_row("v", "a", "10"), sale_row("v", None, "20")]
        ),
        base_data=[
            *[
                sale_row("v", code, price)
                for code, price in zip("aaa", ("10", "10.0", "30"))
            ],
            sale_row("v", None, "30"),
            sale_row("w", "a", "5", None),
        ],
    )


def test_loss_making_options_does_not_count_break_even_or_free_sales_as_losses(check):
    prices = {"some": ("7", "10", "20", "0"), "always": ("4",), "never": ("10", "-1")}
    check(
        "loss_making_options",
        [
            ("m", "some", 3, 1, -3, 7, 10, False),
            ("m", "always", 2, 2, -14, -14, 12, True),
        ],
        base_data=[
            sale_row("v", code, price) for code in prices for price in prices[code]
        ],
        options_data=[
            *(cost_row(code, "10") for code in prices),
            cost_row("always", "12"),
        ],
    )


def test_option_profit_pareto_starts_next_band_exactly_at_threshold(check):
    profits = {"b": "40", "a": "40", "c": "15", "d": "5", "none": "0"}
    check(
        "option_profit_pareto",
        [("a", 1, 40, 0.4, "A"), ("b", 2, 80, 0.8, "A"), ("c", 3, 95, 0.95, "B")]
        + [("d", 4, 100, 1.0, "C")],
        "options_code position cumulative_profit cumulative_share band",
        base_data=[sale_row("v", code, price) for code, price in profits.items()],
        options_data=[cost_row(code, "0") for code in profits],
    )


def test_price_outliers_requires_five_sales_and_more_than_3x_deviation_from_lower_median(
    check,
):
    prices = {
        "o": ("9.99", "10", "30", "31", "90", "90.01", "0"),
        "few": ("1", "9", "9", "99"),
    }
    check(
        "price_outliers",
        [(Decimal("9.99"), 30, 6, "low"), (Decimal("90.01"), 30, 6, "high")],
        "sales_price median_price group_sales direction",
        base_data=[
            sale_row("v", code, price) for code in prices for price in prices[code]
        ],
    )


def test_error_breakdown_counts_each_error_type_and_single_error_rows(check):
    # These records are intentionally invalid.
    invalid_payloads = [
        '{"VIN": "v"}',
        '{"VIN": "\\n"}',
        '{"VIN": null, "Sales_Price": [1]}',
        "{",
        "[]",
    ]
    check(
        "error_breakdown",
        [
            ("base_data", "Sales_Price", "missing_key", 2, 1),
            ("base_data", "Sales_Price", "not_scalar", 1, 0),
            ("base_data", "VIN", "empty", 1, 0),
            ("base_data", "VIN", "null_value", 1, 0),
            ("base_data", "*", "invalid_json", 2, 2),
            ("options_data", "Option_Desc", "newline", 1, 1),
        ],
        base_data_raw=zip([*invalid_payloads, '{"VIN": " ", "Sales_Price": "1"}']),
        options_data_raw=zip(['{"Option_Desc": "a\\nb"}', "{}"]),
    )


def test_top_options_per_model_breaks_ties_by_code(check):
    check(
        "top_options_per_model",
        list(enumerate("ABCDEFGHIa", start=1)),
        "position options_code",
        base_data=[sale_row("v", code, "100") for code in "baIHGFEDCBA"],
    )


def test_vehicle_profit_quantiles_rounds_rank_up(check):
    check(
        "vehicle_profit_quantiles",
        [("m", 11, 1, 2, 6, 10, 11, 11)],
        base_data=[
            *(sale_row(f"v{n}", "o", str(n)) for n in range(1, 12)),
            sale_row(" ", "o", "99"),
        ],
        options_data=[cost_row("o", "0")],
    )


def test_fallback_share_sensitivity_affects_only_unlisted_options(check):
    check(
        "fallback_share_sensitivity",
        [
            ("m", percent, 1, 190 - percent, 45 - percent)
            for percent in range(30, 65, 5)
        ],
        base_data=[
            sale_row("v", "o", "100"),
            sale_row("v", "unlisted", "100"),
            sale_row("v", "unlisted", "0"),
        ],
        options_data=[cost_row("o", "10")],
    )


def test_near_miss_codes_allows_one_edit_but_not_transposition(check):
    check(
        "near_miss_codes",
        [("m", "ab1", "AB1", 0, 2), ("m", "AB", "AB1", 1, 1)],
        base_data=[
            sale_row("v", code, "1") for code in ("ab1", "ab1", "AB", "BA1", "AB2")
        ],
        options_data=[cost_row("AB1", "1"), cost_row("AB2", "1", "other")],
    )


def test_repair_missing_keys_requires_unambiguous_match(check):
    vin_models = [
        ("one", "m"),
        ("one", None),
        ("two", "m"),
        ("two", "n"),
        ("two", None),
    ]
    check(
        "repair_missing_keys",
        [("one", "m", "o"), ("two", None, None)],
        "vin repaired_model repaired_code",
        base_data=[
            sale_row(vin, model and "o", "1", model) for vin, model in vin_models
        ],
        options_data=[cost_row("o", "1"), cost_row("p", "1", "n")],
    )


def test_option_take_rate_counts_distinct_vehicles(check):
    sales = [
        ("a", "o", "5"),
        ("a", "o", "5"),
        ("b", "o", "0"),
        ("c", None, "5"),
        ("d", "p", "5"),
    ]
    check(
        "option_take_rate",
        [("m", "o", 2, 1, 4, 0.5), ("m", "p", 1, 1, 4, 0.25)],
        base_data=[sale_row(*row) for row in sales],
    )


def test_cost_extract_diff_compares_sets_of_values(check):
    old_costs = [
        cost_row("same", "5"),
        cost_row("gone", "1"),
        cost_row("lower", "9"),
        cost_row("lower", "2"),
    ]
    new_costs = [
        cost_row("same", "5.0"),
        cost_row("same", None),
        cost_row("new", "3"),
        cost_row("lower", "9"),
    ]
    check(
        "cost_extract_diff",
        [("gone", "removed", None), ("new", "added", None), ("lower", "changed", 0)],
        "option_code change difference",
        options_data_raw=make_raw_rows(COSTS, old_costs),
        options_data=new_costs,
    )


def test_raw_layer_to_profit_skips_price_share_fallback_if_any_cost_row_has_null_code(
    check,
):
    check(
        "raw_layer_to_profit",
        [("o", 90), ("unlisted", None)],
        "options_code profit",
        base_data_raw=make_raw_rows(
            SALES, [sale_row("v", "o", "100"), sale_row("v", "unlisted", "100")]
        ),
        options_data_raw=make_raw_rows(
            COSTS, [cost_row("o", "10"), cost_row(None, "1")]
        ),
    )


def test_configured_source_ingest_requires_all_fields_except_period(check):
    body = "List_Price|Model|Option_Code|Period\n5| m |o\n6|m||2025-01\n7| |o|2025-01"
    file_names = ["list_prices.csv", "List_prices.csv"]
    check(
        "configured_source_ingest",
        [("m", "o", None, 5), ("", "o", "2025-01", 7)],
        landing_files=[
            (file_id, 1, name, at_hour(0), body)
            for file_id, name in enumerate(file_names)
        ],
    )


def test_landing_file_profile_counts_short_long_and_multiline_records(check):
    bodies = ['\ufeffa b;c\n1\n\n"x\ny";2;3\n4;5', "\ufeff"]
    check(
        "landing_file_profile",
        [(True, ";", ["a b", "c"], 3, 1, 1, 1), (True, None, [], 0, 0, 0, 0)],
        "has_bom delimiter header records short_records long_records multiline_records",
        landing_files=[
            (n, n, "f.csv", at_hour(0), body) for n, body in enumerate(bodies)
        ],
    )


def test_profit_per_option_computes_margin_from_rows_with_cost(check):
    rows = [("v", "b", "m"), ("v", "a", "n"), (" ", "", "m"), ("w", "", "m")]
    check(
        "profit_per_option",
        [
            ("o", "a", 4, 1, 2, 400, 30, 270, 0.9),
            (None, "Option", 1, 1, 1, 5, None, None, None),
        ],
        base_data=[
            *((v, "1", "o", name, m, "100") for v, name, m in rows),
            sale_row("v", None, "5"),
        ],
        options_data=[cost_row("o", "10"), cost_row("o", None, "n")],
    )


def test_profit_rollup_by_brand_deduplicates_model_mapping_and_counts_distinct_vehicles(
    check,
):
    check(
        "profit_rollup_by_brand",
        [(level, "A", 1, 55) for level in ("model", "platform", "brand")]
        + [(level, "(unmapped)", 1, 110) for level in ("model", "platform", "brand")]
        + [("total", None, 1, 165)],
        "level brand vehicles profit",
        base_data=[sale_row("v", "o", "100"), sale_row("v", "o", "200", "n")],
        vehicle_line_mapping=[("m", brand, "P", "Name") for brand in "BA"],
    )


def test_cost_from_nearest_model_ranks_by_jaccard_similarity_then_name(check):
    codes_by_model = {"m": "ab", "like": "abx", "alike": "abx", "unlike": "axy"}
    check(
        "cost_from_nearest_model",
        [("m", "x", "alike", 2 / 3, 5), ("m", "y", "unlike", 1 / 4, 6)],
        base_data=[sale_row("v", code, "9") for code in "axyz"],
        options_data=[
            cost_row(code, str(len(m)), m)
            for m in codes_by_model
            for code in codes_by_model[m]
        ],
    )


def test_cost_gap_worklist_classifies_each_gap_type(check):
    check(
        "cost_gap_worklist",
        [
            (None, "no_code"),
            ("b", "cost_empty"),
            ("c", "other_models"),
            ("d", "unknown_code"),
        ],
        "options_code gap",
        base_data=[
            *(sale_row("v", code, "9") for code in (None, *"abcd")),
            sale_row("v", "free", "0"),
        ],
        options_data=[
            cost_row("a", "1"),
            cost_row("a", None),
            cost_row("b", None),
            cost_row("c", "1", "n"),
        ],
    )


def test_cost_key_conflicts_reports_extra_rows_and_revenue_from_duplicate_keys(check):
    check(
        "cost_key_conflicts",
        [("m", "o", 3, 1, 5, 5, 2, 4, 16)],
        base_data=[sale_row("v", "o", "10"), sale_row("w", "o", "-2")],
        options_data=[
            cost_row("o", "5"),
            cost_row("o", "5.0"),
            cost_row("o", None),
            cost_row("once", "1"),
        ],
    )


def test_fallback_rule_backtest_excludes_target_model_from_average(check):
    check(
        "fallback_rule_backtest",
        [
            ("m", "code_average", 2, 50.0, 15.0, 35.0),
            ("m", "price_share", 2, 50.0, 67.5, 22.5),
        ],
        base_data=[sale_row("v", "o", "100"), sale_row("v", "o", "200")],
        options_data=[
            cost_row("o", "50"),
            *(cost_row("o", amount, "n") for amount in ("10", "10", "20")),
        ],
    )


def test_free_option_costs_falls_back_to_code_average_without_exact_match(check):
    check(
        "free_option_costs",
        [("m", "o", 2, -3, 4, 8), ("k", "o", 1, 0, 7, 7), ("m", "x", 1, 0, None, None)],
        base_data=[
            *(sale_row("v", "o", price) for price in ("0", "-3", "1")),
            *(sale_row("v", "o", "0", "k"), sale_row("v", "x", "0")),
        ],
        options_data=[cost_row("o", "4"), cost_row("o", "10", "n")],
    )


def test_option_code_families_links_transitively_and_ignores_empty_descriptions(check):
    rows = [
        ("c", "X", "1"),
        ("b", "X", "2"),
        ("b", "Y", None),
        ("a", "Y", "6"),
        ("a", "", "3"),
    ]
    check(
        "option_code_families",
        [*((code, "a", 3, 3) for code in "abc"), ("d", "d", 1, None)],
        options_data=[("m", *row) for row in [*rows, ("d", "", None)]],
    )


def test_raw_key_inventory_infers_narrowest_type(check):
    check(
        "raw_key_inventory",
        [("VIN", True, 2, 0, "decimal"), ("vin", False, 2, 1, "bigint")]
        + [("x", False, 1, 1, "none")],
        "json_key expected row_count empty_rows value_type",
        base_data_raw=zip(
            ['{"VIN": "1", "vin": "2", "x": null}', '{"VIN": "1.0", "vin": ""}']
        ),
    )


def test_repeated_option_rows_counts_only_exact_duplicates_as_repeated_revenue(check):
    check(
        "repeated_option_rows",
        [("v", "o", 3, 2, 5, 7, 5)],
        base_data=[
            sale_row(vin, "o", price)
            for vin in ("v", " ")
            for price in ("5", "5.00", "7")
        ],
    )


def test_unreadable_number_audit_excludes_already_rejected_rows(check):
    # The unparseable prices are synthetic test data.
    check(
        "unreadable_number_audit",
        [("base_data_feed", "Sales_Price", "n/a", 2, at_hour(1), at_hour(3))],
        base_data_feed=[
            sale_feed_row(1, 1, "n/a"),
            sale_feed_row(2, 3, "n/a"),
            sale_feed_row(3, 9, "n/a", ""),
        ],
    )


def test_vehicle_audit_sample_selects_first_five_vins_by_hash(check):
    sampled_vins = sorted(
        "abcdefgh", key=lambda vin: hashlib.sha256(vin.encode()).digest()
    )[:5]
    check(
        "vehicle_audit_sample",
        [(vin, "m", 8, 1.6, 2, 6) for vin in sampled_vins],
        base_data=[
            sale_row(vin, "o", "3", model) for vin in "abcdefgh" for model in "mn"
        ],
    )


def test_common_configurations_ignores_order_and_duplicates(check):
    codes_by_vin = {"v": "ba", "w": "abb", "x": "a", "y": "b"}
    check(
        "common_configurations",
        [("m", "a+b", 2, 0.5, 5)],
        base_data=[
            sale_row(vin, code, "1")
            for vin, codes in codes_by_vin.items()
            for code in codes
        ],
    )


def test_frequent_option_bundles_requires_min_support_of_thirty_vehicles(check):
    vehicle_options = ["abc"] * 29 + ["ab"] + ["d"] * 10
    check(
        "frequent_option_bundles",
        [("a+b", 2, 30, 0.75)],
        base_data=[
            sale_row(f"v{n}", code, "1")
            for n, codes in enumerate(vehicle_options)
            for code in codes
        ],
    )


def test_option_pair_lift_requires_min_support_of_five_vehicles(check):
    vehicle_options = ["abc"] * 4 + ["abb", "a"] + ["d"] * 6
    check(
        "option_pair_lift",
        [("a", "b", 5, 6, 5, 2.0)],
        base_data=[
            sale_row(f"v{n}", code, "1")
            for n, codes in enumerate(vehicle_options)
            for code in codes
        ],
    )


def test_stream_daily_revenue_treats_delay_up_to_two_days_inclusive_as_on_time(check):
    payload = document(SALES, sale_row("v", "o", "10"))
    check(
        "stream_daily_revenue",
        [(at_hour(0).date(), "m", 2, 20, 1, 10)],
        base_data_feed=[
            (1, at_hour(23), at_hour(landed), payload) for landed in (0, 71, 71.001)
        ],
    )


def test_stream_latest_costs_orders_by_extract_time_then_row_id(check):
    revisions = [(5, 2, "7"), (4, 2, "8"), (9, 0, "1"), (1, 1, "7")]
    check(
        "stream_latest_costs",
        [("m", "o", 7, at_hour(2), 7, at_hour(1))],
        options_data_feed=[cost_feed_row(*row) for row in revisions],
    )


def test_stream_route_rows_and_stream_profit_rows_keep_redeliveries(check):
    # The unparseable price is synthetic test data.
    feed_rows = [
        sale_feed_row(1, 0),
        sale_feed_row(1, 0),
        sale_feed_row(2, 0, "n/a"),
        sale_feed_row(3, 0, "n/a", ""),
    ]
    expected_routes = [
        ("valid", 2, 200),
        ("unreadable_number", 1, None),
        ("missing_field", 1, None),
    ]
    check(
        "stream_route_rows",
        expected_routes,
        "route row_count revenue",
        base_data_feed=feed_rows,
    )
    check(
        "stream_profit_rows",
        [(1, 55), (1, 55)],
        "row_id profit",
        base_data_feed=feed_rows,
    )
