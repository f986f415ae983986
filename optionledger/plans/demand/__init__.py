"""Demand analysis: option take rates and market basket analysis."""

from optionledger.plans.demand.baskets import (
    common_configurations,
    frequent_option_bundles,
    option_pair_lift,
)
from optionledger.plans.demand.take_rates import (
    approx_frequent_options,
    approx_vehicles_per_option,
    option_take_rate,
)

__all__ = [
    "approx_frequent_options",
    "approx_vehicles_per_option",
    "common_configurations",
    "frequent_option_bundles",
    "option_pair_lift",
    "option_take_rate",
]
