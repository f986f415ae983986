"""The profit table and the reports derived from it."""

from optionledger.plans.profit.bridge import profit_bridge
from optionledger.plans.profit.list_prices import list_price_discounts
from optionledger.plans.profit.rankings import (
    loss_making_options,
    option_profit_pareto,
    top_options_per_model,
)
from optionledger.plans.profit.spread import (
    approx_profit_quantiles,
    vehicle_profit_quantiles,
)
from optionledger.plans.profit.table import (
    production_cost_and_profit,
    profit_one_row_per_sale,
)
from optionledger.plans.profit.totals import (
    profit_per_option,
    profit_per_vehicle,
    profit_rollup_by_brand,
)

__all__ = [
    "approx_profit_quantiles",
    "list_price_discounts",
    "loss_making_options",
    "option_profit_pareto",
    "production_cost_and_profit",
    "profit_bridge",
    "profit_one_row_per_sale",
    "profit_per_option",
    "profit_per_vehicle",
    "profit_rollup_by_brand",
    "top_options_per_model",
    "vehicle_profit_quantiles",
]
