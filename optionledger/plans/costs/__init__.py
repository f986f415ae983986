"""Cost list analysis: coverage gaps, key conflicts and the accuracy of fallback rules."""

from optionledger.plans.costs.codes import near_miss_codes, option_code_families
from optionledger.plans.costs.coverage import (
    average_cost_per_code,
    cost_gap_worklist,
    cost_key_conflicts,
    free_option_costs,
)
from optionledger.plans.costs.fallbacks import (
    cost_from_nearest_model,
    cost_rule_summary,
    fallback_rule_backtest,
    fallback_share_sensitivity,
)
from optionledger.plans.costs.platforms import platform_cost_savings

__all__ = [
    "average_cost_per_code",
    "cost_from_nearest_model",
    "cost_gap_worklist",
    "cost_key_conflicts",
    "cost_rule_summary",
    "fallback_rule_backtest",
    "fallback_share_sensitivity",
    "free_option_costs",
    "near_miss_codes",
    "option_code_families",
    "platform_cost_savings",
]
