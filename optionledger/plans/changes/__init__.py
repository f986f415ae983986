"""Incremental updates to the stored tables for vehicle redeliveries and cost revisions."""

from optionledger.plans.changes.cost_index import material_cost_index
from optionledger.plans.changes.costs import (
    cost_extract_diff,
    cost_history_intervals,
    cost_revision_upsert,
)
from optionledger.plans.changes.profit import profit_at_extract_time
from optionledger.plans.changes.restatement import profit_restatement
from optionledger.plans.changes.vehicles import vehicle_redelivery_merge

__all__ = [
    "cost_extract_diff",
    "cost_history_intervals",
    "cost_revision_upsert",
    "material_cost_index",
    "profit_at_extract_time",
    "profit_restatement",
    "vehicle_redelivery_merge",
]
