"""Data quality checks for landing files, raw documents and sales."""

from optionledger.plans.quality.audit import vehicle_audit_sample
from optionledger.plans.quality.deliveries import (
    feed_timeliness,
    landing_file_profile,
    landing_header_drift,
    landing_readiness,
)
from optionledger.plans.quality.drift import sales_drift_between_loads
from optionledger.plans.quality.raw_layer import (
    error_breakdown,
    layer_reconciliation,
    raw_key_inventory,
    unreadable_number_audit,
)
from optionledger.plans.quality.sales import (
    base_field_profile,
    mapping_coverage,
    price_outliers,
    repair_missing_keys,
    repeated_option_rows,
)

__all__ = [
    "base_field_profile",
    "error_breakdown",
    "feed_timeliness",
    "landing_file_profile",
    "landing_header_drift",
    "landing_readiness",
    "layer_reconciliation",
    "mapping_coverage",
    "price_outliers",
    "raw_key_inventory",
    "repair_missing_keys",
    "repeated_option_rows",
    "sales_drift_between_loads",
    "unreadable_number_audit",
    "vehicle_audit_sample",
]
