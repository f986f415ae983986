"""Ingestion of delivered files into the raw, structured and error layers and the profit table."""

from optionledger.plans.ingest.load import (
    configured_source_ingest,
    landing_zone_to_profit,
    raw_layer_to_profit,
)
from optionledger.plans.ingest.quarantine import (
    error_rows_replay,
    feed_structured_with_quarantine,
)
from optionledger.plans.ingest.raw import (
    csv_files_to_raw,
    json_lines_to_raw,
    raw_extra_columns,
)
from optionledger.plans.ingest.reload import delivery_reload_log
from optionledger.plans.ingest.tables import (
    base_data_error,
    base_data_structured,
    options_data_error,
    options_data_structured,
    vehicle_line_mapping_error,
    vehicle_line_mapping_structured,
)

__all__ = [
    "base_data_error",
    "base_data_structured",
    "configured_source_ingest",
    "csv_files_to_raw",
    "delivery_reload_log",
    "error_rows_replay",
    "feed_structured_with_quarantine",
    "json_lines_to_raw",
    "landing_zone_to_profit",
    "options_data_error",
    "options_data_structured",
    "raw_extra_columns",
    "raw_layer_to_profit",
    "vehicle_line_mapping_error",
    "vehicle_line_mapping_structured",
]
