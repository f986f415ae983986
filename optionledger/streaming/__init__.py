"""Streaming jobs. Each can be stopped and restarted on the same output folder.

Data can arrive weeks late and out of order, but results never depend on micro-batch boundaries.
Aggregations keep one small state row per day or window. Rows needed for matching in later batches
are persisted to tables by `history`. The latest costs and profits are kept in their output tables.
"""

from optionledger.streaming.costs import (
    stream_costs_after_sale,
    stream_latest_costs,
    stream_profit_rows,
)
from optionledger.streaming.ingest import (
    stream_drop_redelivered,
    stream_files_to_raw,
    stream_route_rows,
)
from optionledger.streaming.monitoring import stream_daily_revenue, stream_error_rate
from optionledger.streaming.profit import stream_feeds_to_profit

__all__ = [
    "stream_costs_after_sale",
    "stream_daily_revenue",
    "stream_drop_redelivered",
    "stream_error_rate",
    "stream_feeds_to_profit",
    "stream_files_to_raw",
    "stream_latest_costs",
    "stream_profit_rows",
    "stream_route_rows",
]
