"""Default reporting dates and related job arguments.

Jobs take their dates as arguments so that reruns are reproducible. These defaults apply when an
argument is omitted.
"""

from datetime import date, datetime

NOW = datetime(2026, 9, 15)

# Files ingested by a manual load when none are specified.
SECOND_DAY_FILES = (
    "orders/orders_0000001.csv",
    "orders/orders_0000002.csv",
    "order_items/order_items_0000001.csv",
    "web_events/web_events_0000001.json",
    "web_events/web_events_0000001.jsonl",
)

# Lookback window for the product rankings.
RANKING_DAYS = 30

# Trigger interval for long-running streams.
REFRESH_INTERVAL = "5 minutes"

# Consumer watermark after which net order changes are computed.
NET_CHANGES_SINCE = datetime(2026, 9, 8, 23, 55)

# Consumer watermarks for the backlog report.
ORDERS_WATERMARK = datetime(2026, 9, 12, 23, 55)
ORDER_ITEMS_WATERMARK = datetime(2026, 9, 11, 12, 5)

# Each model trains only on data before its cutoff, so later data can be used for evaluation.
REORDER_CUTOFF = datetime(2026, 7, 1)
RECOMMENDATION_CUTOFF = datetime(2026, 8, 1)
FORECAST_START = date(2026, 8, 10)
