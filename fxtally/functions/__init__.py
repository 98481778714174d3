"""Column expressions: UTC calendar fields, hour rounding, pairs and shares."""

from fxtally.functions.time import (
    day_of_month,
    export_time_text,
    hour_of_day,
    hour_start,
    month_key,
    month_label,
    month_range,
    months_apart,
    round_to_hour,
    shift_month,
)
from fxtally.functions.values import (
    ACTIVE_STATUSES,
    CHURN_PAIR,
    STATUSES,
    finite,
    market_pair,
    ratio,
    round9,
    share,
    sum0,
    usd_value,
)

__all__ = [
    "ACTIVE_STATUSES",
    "CHURN_PAIR",
    "STATUSES",
    "day_of_month",
    "export_time_text",
    "finite",
    "hour_of_day",
    "hour_start",
    "market_pair",
    "month_key",
    "month_label",
    "month_range",
    "months_apart",
    "ratio",
    "round9",
    "round_to_hour",
    "share",
    "shift_month",
    "sum0",
    "usd_value",
]
