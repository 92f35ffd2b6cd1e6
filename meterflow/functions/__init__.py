"""Column expressions for calendar parts, time buckets and guarded arithmetic."""

from meterflow.functions.numeric import as_long_id, safe_divide
from meterflow.functions.temporal import (
    calendar_date,
    clock_hour,
    clock_hour_number,
    day_of_month,
    days_between,
    floor_bucket,
    month_number,
    timestamp_literal,
    weekday_name,
    year_month,
    year_number,
)

__all__ = [
    "as_long_id",
    "calendar_date",
    "clock_hour",
    "clock_hour_number",
    "day_of_month",
    "days_between",
    "floor_bucket",
    "month_number",
    "safe_divide",
    "timestamp_literal",
    "weekday_name",
    "year_month",
    "year_number",
]
