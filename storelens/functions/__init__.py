"""Column expressions shared by the reports."""

from storelens.functions.dates import days_between, in_month, in_years, month_name, weekday_name
from storelens.functions.numbers import (
    percent_text,
    plain_text,
    round_half_away,
    rounded_ratio,
    thousands,
)

__all__ = [
    "days_between", "in_month", "in_years", "month_name", "weekday_name",
    "percent_text", "plain_text", "round_half_away", "rounded_ratio", "thousands",
]
