"""Column expressions shared by all operators; all run inside the JVM."""

from shoplake.functions.dates import (
    date_key,
    month_label,
    month_label_of_key,
    month_of_key,
    quarter_label,
    weekday_name,
)
from shoplake.functions.labels import CATEGORY_LABELS, category_label
from shoplake.functions.numeric import cents_sql, ratio_sql, round_ratio

__all__ = [
    "CATEGORY_LABELS",
    "category_label",
    "cents_sql",
    "date_key",
    "month_label",
    "month_label_of_key",
    "month_of_key",
    "quarter_label",
    "ratio_sql",
    "round_ratio",
    "weekday_name",
]
