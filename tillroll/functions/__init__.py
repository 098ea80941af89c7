"""Column expressions shared by the operators."""

from tillroll.functions.dates import (
    DATE_FORMS,
    date_form,
    date_form_name,
    date_parts,
    local_time,
    lookback,
    normalize_timestamps,
    weekday_number,
)
from tillroll.functions.keys import default_key, fold_case, surrogate_key
from tillroll.functions.money import exact_money, money_total
from tillroll.functions.casts import round_to_long

__all__ = [
    "DATE_FORMS",
    "date_form",
    "date_form_name",
    "date_parts",
    "default_key",
    "exact_money",
    "fold_case",
    "local_time",
    "lookback",
    "money_total",
    "normalize_timestamps",
    "round_to_long",
    "surrogate_key",
    "weekday_number",
]
