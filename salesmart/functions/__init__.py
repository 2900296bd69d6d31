"""Column expressions used by the cleaners and marts."""

from salesmart.functions.text import full_name, label_or_default, squeeze_whitespace, title_case, upper_case
from salesmart.functions.calendar import (
    iso_weekday,
    month_key,
    parse_calendar_date,
    parse_sale_time,
    utc_date,
    utc_hour,
)
from salesmart.functions.money import (
    DISCOUNT,
    MONEY,
    PRICE,
    finite_or_null,
    half_up_mean,
    half_up_ratio_pct,
    line_total,
    money_sum,
    to_decimal,
)

__all__ = [
    "DISCOUNT",
    "MONEY",
    "PRICE",
    "finite_or_null",
    "full_name",
    "half_up_mean",
    "half_up_ratio_pct",
    "iso_weekday",
    "label_or_default",
    "line_total",
    "money_sum",
    "month_key",
    "parse_calendar_date",
    "parse_sale_time",
    "squeeze_whitespace",
    "title_case",
    "to_decimal",
    "upper_case",
    "utc_date",
    "utc_hour",
]
