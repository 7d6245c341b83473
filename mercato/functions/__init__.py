"""Column expressions: cleansing, parsing, calendar attributes and measures."""

from mercato.functions.calendar import calendar_columns, date_key, month_start
from mercato.functions.measures import (
    delay_bucket, int_mean, is_delivered, late_by_day, line_total, money_mean,
    percentage, round_money, weight_bucket,
)
from mercato.functions.parse import parse_date, parse_int, parse_money, parse_timestamp
from mercato.functions.text import blank_to_null, clean_text, clean_upper, fold_case, has_text, last_token

__all__ = [
    "blank_to_null", "calendar_columns", "clean_text", "clean_upper", "date_key",
    "delay_bucket", "fold_case", "has_text", "int_mean", "is_delivered", "last_token",
    "late_by_day", "line_total", "money_mean", "month_start", "parse_date", "parse_int",
    "parse_money", "parse_timestamp", "percentage", "round_money", "weight_bucket",
]
