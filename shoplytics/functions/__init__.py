"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from shoplytics.functions.json import (
    entry_value,
    is_int_text,
    normalised_entries,
    parse_object_map,
    parse_once,
)
from shoplytics.functions.text import TOKEN_PATTERN, has_all_tokens, tokens
from shoplytics.functions.time import (
    micros_to_date,
    micros_to_hour,
    micros_to_hour_minute,
    previous_day,
    validate_day,
)
from shoplytics.functions.values import mask_phone, share_percent, trimmed_decimal, trimmed_int

__all__ = [
    "TOKEN_PATTERN",
    "entry_value",
    "has_all_tokens",
    "is_int_text",
    "mask_phone",
    "normalised_entries",
    "micros_to_date",
    "micros_to_hour",
    "micros_to_hour_minute",
    "parse_object_map",
    "parse_once",
    "previous_day",
    "share_percent",
    "tokens",
    "trimmed_decimal",
    "trimmed_int",
    "validate_day",
]
