"""Column expressions shared by the readers and operators (all JVM-side)."""

from graphloom.functions.parsing import (
    BIGINT_TEXT, DECIMAL_TEXT, UNREACHABLE, is_bigint_text, parse_bigint, parse_decimal,
    split_fields, normalized_action, utc_date, utc_hour_start,
)
