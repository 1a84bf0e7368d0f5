"""Column expressions (JVM built-ins only) shared by the reports."""

from ledgerscope.functions.parsing import (
    INTEGER_TEXT,
    epoch_day,
    epoch_hour,
    epoch_month,
    epoch_time,
    is_integer_text,
    month_label,
    parse_decimal,
    parse_epoch,
    parse_long,
)

__all__ = [
    "INTEGER_TEXT", "epoch_day", "epoch_hour", "epoch_month", "epoch_time", "is_integer_text",
    "month_label", "parse_decimal", "parse_epoch", "parse_long",
    
]
