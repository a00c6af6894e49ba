"""Column expressions shared by the operators: strict parsing, tokens,
digits and text rendering.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from eventide.functions.parsing import (
    is_strict_integer, strict_long, epoch_seconds_to_ts, epoch_millis_to_ts,
    is_plain_decimal, epoch_millis,
)
from eventide.functions.text import space_tokens
from eventide.functions.digits import digit_suffix, digit_sum
from eventide.functions.rendering import (
    utc_text, utc_date, shortest_double_text,
)

__all__ = [
    "is_strict_integer", "strict_long", "epoch_seconds_to_ts", "epoch_millis_to_ts",
    "is_plain_decimal", "epoch_millis", "space_tokens", "digit_suffix", "digit_sum",
    "utc_text", "utc_date", "shortest_double_text",
]
