"""Column expressions shared by the operators; all are built-in Spark functions."""

from viewpulse.functions.columns import (
    epoch_second,
    item_number, period_start,
    parse_instant,
    second_start,
    strip_outer_space,
)
