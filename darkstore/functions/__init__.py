"""Column expressions shared by the jobs: local time, money and text rules."""

from darkstore.functions.columns import (
    LOCAL_OFFSET_MINUTES,
    drop_flag,
    is_blank,
    line_revenue,
    local_date,
    local_time,
    ntz_literal,
    safe_ratio,
)

__all__ = [
    "LOCAL_OFFSET_MINUTES",
    "drop_flag",
    "is_blank",
    "line_revenue",
    "local_date",
    "local_time",
    "ntz_literal",
    "safe_ratio",
]
