"""Column expressions used by the operators; all run inside the JVM."""

from logrules.functions.columns import (
    floor_time,
    int32_text,
    micros,
    order_key,
    utf8,
)
from logrules.functions.logtime import parse_log_date

__all__ = ["floor_time", "int32_text", "micros", "order_key", "utf8", "parse_log_date"]
