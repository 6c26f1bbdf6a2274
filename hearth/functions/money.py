"""Money arithmetic that does not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"


def money_sum(col: str | Column) -> Column:
    """Sum of amounts taken in decimal (exact, order-independent), returned as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY)).cast("double")
