"""Revenue expressions using exact decimals, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from leadlake.schemas import MONEY

PRICE = DecimalType(18, 4)


def line_revenue() -> Column:
    """Compute ``Quantity * UnitPrice``: negative for returns, null if the price overflows."""
    return F.col("Quantity") * F.col("UnitPrice").try_cast(PRICE)


def money_sum(amount: Column) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def total_revenue() -> Column:
    """Return the total ``revenue`` of a group of lines, net of returns."""
    return money_sum(line_revenue()).alias("revenue")
