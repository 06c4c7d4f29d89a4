"""Price-to-fence ratios that never fail on division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fence_ratio(price: Column | str, fence: Column | str) -> Column:
    """price / fence, NULL when the fence is 0 or either side is NULL; not rounded."""
    p = F.col(price) if isinstance(price, str) else price
    f = F.col(fence) if isinstance(fence, str) else fence
    return F.try_divide(p, f)
