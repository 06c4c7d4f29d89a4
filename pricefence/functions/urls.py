"""Consumer-facing listing links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def listing_url(code: Column | str, prefix: str) -> Column:
    """`<prefix><first two characters>/zufang/<code>.html`, or '' for a NULL or empty code.

    Characters are taken as they are (case, spaces); `substring` counts
    characters, not bytes.
    """
    c = F.col(code) if isinstance(code, str) else code
    return F.when(
        c.isNotNull() & (c != F.lit("")),
        F.concat(F.lit(prefix), F.substring(c, 1, 2), F.lit("/zufang/"), c, F.lit(".html")),
    ).otherwise(F.lit(""))
