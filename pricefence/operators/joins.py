"""Join helpers: NULL-matching keys, and broadcasts behind a counted size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where NULL matches NULL (`<=>`), keeping one copy of each key.

    Used between per-group tables, where a NULL key (say, a missing area)
    is a group of its own.
    """
    keys = list(keys)
    rk = {k: f"_r_{k}" for k in keys}
    r = right.select(*[F.col(k).alias(rk[k]) for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(rk[k])) for k in keys]
    out = left.join(r, on=cond, how=how)
    if how in ("inner", "left", "left_outer", "leftouter"):
        return out.drop(*rk.values())
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return out
    # full/right: take whichever side has the key
    return out.select(*[F.coalesce(F.col(k), F.col(rk[k])).alias(k) for k in keys],
                      *[c for c in out.columns if c not in keys and c not in rk.values()])


def join_small(big: DataFrame, small: DataFrame, small_rows: int, limit: int,
               on, how: str = "inner") -> DataFrame:
    """Join with `small` broadcast when its counted size is at most `limit` rows.

    Beyond the limit the planner is left to choose (sort-merge join with AQE
    skew handling), so the broadcast never grows with the data unchecked.
    """
    side = F.broadcast(small) if small_rows <= limit else small
    return big.join(side, on=on, how=how)
