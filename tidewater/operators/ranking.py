"""Rank rows within groups without sorting any group in one task.

A window ``rank()`` sorts each partition key in a single task, so one hot
day or week would sit on one executor.  Here the ranks come from a
histogram of the scores instead: per group, count the rows at each score,
rank the (few) distinct scores, and join the ranks back on (group, score).
The histogram has at most one row per distinct score in a group, which is
small whatever the group size, and the join back is planned by AQE
(broadcast when the histogram is small, else a shuffled join with skew
splitting).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(rows: DataFrame, groups: list[str], score: str, out: str = "rank",
              dense: bool = False, limit: int | None = None) -> DataFrame:
    """Add ``out``: 1 + number of rows (or distinct scores, when ``dense``) in
    the same group with a higher ``score``.  NULL group values are a group of
    their own.  With ``limit``, keep only rows ranked at most ``limit``; ties
    at the cut are all kept.
    """
    hist = rows.groupBy(*groups, score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy(F.col(score).desc())
    if dense:
        r = F.row_number().over(w)
    else:
        above = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
        r = F.coalesce(above, F.lit(0)) + 1
    hist = hist.select(*[F.col(g).alias(f"_h_{g}") for g in groups],
                       F.col(score).alias("_h_score"), r.cast("int").alias(out))
    if limit is not None:
        hist = hist.where(F.col(out) <= limit)
    cond = [rows[g].eqNullSafe(hist[f"_h_{g}"]) for g in groups]
    cond.append(rows[score].eqNullSafe(hist["_h_score"]))
    joined = rows.join(hist, reduce(lambda a, b: a & b, cond), "inner")
    return joined.select(*rows.columns, out)
