"""Exact percentiles without gathering a group's rows into one task.

Spark's exact ``percentile`` buffers every value of a group in one task, which a hot
group (one ship or one day holding a third of the rows) turns into a memory hazard.
Lags are whole seconds, so a group's values collapse to a histogram of distinct values:
``groupBy(group, value).count()`` with map-side combining. Ranks then come from a running
sum over that histogram, whose size is bounded by the number of distinct values, not rows.
The result equals ``percentile`` (linear interpolation between the closest ranks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, value: str | Column, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values per group with their counts: groups..., v, n."""
    col = F.col(value) if isinstance(value, str) else value
    return (
        df.select(*groups, col.alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy(*groups, "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def exact_quantiles(
    hist: DataFrame, quantiles: dict[str, float], groups: Sequence[str] = ()
) -> DataFrame:
    """Exact interpolated quantiles per group from a histogram made by ``value_histogram``.

    Output: groups..., rows (values counted), and one double column per entry of
    ``quantiles`` (name -> q). Groups without values are absent.
    """
    part = [F.col(g) for g in groups] if groups else [F.lit(0)]
    running = Window.partitionBy(*part).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*part)
    ranked = hist.select(
        *groups,
        "v",
        (F.sum("n").over(running) - F.col("n")).alias("below"),
        F.sum("n").over(running).alias("upto"),
        F.sum("n").over(whole).alias("total"),
    )
    aggs = [F.first("total").alias("rows")]
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("below") <= lo) & (lo < F.col("upto"))
        covers_hi = (F.col("below") <= hi) & (hi < F.col("upto"))
        aggs += [
            F.max(F.when(covers_lo, F.col("v"))).alias(f"_{name}_lo"),
            F.max(F.when(covers_hi, F.col("v"))).alias(f"_{name}_hi"),
            F.first(pos - lo).alias(f"_{name}_frac"),
        ]
    out = ranked.groupBy(*groups).agg(*aggs)
    cols = [*groups, "rows"]
    for name in quantiles:
        lo_v, hi_v = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        cols.append((lo_v + (hi_v - lo_v) * F.col(f"_{name}_frac")).alias(name))
    return out.select(*cols)
