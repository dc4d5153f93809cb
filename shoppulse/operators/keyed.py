"""One row per key: the first or last row by an ordering.

Both forms are a partial aggregate (min or max over a struct led by the
ordering columns), so a hot key costs one row per map task before the
shuffle, and exact copies of a row collapse without a separate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  keep: str = "min") -> DataFrame:
    """Per ``keys``, the whole row with the smallest (``keep="min"``) or largest
    ``order``; ties are broken by the remaining columns."""
    if keep not in ("min", "max"):
        raise ValueError("keep must be 'min' or 'max'")
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.min(packed) if keep == "min" else F.max(packed)
    return (df.groupBy(*keys).agg(agg.alias("_r"))
            .selectExpr(*keys, *[f"_r.`{c}` AS `{c}`" for c in order + rest])
            .select(*df.columns))
