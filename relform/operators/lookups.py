"""Key lookups: replace labels or composite natural keys by dimension ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relform.operators.sizes import broadcast_limit


def lookup_id(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    id_col: str,
    *,
    out_col: str | None = None,
    null_safe: bool = False,
    dim_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``dim`` on ``on`` (left column -> dimension column) and add its id.

    Unknown labels give a NULL id and the row is kept.  With ``null_safe``
    NULL matches NULL (composite keys where NULL is a legal part); otherwise
    a NULL label never matches.  The dimension is broadcast only when
    its bytes are known and within the session's broadcast limit.
    """
    out_col = out_col or id_col
    right = dim.select(
        F.col(id_col).alias("__rf_id"), *[F.col(d).alias(f"__rf_k{i}") for i, d in enumerate(on.values())]
    )
    if dim_bytes is not None and dim_bytes <= broadcast_limit(df.sparkSession):
        right = F.broadcast(right)
    conds = []
    for i, left in enumerate(on.keys()):
        lcol, rcol = df[left], right[f"__rf_k{i}"]
        conds.append(lcol.eqNullSafe(rcol) if null_safe else lcol == rcol)
    joined = df.join(right, conds, "left")
    return joined.drop(*[f"__rf_k{i}" for i in range(len(on))]).withColumnRenamed("__rf_id", out_col)
