"""Latest row per key.

``row_number() = 1`` over a window lets Spark plan a partial group limit
before the shuffle, so each map task sends at most one row per key: a hot
key costs one row per task, not all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intake.contract import CORRUPT_COLUMN, Contract


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, tiebreak: list[str], *,
                   scope: list[str] | None = None, ascending: bool = False) -> DataFrame:
    """Keep per ``scope + keys`` the row with the greatest ``order_col`` (NULL loses).

    Ties go to the row smallest on ``tiebreak`` in order, NULLs last.  NULL
    keys form one group.  With ``ascending`` the smallest order value wins.
    """
    scope = list(scope or [])
    first = F.col(order_col).asc_nulls_last() if ascending else F.col(order_col).desc_nulls_last()
    w = Window.partitionBy(*scope, *keys).orderBy(first, *[F.col(c).asc_nulls_last() for c in tiebreak])
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def dedup_contract(df: DataFrame, contract: Contract, *, scope: list[str] | None = None) -> DataFrame:
    """The contract's silver dedup: latest ``dedup_order_col`` per ``dedup_keys`` within ``scope``."""
    if not contract.dedup_enabled:
        return df
    keys = list(contract.dedup_keys)
    rest = [c for c in contract.declared_names if c not in keys and c != contract.dedup_order_col
            and c != CORRUPT_COLUMN]
    return latest_per_key(df, keys, contract.dedup_order_col, rest, scope=scope)
