"""Select the top-ranked rows per key. Each task reduces its own rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order_by` values for each key; nulls sort lowest."""
    return _pick_per_key("max", df, keys, order_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` values for each key."""
    return _pick_per_key("min", df, keys, order_by)


def _pick_per_key(
    agg_name: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    best_row = F.call_function(agg_name, F.struct(*order_by, *other_cols)).alias(
        "_best"
    )
    columns = [name if name in keys else f"_best.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(best_row).select(*columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_col`.

    Spark prunes groups before the shuffle if `n` is within its window group limit, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")
