"""Many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    blank: Sequence[str] = (),
) -> DataFrame:
    """Join `df` to `lookup_df` using null-safe equality. `lookup_df` must be unique on `keys`.

    String columns listed in `blank` are set to '' for unmatched rows; nulls in matched lookup
    rows are preserved.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive execution splits
    skewed partitions, but only if both sides come directly from a shuffle, and a lookup table
    that was just deduplicated by key would reuse its existing partitioning instead. Null-safe
    equality forces a new shuffle on both sides.
    """
    lookup_keys = {key: f"_parent_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {lookup_key}" for key, lookup_key in lookup_keys.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(lookup_keys), F.expr(condition), how)
    if blank:
        is_unmatched = f"{lookup_keys[keys[0]]} IS NULL"
        filled_columns = {
            name: F.expr(f"if({is_unmatched}, '', {name})") for name in blank
        }
        joined = joined.withColumns(filled_columns)
    return joined.drop(*lookup_keys.values())


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have a match in `keys_df`, joining on all `keys_df` columns."""
    return lookup_join(
        df, keys_df.dropna().distinct(), *keys_df.columns, how="left_semi"
    )
