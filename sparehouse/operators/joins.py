"""Many-to-one joins that handle skewed join keys.

Spark broadcasts the lookup table when its size is below the session's threshold. The widest tables benefit from
a higher limit, so their steps measure the lookup table and broadcast it up to `BROADCAST_BYTES`. Above that, both
sides are shuffled and adaptive query execution (AQE) splits the skewed partitions across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, greatest, lit

# Column names shared by both sides, or a mapping from right-side columns to left-side columns or expressions.
JoinKeys = str | Sequence[str] | Mapping[str, Column | str]

# Maximum estimated size of a broadcast table as an in-memory hash table.
BROADCAST_BYTES = 64 * 2**20
# Estimated hash table overhead per row and per field, excluding string data.
ROW_BYTES, FIELD_BYTES = 48, 16


def is_broadcastable(table: DataFrame) -> bool:
    """Scan a flat table to check if it is small enough to broadcast. Return False if auto-broadcast is disabled."""
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join(
        [f"{ROW_BYTES + FIELD_BYTES * len(table.columns)}L", *string_sizes]
    )
    return (
        table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to the table if it passes `is_broadcastable`."""
    return broadcast(table) if is_broadcastable(table) else table


def lookup(
    rows: DataFrame, table: DataFrame, on: JoinKeys, where: Column | None = None
) -> DataFrame:
    """Left join the non-key columns of `table` onto `rows`. Null keys never match.

    `where` is an optional extra join condition, such as a validity range.
    """
    return _skew_aware_join(rows, table, on, "left", where)


def lookup_by_key(
    rows: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    table: DataFrame,
    on: JoinKeys,
) -> DataFrame:
    """Run `lookup` on wide rows while preserving their partitioning by the unique, non-null `key`.

    If `table` is too large to broadcast, it is joined to only the `key` and `on` columns of `source`, which
    must contain the same rows. The matches are then joined back on `key`.
    """
    if is_broadcastable(table):
        return lookup(rows, broadcast(table), on)
    left_keys = _pairs(on).values()
    return rows.join(
        matched(source.select(*key, *left_keys), table, on).drop(*left_keys),
        list(key),
        "left",
    )


def matched(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Inner join `rows` to `table`. Like `lookup`, but drops unmatched rows."""
    return _skew_aware_join(rows, table, on, "inner")


def found_in(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key exists in `table` (left semi join)."""
    return _skew_aware_join(rows, table.select(*_pairs(on)).distinct(), on, "left_semi")


def semi_join_small_table(
    rows: DataFrame, small_df: DataFrame, on: JoinKeys
) -> DataFrame:
    """Semi join to a materialized, usually small table, broadcasting it when possible to avoid shuffling `rows`."""
    keys = small_df.select(*_pairs(on))
    return (
        _skew_aware_join(rows, broadcast(keys), on, "left_semi")
        if is_broadcastable(keys)
        else found_in(rows, keys, on)
    )


def not_found_in(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key is null or missing from `table` (left anti join)."""
    return _skew_aware_join(rows, table.select(*_pairs(on)).distinct(), on, "left_anti")


def resolve(
    rows: DataFrame, column: str, crosswalk: DataFrame, entity_id: str | None = None
) -> DataFrame:
    """Map the source IDs in `column` to their surviving IDs. Unknown IDs become null.

    The crosswalk has the columns `source_<entity_id>` and `<entity_id>`; `entity_id` defaults to `column`.
    """
    entity_id = entity_id or column
    id_mapping = crosswalk.selectExpr(
        f"source_{entity_id} AS _source", f"{entity_id} AS _survivor"
    )
    return (
        lookup(rows, id_mapping, {"_source": column})
        .drop(column)
        .withColumnRenamed("_survivor", column)
    )


def _pairs(on: JoinKeys) -> Mapping[str, Column | str]:
    if isinstance(on, Mapping):
        return on
    return {on: on} if isinstance(on, str) else {name: name for name in on}


def _skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Join on `greatest(key, NULL)`, which equals the key but does not match any existing partitioning.

    AQE splits skewed partitions only if the join reads both sides directly from its own shuffles.
    Wrapping the key prevents the join from sharing a shuffle with the aggregation that built
    `table`, or with a downstream aggregation.
    """
    key_pairs = _pairs(on)
    right_aliases = {name: f"_their_{name}" for name in key_pairs}
    conditions = [] if where is None else [where]
    for name, left_key in key_pairs.items():
        if isinstance(left_key, str):
            conditions.append(
                expr(
                    f"greatest({left_key}, NULL) = greatest({right_aliases[name]}, NULL)"
                )
            )
        else:
            conditions.append(
                greatest(left_key, lit(None))
                == expr(f"greatest({right_aliases[name]}, NULL)")
            )
    joined = rows.join(table.withColumnsRenamed(right_aliases), conditions, how)
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*right_aliases.values())
    )
