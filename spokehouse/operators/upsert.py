"""Merging keyed rows into a table, and comparing two states of one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _packed(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str
) -> DataFrame:
    """The keys and one struct, which after an outer join tells a missing row from a row of nulls."""
    return rows.select(*keys, F.struct(*columns).alias(name))


def with_stored(
    source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the struct ``_stored`` with the ``columns`` of the matching target row; null for a new key."""
    return source.join(_packed(target, keys, columns, "_stored"), list(keys), "left")


def keep_stored(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """After :func:`with_stored`, give matched rows their stored values of the ``keep`` columns back."""
    matched = F.col("_stored").isNotNull()
    return rows.withColumns(
        {c: F.when(matched, F.col(f"_stored.{c}")).otherwise(F.col(c)) for c in keep}
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    fill: Sequence[str] = (),
) -> DataFrame:
    """The target after inserting new keys and overwriting matched ones, nulls included.

    Both sides have the same columns and one row per key, which is never null.
    Matched rows retain their ``keep`` columns, and their ``fill`` columns where the new value is null.
    """
    paired = target.alias("old").join(
        source.alias("new"), [F.expr(f"old.{key} = new.{key}") for key in keys], "full"
    )

    def merged(name: str) -> str:
        if name in fill:
            return f"coalesce(new.{name}, old.{name}) AS {name}"
        first, second = ("old", "new") if name in keep else ("new", "old")
        return (
            f"IF({first}.{keys[0]} IS NULL, {second}.{name}, {first}.{name}) AS {name}"
        )

    return paired.selectExpr(*map(merged, target.columns))


def differences(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose rows differ between two states of a table, with those rows as the structs ``old`` and ``new``.

    Where there are both, ``changed_columns`` names what differs. Two nulls are equal.
    """
    values = [name for name in after.columns if name not in keys]
    paired = _packed(before, keys, values, "old").join(
        _packed(after, keys, values, "new"), list(keys), "full"
    )
    old, new = F.col("old"), F.col("new")
    differing = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in values)
    )
    changed = F.when(old.isNotNull() & new.isNotNull(), differing)
    return paired.filter(~old.eqNullSafe(new)).withColumn("changed_columns", changed)


def table_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """One row per key that was inserted, updated or deleted, with the new values, or the old ones for a ``DELETE``."""
    kind = "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_type"
    changes = differences(before, after, keys).withColumn(
        "image", F.coalesce("new", "old")
    )
    return changes.selectExpr(kind, *keys, "image.*", "changed_columns")
