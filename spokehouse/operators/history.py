"""SCD Type 2 history: each version of a key is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup_join, union_all

# Process each key's updates in chunks of this size to limit how often the accumulated version array is copied.
_CHUNK_SIZE = 256


class VersionHistory(NamedTuple):
    """SCD Type 2 versions and the name of their business key column."""

    versions: DataFrame
    key: str


def _version_start_indices_sql(tracked_cols: Sequence[str], null_safe: bool) -> str:
    """Build SQL for the indices in a key's sorted ``states`` of the current version and each later version."""
    comparison = (
        "NOT (states[i].{0} <=> states[{1}].{0})"
        if null_safe
        else "states[i].{0} != states[{1}].{0}"
    )
    has_changed_sql = " OR ".join(
        comparison.format(name, "element_at(some, -1)") for name in tracked_cols
    )
    return f"""
        aggregate(
            sequence(in_force, size(states) - 1, {_CHUNK_SIZE}),
            array(in_force),
            (taken, start) -> concat(taken, aggregate(
                sequence(start, least(start + {_CHUNK_SIZE}, size(states)) - 1),
                slice(taken, -1, 1),
                (some, i) -> IF({has_changed_sql}, array_append(some, i), some),
                some -> slice(some, 2, {_CHUNK_SIZE})
            ))
        )"""


def compute_version_changes(
    current: DataFrame,
    updates: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    order_col: str,
    null_safe: bool = False,
) -> DataFrame:
    """Return the new versions opened by ``updates`` and the ``current`` versions they close.

    An update opens a version if its key has none, or if it follows the current version in ``order_col`` and differs
    from it in a tracked column. Unless ``null_safe``, a comparison with null never counts as a change. Change detection
    then depends on which earlier updates were applied, so one task processes a key's updates (one per load) in order.

    An update whose timestamp is no later than the version it replaces takes effect one microsecond after that version.
    Columns of ``current`` that are missing from the updates, such as a surrogate key, are null in the new versions.
    """
    value_cols = current.drop(key, order_col, "valid_to", "is_current").columns
    combined = union_all(
        [current.withColumn("_is_stored", F.lit(True)), updates]
    ).fillna({"_is_stored": False})
    # Partial aggregation with collect_list does not reduce shuffle size, so repartition the raw rows first.
    states = F.sort_array(
        F.collect_list(F.struct(order_col, "_is_stored", *value_cols))
    ).alias("states")
    grouped = combined.repartition(key).groupBy(key).agg(states)
    indexed = grouped.withColumn(
        "in_force",
        F.expr("int(greatest(array_position(states._is_stored, true) - 1, 0))"),
    )
    explode_sql = f"posexplode(transform({_version_start_indices_sql(tracked_cols, null_safe)}, i -> states[i])) AS (_turn, state)"
    versions = indexed.selectExpr(key, explode_sql).select(key, "_turn", "state.*")

    version_window = Window.partitionBy(key).orderBy("_turn")
    time_offset = F.expr("_turn * INTERVAL 1 MICROSECOND")
    with_valid_from = versions.withColumn(
        "valid_from",
        F.max(F.col("valid_from") - time_offset).over(version_window) + time_offset,
    )
    with_valid_to = with_valid_from.withColumn(
        "valid_to", F.lead("valid_from").over(version_window)
    )
    changes = with_valid_to.withColumn("is_current", F.isnull("valid_to")).filter(
        "NOT (_is_stored AND is_current)"
    )
    return changes.selectExpr(*current.columns)


def join_version_as_of(
    df: DataFrame,
    history: VersionHistory,
    key: str,
    time_col: str,
    columns: Mapping[str, str],
    backdate: bool = False,
) -> DataFrame:
    """Join each row to the version of ``key`` valid at ``time_col``; ``columns`` maps output names to version columns.

    With ``backdate``, a key's first version also covers all earlier times. At most one version matches, so no row
    is duplicated. A key's n versions are split into sqrt(n) buckets of sqrt(n) to limit the comparisons per row.
    """
    key_window = Window.partitionBy(history.key)
    version_number = F.row_number().over(key_window.orderBy("valid_from"))
    version_count = F.count("*").over(key_window)
    valid_from = (
        F.when(version_number > 1, F.col("valid_from"))
        if backdate
        else F.col("valid_from")
    )
    value_cols = (F.col(source).alias(name) for name, source in columns.items())
    periods = history.versions.select(
        F.col(history.key).alias(key),
        F.ceil(version_number / F.ceil(F.sqrt(version_count))).alias("run"),
        F.struct(
            valid_from.alias("_from"), F.col("valid_to").alias("_to"), *value_cols
        ).alias("period"),
    )
    buckets = periods.groupBy(key, "run").agg(
        F.sort_array(F.collect_list("period")).alias("_periods")
    )
    bucket_ranges = buckets.selectExpr(
        key,
        "_periods",
        "_periods[0]._from AS _from",
        "element_at(_periods, -1)._to AS _to",
    )

    def build_validity_sql(prefix: str) -> str:
        return f"coalesce({prefix}_from, {time_col}) <= {time_col} AND ({prefix}_to IS NULL OR {time_col} < {prefix}_to)"

    joined = lookup_join(
        df, bucket_ranges, [key], condition=F.expr(build_validity_sql(""))
    )
    with_version = joined.selectExpr(
        *df.columns,
        f"inline_outer(filter(_periods, period -> {build_validity_sql('period.')}))",
    )
    return with_version.drop("_from", "_to")
