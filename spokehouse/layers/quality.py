"""Data quality reports on the raw tables and the processing outcomes of their rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.feeds import LINEAGE_SCHEMA, Feed
from spokehouse.functions.text import blank_to_null, is_not_blank
from spokehouse.layers import validation
from spokehouse.operators.joins import union_all

# An HLL sketch with 2**14 registers has a standard error of about 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14


def union_feed_reports(
    raw: Mapping[Feed, DataFrame], report_fn: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Run a report on each feed's raw table and union the results, adding a ``table_name`` column."""
    return union_all(
        report_fn(df, feed).select(F.lit(feed.raw_table).alias("table_name"), "*")
        for feed, df in raw.items()
    )


def _aggregate_per_field(
    df: DataFrame,
    field_names: list[str],
    metrics_fn: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Compute the same metrics for multiple fields in a single pass, returning one row per field."""
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            *(
                metric.alias(metric_name)
                for metric_name, metric in metrics_fn(name).items()
            ),
        )
        for name in field_names
    ]
    return df.agg(F.array(*field_structs).alias("lines")).select(F.inline("lines"))


def row_count(raw: DataFrame, feed: Feed) -> DataFrame:
    return raw.agg(F.count("*").alias("row_count"))


def conversion_losses(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count blank, converted, failed and distinct values for each numeric, date and time field."""
    fields = [field for field in feed.fields if field.kind.can_fail]
    typed_values = raw.select(
        *(field.typed.alias(field.name) for field in fields),
        *(is_not_blank(field.name).alias(f"has_{field.name}") for field in fields),
    )

    def build_metrics(name: str) -> dict[str, Column]:
        non_blank_count = F.count_if(f"has_{name}")
        converted_count = F.count(name)
        return {
            "blank_values": F.count("*") - non_blank_count,
            "converted_values": converted_count,
            "failed_values": non_blank_count - converted_count,
            "distinct_values": F.count_distinct(name),
        }

    return _aggregate_per_field(
        typed_values, [field.name for field in fields], build_metrics
    )


def field_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Profile each field: exact null, empty and padded counts, maximum length and approximate distinct count."""

    def build_metrics(name: str) -> dict[str, Column]:
        trimmed = blank_to_null(name)
        return {
            "total_rows": F.count("*"),
            "null_values": F.count_if(F.isnull(name)),
            "empty_values": F.count_if(F.trim(name) == ""),
            "padded_values": F.count_if(trimmed != F.col(name)),
            "max_length": F.max(F.length(name)),
            "approx_distinct": F.hll_sketch_estimate(
                F.hll_sketch_agg(trimmed, SKETCH_BITS)
            ),
        }

    return _aggregate_per_field(raw, feed.columns, build_metrics)


def key_lineage(raw: DataFrame, feed: Feed) -> DataFrame:
    """For each natural key, return the lineage of its latest row, its raw row count and its first load time."""
    sort_keys = [
        column.alias(f"rank_{index}")
        for index, column in enumerate(validation.recency())
    ]
    key_stats = (
        validation.drop_blank_keys(raw, feed)
        .groupBy(F.col(feed.key).alias("natural_key"))
        .agg(
            F.max_by(F.struct(*LINEAGE_SCHEMA), F.struct(*sort_keys)).alias("newest"),
            F.count("*").alias("raw_rows"),
            F.min("_loaded_at").alias("first_loaded_at"),
        )
    )
    return key_stats.select("natural_key", "newest.*", "raw_rows", "first_loaded_at")


def row_errors(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the lineage, key and all validation errors of each raw row, deduplicated."""
    validated = validation.convert(raw, feed).select(
        *LINEAGE_SCHEMA,
        F.trim(feed.key).alias("natural_key"),
        validation.all_error_codes(feed).alias("codes"),
    )
    report = validated.withColumns(
        {
            "validation_errors": F.array_join("codes", "|"),
            "error_count": F.size("codes"),
        }
    )
    return report.drop("codes").distinct()


def load_outcomes(raw: DataFrame, feed: Feed) -> DataFrame:
    """For each load, count blank-key rows, duplicate-key rows, and new, changed, unchanged and invalid records."""
    raw_counts = raw.groupBy("_loaded_at").agg(
        F.count("*").alias("total_rows"),
        F.count_if(~is_not_blank(feed.key)).alias("blank_key_rows"),
    )
    content = F.col("content")
    previous_content = F.col("previous")
    with_previous = (
        validation.get_latest_rows_per_load(raw, feed)
        .withColumn("content", F.struct(*(F.trim(name) for name in feed.columns[1:])))
        .withColumn(
            "previous",
            F.lag(content).over(Window.partitionBy(feed.key).orderBy("_loaded_at")),
        )
    )
    outcome_conditions = {
        "new_keys": previous_content.isNull(),
        "changed_keys": content != previous_content,
        "unchanged_keys": content == previous_content,
        "invalid_keys": validation.first_error_code(feed).isNotNull(),
    }
    key_counts = (
        validation.convert(with_previous, feed)
        .groupBy("_loaded_at")
        .agg(
            F.count("*").alias("keys"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ),
        )
    )
    loads = raw_counts.join(key_counts, "_loaded_at", "left").fillna(0)
    duplicate_count_expr = "total_rows - blank_key_rows - keys AS surplus_rows"
    return loads.selectExpr(
        "_loaded_at",
        "total_rows",
        "blank_key_rows",
        duplicate_count_expr,
        *outcome_conditions,
    )


def count_row_outcomes(raw: DataFrame, records: DataFrame, feed: Feed) -> DataFrame:
    """Count raw rows by outcome: blank key, superseded, or the validation result of the stored record.

    Every row with a key is first counted as superseded, then the number of stored records is subtracted.
    """
    default_outcome = F.when(is_not_blank(feed.key), "SUPERSEDED").otherwise(
        "BLANK_KEY"
    )
    raw_counts = raw.groupBy(default_outcome.alias("outcome")).count()
    result_counts = records.groupBy(
        F.coalesce("validation_errors", F.lit("VALID")).alias("result")
    ).count()
    adjustments = result_counts.selectExpr(
        "stack(2, result, count, 'SUPERSEDED', -count) AS (outcome, count)"
    )
    outcomes = (
        raw_counts.unionByName(adjustments)
        .groupBy("outcome")
        .agg(F.sum("count").alias("row_count"))
    )
    return outcomes.filter("row_count != 0")
