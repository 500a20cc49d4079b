"""Parse landed lines into all-string rows with lineage columns, and reject the lines that cannot be loaded.

Files are read as text and parsed with the feeds' declared schemas, rather than through the CSV and JSON
readers, because rejects must keep their original text and every row must keep its position in the file.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.feeds import CSV, FEEDS, NDJSON, Feed, Schema
from spokehouse.functions.line_formats import (
    parse_csv_fields,
    is_valid_json,
    extract_json_fields,
    extract_json_keys,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.sequences import (
    TASK_ROW_ID,
    compute_slice_offsets,
    with_task_row_id,
)
from spokehouse.sources.landing import feed_from_path, format_from_path
from spokehouse.sources.scratch import materialize

POSITION_SCHEMA: Schema = {"_source_file": "string", "_row_number": "bigint"}
REJECT_SCHEMA: Schema = {
    "feed": "string",
    **POSITION_SCHEMA,
    "reason": "string",
    "field_name": "string",
    "value_length": "int",
    "line_text": "string",
}
PAYLOAD_SCHEMA: Schema = {
    **POSITION_SCHEMA,
    "_loaded_at": "timestamp_ntz",
    "payload": "string",
}


def _case_by_feed(exprs_by_feed: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("feed") == name, expr) for name, expr in exprs_by_feed.items())
    )


@cache
def _field_values() -> Column:
    """Parse a line into an array of values in its feed's field order, or null if it is malformed JSON."""

    def parse_feed_values(feed: Feed) -> Column:
        line = F.col("line_text")
        values = {
            CSV: parse_csv_fields(line, len(feed.fields)),
            NDJSON: extract_json_fields(line, feed.columns),
        }
        return F.coalesce(
            *(F.when(F.col("file_format") == fmt, values[fmt]) for fmt in feed.formats)
        )

    return _case_by_feed({feed.name: parse_feed_values(feed) for feed in FEEDS})


@cache
def _parse_error() -> Column:
    """Return a struct describing why a parsed line is rejected, or null if it can be loaded."""
    values = F.col("values")
    widths = _case_by_feed(
        {feed.name: F.lit([field.width for field in feed.fields]) for feed in FEEDS}
    )
    field_names = _case_by_feed({feed.name: F.lit(feed.columns) for feed in FEEDS})
    overflows = F.zip_with(values, widths, lambda value, width: F.length(value) > width)
    overflow_pos = F.array_position(overflows, True).cast("int")

    def build_error(reason: str, field_name: Column, length: Column) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            field_name.alias("field_name"),
            length.alias("value_length"),
            "line_text",
        )

    too_wide = build_error(
        "TOO_WIDE",
        F.element_at(field_names, overflow_pos),
        F.length(F.element_at(values, overflow_pos)),
    )
    return F.when(
        values.isNull(), build_error("BAD_JSON", F.lit(None), F.lit(None))
    ).when(overflow_pos > 0, too_wide)


def _repartition_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines, record the order of the rest and repartition them evenly.

    Gzipped files are not splittable, so repartitioning keeps the one task that reads a file from also parsing it all.
    """
    indexed_df = with_task_row_id(lines_df.filter(F.trim("line_text") != ""))
    path = F.col("file_path")
    return indexed_df.repartition(TASK_ROW_ID).withColumns(
        {"feed": feed_from_path(path), "file_format": format_from_path(path)}
    )


def _number_data_lines(materialized_df: DataFrame) -> DataFrame:
    """Number the data lines of each file from 1, dropping CSV headers, without shuffling the lines again."""
    split_cols = ["piece", "block"]
    offsets_df = materialize(
        compute_slice_offsets(materialized_df, split_cols, within=["file_path"])
    )
    header_lines = (F.col("file_format") == CSV).cast("int")
    numbered_df = lookup_join(
        materialized_df, offsets_df, ["file_path", *split_cols]
    ).withColumns(
        {
            "_source_file": F.col("file_path"),
            "_row_number": F.col(TASK_ROW_ID) + F.col("_offset") - header_lines,
        }
    )
    return numbered_df.filter("_row_number > 0")


@dataclass(frozen=True)
class ParsedLines:
    """Parsed data lines. Each line is either a loadable row of its feed or a reject."""

    lines: DataFrame

    def feeds(self) -> list[Feed]:
        """Return the feeds that have rows to load."""
        feed_names = {
            row.feed
            for row in self.lines.filter("fault IS NULL")
            .select("feed")
            .distinct()
            .collect()
        }
        return [feed for feed in FEEDS if feed.name in feed_names]

    def rows(self, feed: Feed) -> DataFrame:
        field_exprs = (
            f"values[{index}] AS {name}" for index, name in enumerate(feed.columns)
        )
        return self.lines.filter(
            (F.col("feed") == feed.name) & F.isnull("fault")
        ).selectExpr(*field_exprs, *POSITION_SCHEMA)

    def rejects(self) -> DataFrame:
        return self.lines.filter("fault IS NOT NULL").select(
            "feed", *POSITION_SCHEMA, "fault.*"
        )


def parse_lines(lines_df: DataFrame) -> ParsedLines:
    """Parse the lines of readable files in a single pass, across all feeds and formats."""
    parsed_df = (
        _repartition_lines(lines_df)
        .withColumn("values", _field_values())
        .withColumn("fault", _parse_error())
        .drop("line_text")
    )
    return ParsedLines(
        _number_data_lines(materialize(parsed_df, partition_by=["feed"]))
    )


def extract_json_payloads(lines_df: DataFrame) -> DataFrame:
    """Return each valid JSON line unmodified in ``payload``, with its source file and row number."""
    line = F.col("line_text")
    payloads_df = (
        _repartition_lines(lines_df)
        .withColumn("payload", F.when(is_valid_json(line), line))
        .drop("line_text")
    )
    return (
        _number_data_lines(materialize(payloads_df))
        .filter("payload IS NOT NULL")
        .select(*POSITION_SCHEMA, "payload")
    )


def extra_members(payload: Column, feed: Feed) -> Column:
    """Return the sorted JSON keys that are not in the feed's schema, or null if the payload is not an object."""
    return F.sort_array(F.array_except(extract_json_keys(payload), F.lit(feed.columns)))
