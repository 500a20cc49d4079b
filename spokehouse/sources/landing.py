"""Reader for the landing folder: ``<feed>/master/...`` and ``<feed>/incremental/...``, plain or gzipped.

A very large file may be delivered as a folder of the same name containing ``part-<number>`` files, which
are then decompressed in parallel.

Spark cannot list names that begin with ``_`` or ``.``, and HDFS does not allow colons. These characters can be escaped
as ``%%`` plus two hex digits (see :func:`escape_path`), and the file is then loaded under its original name.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.feeds import CSV, FEEDS, INCREMENTAL_FOLDER, NDJSON, Feed
from spokehouse.functions.logic import first_matching_label
from spokehouse.functions.text import matches
from spokehouse.sources.folders import (
    Location,
    list_files,
    literal_path,
    source_file_uri,
)
from spokehouse.sources.tables import STREAM_OPTIONS

# File extensions for each format, excluding any ".gz" suffix.
FILE_EXTENSIONS = {CSV: ("csv",), NDJSON: ("json", "ndjson")}
FORMATS = tuple(FILE_EXTENSIONS)

# Matches a part file name, but only if the parent folder is named like a data file.
_PART_FILE_PATTERN = r"/(?<=\.(?:csv|json|ndjson)(?:\.gz)?/)part-[0-9]+(?:\.gz)?"

# Characters that may be escaped in a stored path. The percent sign must be decoded last.
_ESCAPED_CHARS = "_.:/p%"

# On a local disk, Hadoop looks for a checksum file next to each file, which fails if the name contains a colon.
_READ_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _escape(char: str) -> str:
    return f"%%{ord(char):02X}"


def escape_path(path: str) -> str:
    """Escape characters that would hide a file, allow path traversal, be dropped from a URI or mimic a part file."""
    unsafe_pattern = r"[%:]|(?<![^/])[_./]|/\Z|_\Z|(?<=/)p(?=art-[0-9]+(\.gz)?\Z)"
    return re.sub(unsafe_pattern, lambda match: _escape(match[0]), path)


def feed_from_path(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def format_from_path(path: Column) -> Column:
    """Infer the file format from the extension: ``csv``, ``ndjson`` or ``other``."""
    base_path = F.when(
        path.endswith(".gz"), F.substring(path, 1, F.length(path) - 3)
    ).otherwise(path)
    extension = F.when(base_path.contains("."), F.substring_index(base_path, ".", -1))
    return first_matching_label(
        {fmt: extension.isin(*exts) for fmt, exts in FILE_EXTENSIONS.items()}, "other"
    )


def _readable_path_pattern(
    feeds: Sequence[Feed] = FEEDS, formats: Sequence[str] = FORMATS
) -> str:
    """Build a regex matching the files of ``feeds``, limited to the ``formats`` that each feed supports."""
    feed_exts = [
        (feed.name, "|".join(FILE_EXTENSIONS[fmt]))
        for feed in feeds
        for fmt in feed.formats
        if fmt in formats
    ]
    return (
        "(?:"
        + "|".join(
            rf"{feed}/(?s:.*)(?:\.|%25%252E)(?:{exts})" for feed, exts in feed_exts
        )
        + r")(?:\.gz)?"
    )


def is_readable(
    path: Column, feeds: Sequence[Feed] = FEEDS, formats: Sequence[str] = FORMATS
) -> Column:
    return matches(path, _readable_path_pattern(feeds, formats))


def with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add the metadata columns derived from ``file_path``, placing them directly after it."""
    path = F.col("file_path")
    return files_df.select(
        path,
        feed_from_path(path).alias("feed"),
        format_from_path(path).alias("file_format"),
        path.contains(INCREMENTAL_FOLDER).alias("is_incremental"),
        *(name for name in files_df.columns if name != "file_path"),
    )


class Landing:
    """Read-only access to a landing folder. File paths are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        # Spark formats and escapes the folder URI in several ways, so match on its depth, which is always the same.
        self._folder_pattern = (
            rf"\A[^/]*(?://[^/]*)?+(?:/[^/]++){{{self.folder.depth}}}/"
        )

    def files(self) -> DataFrame:
        """Return one row per stored file or part file, using only the file listing."""
        return list_files(self.spark, self.folder.uri).select(
            self._file_path(F.col("uri")).alias("file_path"),
            "uri",
            "stored_bytes",
            F.col("modified_at").cast("timestamp_ntz"),
        )

    def hidden_bytes(self) -> int:
        """Return the total size of the files that :meth:`files` omits because their paths were not escaped."""
        return self.folder.size() - (
            self.files().agg(F.sum("stored_bytes")).first()[0] or 0
        )

    def lines(self, uris: Sequence[str]) -> DataFrame:
        """Read the lines of the given files, identified by their ``uri`` values from :meth:`files`."""
        return self._located(
            self.spark.read.options(**_READ_OPTIONS).text(
                [literal_path(uri) for uri in uris]
            )
        )

    def readable_lines(
        self, feeds: Sequence[Feed] = FEEDS, formats: Sequence[str] = FORMATS
    ) -> DataFrame:
        """Read the lines of all files for the given feeds and formats."""
        text_df = self.spark.read.options(**_READ_OPTIONS).text(
            literal_path(self.folder.uri), recursiveFileLookup=True
        )
        return self._located(
            self._only(text_df, _readable_path_pattern(feeds, formats))
        )

    def stream_lines(self) -> DataFrame:
        """Stream the lines of each readable file once, as the files arrive."""
        text_df = self.spark.readStream.options(**STREAM_OPTIONS, **_READ_OPTIONS).text(
            literal_path(self.folder.uri)
        )
        return self._located(self._only(text_df, _readable_path_pattern()))

    def _only(self, text_df: DataFrame, path_pattern: str) -> DataFrame:
        """Filter by file path. Spark pushes the filter down to the file listing, so other files are never opened."""
        return text_df.filter(
            matches(
                F.col("_metadata.file_path"),
                f"{self._folder_pattern}{path_pattern}(?:{_PART_FILE_PATTERN})?",
            )
        )

    def _file_path(self, uri: Column) -> Column:
        path = F.regexp_replace(
            F.regexp_replace(uri, self._folder_pattern, ""),
            rf"{_PART_FILE_PATTERN}\z",
            "",
        )
        decoded = reduce(
            lambda acc, char: F.replace(acc, F.lit(_escape(char)), F.lit(char)),
            _ESCAPED_CHARS,
            path,
        )
        return F.when(uri.contains("%%"), decoded).otherwise(path)

    def _located(self, text_df: DataFrame) -> DataFrame:
        """Tag each line with its source file and its input split (part file and block), which a single task reads."""
        return text_df.select(
            self._file_path(source_file_uri()).alias("file_path"),
            F.col("_metadata.file_name").alias("piece"),
            F.col("_metadata.file_block_start").alias("block"),
            F.make_valid_utf8("value").alias("line_text"),
        )
