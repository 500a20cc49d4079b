"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

A window is a fixed-length prefix of a suffix, and suffixes are sorted only to that depth. Shuffling each suffix
individually would move hundreds of times the corpus size, so the leading radix digit is the window's anchor: the
minimum hash of its shorter substrings (a minimizer; Roberts et al., 2004). Equal windows have equal anchors, and
adjacent windows usually do too, so they are shuffled together as one run.

1. Group runs by anchor, without their text. A run with a unique anchor has no duplicates and needs no further work.
2. Attach text to the remaining runs and merge identical ones. Groups too large for one task are split again by a
   longer anchor, and ultimately by a hash of the whole window.
3. Sort each group's suffixes by their bytes within a task. Suffixes still tied at full depth are duplicate windows.

Hashes only determine grouping; window equality is always checked on the bytes. Each step emits the unique windows
rather than the duplicates, because a unique window maps back to exactly one source position.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.documents import select_keyed_texts
from spokehouse.llm.radix import split_anchor_runs, find_tied_suffixes
from spokehouse.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    map_partitions,
    workspace,
)
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.sources.scratch import materialize

# Anchor widths for successive passes, as fractions of the window size.
_ANCHOR_WIDTH_RATIOS = (1 / 4, 5 / 8, 7 / 8, 1)

# Columns that identify the start position of a text segment or window range.
_POSITION_COLUMNS = ["doc_id", "text_hash", "start"]
_POSITION_DDL = ", ".join(f"{name} bigint" for name in _POSITION_COLUMNS)

_RUNS_PER_BATCH = 20_000


def _build_position_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, offsets: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch of the positions at ``row_indices``, shifted by ``offsets`` bytes, plus any extra ``columns``."""
    doc_id, text_hash, start = batch.select(_POSITION_COLUMNS).take(row_indices).columns
    return pa.record_batch(
        {
            "doc_id": doc_id,
            "text_hash": text_hash,
            "start": start.to_numpy() + offsets,
            **columns,
        }
    )


def _merged(runs: DataFrame, group_columns: list[str]) -> DataFrame:
    """Merge duplicate runs and sum their ``copies``. Other non-key columns are meaningful only if that sum is 1."""
    other_aggs = (
        F.min(name).alias(name)
        for name in runs.columns
        if name not in [*group_columns, "copies"]
    )
    return runs.groupBy(*group_columns).agg(
        F.sum("copies").alias("copies"), *other_aggs
    )


def _merge_ranges_per_document(ranges: DataFrame) -> DataFrame:
    """Merge each document's adjacent, non-overlapping window ranges into sorted ``starts`` and ``stops`` arrays."""
    boundaries = ranges.groupBy("doc_id", "text_hash").agg(
        F.collect_list("start").alias("starts"),
        F.collect_list(F.expr("start + windows")).alias("stops"),
    )
    return boundaries.selectExpr(
        "struct(doc_id, text_hash) AS key",
        "sort_array(array_except(starts, stops)) AS starts",
        "sort_array(array_except(stops, starts)) AS stops",
    )


def _iter_remaining_ranges(batch: pa.RecordBatch, window: int):
    """Yield each ``text`` as bytes, with the byte ranges covered by its windows outside ``starts`` and ``stops``."""
    texts = batch["text"].cast(pa.binary()).to_pylist()
    for text, starts, stops in zip(
        texts, batch["starts"].to_pylist(), batch["stops"].to_pylist()
    ):
        gaps = zip([0, *(stops or ())], [*(starts or ()), len(text) - window + 1])
        yield text, [(start, stop + window - 1) for start, stop in gaps if start < stop]


def _find_unique_anchor_ranges(
    texts: DataFrame, window: int, anchor_width: int
) -> DataFrame:
    """Return the window ranges whose anchor occurs in exactly one run."""

    def split_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, starts, stops, anchors = split_anchor_runs(
            batch["content"].to_pylist(), window, anchor_width
        )
        return _build_position_batch(
            batch, row_indices, starts, windows=stops - starts, anchor=anchors
        )

    full_texts = texts.selectExpr("key.*", "0L AS start", "binary(text) AS content")
    runs = map_batches(
        full_texts, split_runs, f"{_POSITION_DDL}, windows bigint, anchor bigint"
    )
    return _merged(runs.withColumn("copies", F.lit(1)), ["anchor"]).filter("copies = 1")


def _extract_unresolved_segments(
    texts: DataFrame, unique_ranges: DataFrame, window: int
) -> DataFrame:
    """Extract the ``content`` covered by windows that are not yet known to be unique."""

    def extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        positions, contents = [], []
        for row_index, (text, ranges) in enumerate(
            _iter_remaining_ranges(batch, window)
        ):
            positions += [(row_index, start) for start, _ in ranges]
            contents += [text[start:stop] for start, stop in ranges]
        return _build_position_batch(
            batch,
            *np.array(positions, np.int64).reshape(-1, 2).T,
            content=pa.array(contents, pa.binary()),
        )

    texts_with_ranges = lookup_join(texts, unique_ranges, ["key"]).selectExpr(
        "key.*", "0L AS start", "text", "starts", "stops"
    )
    return map_batches(
        texts_with_ranges, extract_segments, f"{_POSITION_DDL}, content binary"
    )


def _split_distinct_runs(
    segments: DataFrame, window: int, anchor_width: int
) -> DataFrame:
    """Split text segments into deduplicated runs, each with its ``content`` and occurrence count (``copies``)."""

    def split_runs(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["content"].to_pylist()
            runs = split_anchor_runs(texts, window, anchor_width)
            for chunk_start in range(0, runs.shape[1], _RUNS_PER_BATCH):
                row_indices, starts, _, anchors = chunk = runs[
                    :, chunk_start : chunk_start + _RUNS_PER_BATCH
                ]
                content = [
                    texts[row_index][start : stop + window - 1]
                    for row_index, start, stop, _ in chunk.T.tolist()
                ]
                yield _build_position_batch(
                    batch,
                    row_indices,
                    starts,
                    copies=batch["copies"].take(row_indices),
                    anchor=anchors,
                    content=content,
                )

    runs = map_partitions(
        segments,
        split_runs,
        f"{_POSITION_DDL}, copies bigint, anchor bigint, content binary",
    )
    return _merged(runs, ["anchor", "content"])


def _find_unique_windows_in_runs(runs: DataFrame, window: int) -> DataFrame:
    """Sort the suffixes within each anchor group and return the ranges of unique windows."""

    def find_unique_ranges(
        batch: pa.RecordBatch, group_boundaries: np.ndarray
    ) -> pa.RecordBatch:
        contents = batch["content"].to_pylist()
        lengths = np.array([len(content) for content in contents])
        byte_offsets = np.cumsum(lengths) - lengths
        window_counts = lengths - window + 1
        window_offsets = np.cumsum(window_counts) - window_counts
        suffixes = np.arange(window_counts.sum()) + np.repeat(
            byte_offsets - window_offsets, window_counts
        )
        is_group_start = np.zeros(len(suffixes), bool)
        is_group_start[window_offsets[group_boundaries[:-1]]] = True

        is_unique = np.zeros(lengths.sum(), bool)
        is_unique[suffixes] = np.repeat(batch["copies"].to_numpy() == 1, window_counts)
        is_unique[
            find_tied_suffixes(b"".join(contents), suffixes, is_group_start, window)
        ] = False
        starts, stops = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        row_indices = np.searchsorted(byte_offsets, starts, "right") - 1
        return _build_position_batch(
            batch,
            row_indices,
            starts - byte_offsets[row_indices],
            windows=stops - starts,
        )

    return map_groups(
        runs, "anchor", find_unique_ranges, f"{_POSITION_DDL}, windows bigint"
    )


def _find_unique_windows(texts: DataFrame, window: int, group_bytes: int) -> DataFrame:
    """Return each document's ranges of windows that occur exactly once in the corpus."""
    anchor_widths = sorted({ceil(window * ratio) for ratio in _ANCHOR_WIDTH_RATIOS})
    unique_anchor_ranges = materialize(
        _merge_ranges_per_document(
            _find_unique_anchor_ranges(texts, window, anchor_widths[0])
        )
    )
    explode_ranges_expr = "inline(zip_with(starts, stops, (start, stop) -> struct(start AS start, stop - start AS windows)))"
    unique_range_dfs = [unique_anchor_ranges.selectExpr("key.*", explode_ranges_expr)]
    segments = materialize(
        _extract_unresolved_segments(texts, unique_anchor_ranges, window)
    ).withColumn("copies", F.lit(1).cast("long"))
    for anchor_width in anchor_widths:
        runs = materialize(_split_distinct_runs(segments, window, anchor_width))
        group_sizes = runs.groupBy("anchor").agg(
            F.sum(F.octet_length("content")).alias("size")
        )
        skewed_anchors = materialize(
            group_sizes.filter(
                (F.col("size") > group_bytes) & F.lit(anchor_width < window)
            ).select("anchor")
        )
        unique_range_dfs.append(
            materialize(
                _find_unique_windows_in_runs(
                    lookup_join(runs, skewed_anchors, ["anchor"], "left_anti"), window
                )
            )
        )
        if skewed_anchors.isEmpty():
            break
        segments = lookup_join(runs, skewed_anchors, ["anchor"], "left_semi").hint(
            "rebalance"
        )
    return _merge_ranges_per_document(union_all(unique_range_dfs))


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, group_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (``start``, ``stop``) and
    ``kept_bytes``, which may be cut in the middle of a multi-byte character. All occurrences are removed, including
    overlapping ones and those within one document; matches never span documents. Texts shorter than the window are
    unchanged, and duplicate rows count as repeats of each other. ``group_bytes`` limits the text sorted per group.
    """
    if window < 2:
        raise ValueError("A window needs at least two bytes.")
    ranges_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

    def remove_duplicate_ranges(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed_ranges, kept_bytes = [], [], []
        for text, ranges in _iter_remaining_ranges(batch, window):
            boundaries = [0]
            for start, stop in ranges:
                boundaries[-1:] = (
                    [stop]
                    if len(boundaries) > 1 and start <= boundaries[-1]
                    else [boundaries[-1], start, stop]
                )
            sizes.append(len(text))
            removed_ranges.append(list(zip(boundaries[1::2], boundaries[2::2])))
            kept_bytes.append(
                b"".join(
                    text[start:stop]
                    for start, stop in zip(boundaries[::2], [*boundaries[1::2], None])
                )
            )
        columns = [
            batch["doc_id"],
            sizes,
            pa.array(removed_ranges, ranges_type),
            kept_bytes,
        ]
        return pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept_bytes"])

    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as persist_result:
        unique_ranges = persist_result(_find_unique_windows(texts, window, group_bytes))
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept_bytes binary"
    return map_batches(
        lookup_join(texts, unique_ranges, ["key"]).select(
            "key.doc_id", "text", "starts", "stops"
        ),
        remove_duplicate_ranges,
        schema,
    )
