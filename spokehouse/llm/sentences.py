"""Deduplicate passages by removing repeated spans of consecutive sentences."""

import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spokehouse.llm.documents import KEY_TYPE, select_keyed_texts
from spokehouse.llm.tasks import map_batches, workspace
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize

_SENTENCE_END = re.compile(
    r"""[.!?…]["'”’»)\]]{0,3}\s+|[。！？][」』”）]{0,3}\s*|\n\s*"""
)


def split_sentences(text: str) -> list[str]:
    """Split after line breaks and closing punctuation, keeping whitespace so the parts concatenate to the text."""
    content_start = len(text) - len(text.lstrip())
    ends = [match.end() for match in _SENTENCE_END.finditer(text, content_start)]
    if content_start < len(text) and ends[-1:] != [len(text)]:
        ends.append(len(text))
    return [text[start:end] for start, end in zip([0, *ends], ends)]


@dataclass(frozen=True)
class SpanConfig:
    """A span is a run of ``sentences`` consecutive sentences, compared after normalizing case and whitespace.

    Short sentences repeat by chance, so a run under ``min_bytes`` is extended to that length, forwards for one span
    and backwards for another. Long ones do not, so fewer sentences form a span once they reach ``ample_bytes``.
    """

    sentences: int = 3
    min_bytes: int = 100
    ample_bytes: int = 200

    def _shortest_from_each(self, lengths: np.ndarray) -> np.ndarray:
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        starts = np.arange(len(lengths))
        min_stops, max_stops = (
            np.searchsorted(offsets, offsets[:-1] + n)
            for n in (self.min_bytes, self.ample_bytes)
        )
        stops = np.maximum(np.minimum(starts + self.sentences, max_stops), min_stops)
        return np.stack([starts, stops], axis=1)[stops <= len(lengths)]

    def hashed(self, text: str) -> tuple[list[tuple[int, int]], list[bytes]]:
        """Return the text's spans as half-open sentence ranges, along with the 128-bit hash of each."""
        normalized = [
            f"{' '.join(sentence.lower().split())}\n".encode()
            for sentence in split_sentences(text)
        ]
        lengths = np.array([len(sentence) for sentence in normalized], np.int64)
        forwards = self._shortest_from_each(lengths)
        backwards = self._shortest_from_each(lengths[::-1])
        spans = sorted(
            set(
                map(
                    tuple,
                    forwards.tolist() + (len(normalized) - backwards[:, ::-1]).tolist(),
                )
            )
        )
        return spans, [
            xxh3_128_digest(b"".join(normalized[start:stop])) for start, stop in spans
        ]


def _hash_spans(texts: DataFrame, config: SpanConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans, digests = zip(*map(config.hashed, batch["text"].to_pylist()))
        start, stop = (
            np.array([span for doc_spans in spans for span in doc_spans], np.int32)
            .reshape(-1, 2)
            .T
        )
        high, low = (
            np.frombuffer(b"".join(map(b"".join, digests)), np.int64).reshape(-1, 2).T
        )
        key = batch["key"].take(np.repeat(np.arange(len(spans)), list(map(len, spans))))
        return pa.record_batch(
            {"high": high, "low": low, "key": key, "start": start, "stop": stop}
        )

    return map_batches(
        texts,
        hash_batch,
        f"high bigint, low bigint, key {KEY_TYPE}, start int, stop int",
    )


def _find_duplicate_spans(texts: DataFrame, config: SpanConfig) -> DataFrame:
    """Return each document's ``repeats``: spans that also occur under a smaller id or earlier in the same text."""
    span_hashes = materialize(_hash_spans(texts, config))
    # Most spans are unique, and the high 64 bits of the hash are enough to filter those out.
    repeated_hashes = (
        span_hashes.groupBy("high").count().filter("count > 1").select("high")
    )
    candidates = materialize(
        lookup_join(span_hashes, repeated_hashes, ["high"], "left_semi")
    )
    position = F.struct(F.col("key.doc_id").isNull().alias("anonymous"), "key", "start")
    first_seen = candidates.groupBy("high", "low").agg(F.min(position).alias("first"))
    duplicates = lookup_join(
        candidates,
        first_seen,
        ["high", "low"],
        "left_semi",
        condition=position != F.col("first"),
    )
    return duplicates.groupBy("key").agg(
        F.collect_set(F.array("start", "stop")).alias("repeats")
    )


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence that belongs to a duplicate span, keeping the first occurrence.

    Returns ``doc_id``, ``n_sentences``, ``n_removed`` (sentences), ``removed_chars`` and the remaining ``text`` for
    each row. Documents are ordered by id, nulls last, and duplicates within a document are removed too. A blank text
    has no sentences. Rows with the same id and text are treated as one document and all get the same result.
    """

    def remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = []
        for text, duplicate_spans in zip(
            batch["text"].to_pylist(), batch["repeats"].to_pylist()
        ):
            sentences = split_sentences(text)
            keep_mask = np.ones(len(sentences), bool)
            for start, stop in duplicate_spans or ():
                keep_mask[start:stop] = False
            deduped_text = (
                "".join(compress(sentences, keep_mask)) if duplicate_spans else text
            )
            results.append(
                (
                    len(sentences),
                    int((~keep_mask).sum()),
                    len(text) - len(deduped_text),
                    deduped_text,
                )
            )
        columns = [batch["doc_id"], *map(pa.array, zip(*results))]
        return pa.record_batch(
            columns, ["doc_id", "n_sentences", "n_removed", "removed_chars", "text"]
        )

    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as persist_result:
        duplicates = persist_result(_find_duplicate_spans(texts, config))
    with_duplicates = lookup_join(texts, duplicates, ["key"]).select(
        "key.doc_id", "text", "repeats"
    )
    schema = "doc_id bigint, n_sentences bigint, n_removed bigint, removed_chars bigint, text string"
    return map_batches(with_duplicates, remove_spans, schema)
