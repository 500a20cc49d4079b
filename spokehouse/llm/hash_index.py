"""An extendible hash index (Fagin et al., 1979) of distinct texts, stored as Parquet files in a shared folder.

The leading bits of a text's hash select a directory slot, which points to a bucket. Each bucket is one partition
folder. A bucket's id is a 1 bit followed by the hash prefix that its entries share.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spokehouse.llm.tasks import Batches, map_partitions
from spokehouse.sources.folders import literal_path

_HASH_BITS = 63
_SPARK_HASH_SEED = 42
_INDEX_SCHEMA = (
    "hash bigint, content binary, keep_id bigint, group_size bigint, bucket int"
)
_BUFFER_BYTES = 8 << 20
_ENTRY_BYTES = 256


def content_hash(content: Column) -> Column:
    """Return a fast, non-cryptographic hash of ``content``. Collisions are possible."""
    return F.shiftrightunsigned(F.xxhash64(content), 64 - _HASH_BITS)


def content_hashes(contents: pa.Array) -> pa.Array:
    """Compute the same values as :func:`content_hash` for an Arrow array within a task."""
    hashes = [
        xxh64_intdigest(content, _SPARK_HASH_SEED) >> (64 - _HASH_BITS)
        for content in contents.to_pylist()
    ]
    return pa.array(hashes, pa.int64())


@dataclass(frozen=True)
class Directory:
    """Maps each ``depth``-bit hash prefix to a bucket. A bucket with a smaller local depth spans several slots."""

    slots: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        return self.slots[hashes >> (_HASH_BITS - self.depth)]

    def split(self, overfull_slots: np.ndarray) -> "Directory":
        """Double the directory and split the buckets of ``overfull_slots`` on the next hash bit."""
        slots = np.repeat(self.slots, 2)
        for bit in (0, 1):
            slots[2 * overfull_slots + bit] = 2 * self.slots[overfull_slots] + bit
        return Directory(slots)

    @classmethod
    def fit(
        cls, row_sizes: DataFrame, bucket_bytes: int, max_depth: int = 20
    ) -> "Directory":
        """Split buckets until each one's total ``n_bytes`` over distinct ``hash`` values fits in ``bucket_bytes``.

        A bucket is not split if it contains a single hash or has reached ``max_depth``, which caps the directory size
        (4 MB by default). Such buckets may exceed the limit, which is safe because no task holds a bucket in memory.
        """
        sizes = row_sizes.groupBy("hash").agg(
            (F.max("n_bytes") + _ENTRY_BYTES).alias("n_bytes")
        )
        total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
        depth = min((total_bytes // (2 * bucket_bytes)).bit_length(), max_depth)
        directory = cls(np.arange(1 << depth, 2 << depth, dtype=np.int32))
        while directory.depth < max_depth:
            by_slot = sizes.groupBy(
                F.shiftright("hash", _HASH_BITS - directory.depth).alias("slot")
            )
            slot_status = by_slot.agg(
                ((F.sum("n_bytes") > bucket_bytes) & (F.count("*") > 1)).alias(
                    "overfull"
                )
            )
            overfull_slots = slot_status.filter("overfull").toArrow()["slot"].to_numpy()
            if not len(overfull_slots):
                break
            directory = directory.split(overfull_slots)
        return directory


@dataclass
class _IndexEntry:
    hash: int
    content: bytes
    keep_id: int | None
    group_size: int


def _read(batches: Batches) -> Iterator[_IndexEntry]:
    for batch in batches:
        yield from map(
            _IndexEntry,
            *(batch[field.name].to_pylist() for field in fields(_IndexEntry)),
        )


def _upsert_entry(chain: list[_IndexEntry], entry: _IndexEntry) -> bool:
    """Merge ``entry`` into the collision chain's entry with equal content, or append it. Return True if appended."""
    for existing in chain:
        if existing.content == entry.content:
            existing.group_size += entry.group_size
            existing.keep_id = max(
                (n for n in (existing.keep_id, entry.keep_id) if n is not None),
                default=None,
            )
            return False
    chain.append(entry)
    return True


def _combine_map_side(entries: Iterable[_IndexEntry]) -> Iterator[_IndexEntry]:
    """Merge duplicates within a task before the shuffle, to limit skew from heavily duplicated texts.

    When the buffer is full, the least duplicated chains are flushed until it is at most half full.
    """
    chains: dict[int, list[_IndexEntry]] = defaultdict(list)
    buffered_bytes = 0
    for entry in entries:
        buffered_bytes += _upsert_entry(chains[entry.hash], entry) * (
            len(entry.content) + _ENTRY_BYTES
        )
        if buffered_bytes > _BUFFER_BYTES:
            for chain in sorted(chains.values(), key=lambda chain: chain[0].group_size):
                yield from chains.pop(chain[0].hash)
                buffered_bytes -= sum(
                    len(flushed.content) + _ENTRY_BYTES for flushed in chain
                )
                if buffered_bytes <= _BUFFER_BYTES // 2:
                    break
    for chain in chains.values():
        yield from chain


def _merge_sorted_entries(
    sorted_entries: Iterable[_IndexEntry],
) -> Iterator[_IndexEntry]:
    """Merge hash-sorted entries on the reduce side, holding one collision chain in memory at a time."""
    for _, hash_group in groupby(sorted_entries, attrgetter("hash")):
        chain: list[_IndexEntry] = []
        for entry in hash_group:
            _upsert_entry(chain, entry)
        yield from chain


def _write_entries(entries: Iterable[_IndexEntry], directory: Directory) -> Batches:
    def to_record_batch(batch_entries: list[_IndexEntry]) -> pa.RecordBatch:
        types = {
            "hash": pa.int64(),
            "content": pa.binary(),
            "keep_id": pa.int64(),
            "group_size": pa.int64(),
        }
        columns = {
            name: pa.array([getattr(entry, name) for entry in batch_entries], dtype)
            for name, dtype in types.items()
        }
        return pa.record_batch(
            columns | {"bucket": directory.buckets(columns["hash"].to_numpy())}
        )

    buffer, buffered_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffered_bytes += len(entry.content) + _ENTRY_BYTES
        if buffered_bytes > _BUFFER_BYTES:
            yield to_record_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield to_record_batch(buffer)


@dataclass(frozen=True)
class HashIndex:
    """Stores one entry per distinct ``content``, with its ``hash``, maximum id (``keep_id``) and ``group_size``."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        directory: Directory,
        path: str,
        preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    ) -> "HashIndex":
        """Index rows of ``hash``, ``content`` and ``doc_id`` in a new folder. ``preprocess`` may add the first two.

        Each reduce task is the sole writer for a range of whole buckets. Its files are committed only on success,
        so a failed task can safely be retried.
        """
        spark = rows.sparkSession
        initial_entries = rows.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
        combined = map_partitions(
            initial_entries,
            lambda batches: _write_entries(
                _combine_map_side(_read(map(preprocess, batches))), directory
            ),
            _INDEX_SCHEMA,
        )

        buckets = np.unique(directory.slots)
        num_partitions = min(
            len(buckets), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        hash_space_offset = F.expr("bucket / shiftleft(1, length(bin(bucket)) - 1) - 1")
        partitioned = combined.repartitionById(
            num_partitions, (hash_space_offset * num_partitions).cast("int")
        )
        entries = map_partitions(
            partitioned.sortWithinPartitions("hash"),
            lambda batches: _write_entries(
                _merge_sorted_entries(_read(batches)), directory
            ),
            _INDEX_SCHEMA,
        )
        entries.write.partitionBy("bucket").parquet(f"{path}/buckets")
        spark.createDataFrame(pa.table({"bucket": buckets})).write.parquet(
            f"{path}/directory"
        )
        return cls(spark, path)

    def entries(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            literal_path(f"{self.path}/buckets")
        )

    def find(self, content: bytes) -> DataFrame:
        """Return the entry that exactly matches ``content``, if any. Only its bucket's partition is read."""
        [hash_value] = self.spark.range(1).select(content_hash(F.lit(content))).first()
        prefixes = [
            (1 << _HASH_BITS | hash_value) >> (_HASH_BITS - depth)
            for depth in range(31)
        ]
        directory = self.spark.read.parquet(literal_path(f"{self.path}/directory"))
        [bucket] = directory.filter(F.col("bucket").isin(prefixes)).first()
        chain = self.entries().filter(
            (F.col("bucket") == bucket) & (F.col("hash") == hash_value)
        )
        return chain.filter(F.col("content") == F.lit(content))
