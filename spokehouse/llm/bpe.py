"""Byte-level BPE encoding and decoding. Both are narrow transformations and require no shuffle."""

import base64
import json
import re
import weakref
from array import array
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.characters import (
    WHITESPACE_CHARS,
    to_character_class,
    letters,
    numeral_ranges,
)
from spokehouse.llm.documents import sanitized_text
from spokehouse.llm.tasks import BoundedCache, apply_batch_udf

# Each heap entry is one integer: the merge rank in the high bits and the left symbol's position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Marks both ends of a symbol list, and serves as a tombstone for symbols removed by a merge.
_SENTINEL = -1


def _pretokenizer_pattern() -> re.Pattern:
    """Build the standard byte-level split regex: contractions and runs of letters, numerals, symbols or whitespace."""
    letter = to_character_class(letters())
    numeral = to_character_class(numeral_ranges())
    space = WHITESPACE_CHARS
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{numeral}]+| ?[^{space}{letter}{numeral}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }


class BytePairModel:
    """A byte-level BPE model: a vocabulary of byte strings and a set of ranked merge rules.

    Each string in ``special_tokens`` is encoded as its own token wherever it occurs in the text.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Iterable[tuple[int, bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        id_to_token = {token_id: token for token, token_id in ids.items()} | {
            n: text.encode() for text, n in special_tokens.items()
        }
        self.strings = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self._special = dict(special_tokens)
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._pieces = _pretokenizer_pattern()
        # Indexed by left symbol, then right symbol. The extra last entry handles lookups of _SENTINEL (-1).
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(self.strings) + 1)]
        self._merged: dict[int, int] = {}
        for rank, left, right in merges:
            shifted_rank = self._ranks[ids[left]][ids[right]] = (
                rank + 1
            ) << _POSITION_BITS
            self._merged[shifted_rank] = ids[left + right]

    @classmethod
    def load(cls, path: str) -> "BytePairModel":
        """Load a byte-level Hugging Face tokenizers ``.json`` file or a ``.tiktoken`` rank file."""
        content = Path(path).read_bytes()
        return (
            cls._from_ranks(content)
            if path.endswith(".tiktoken")
            else cls._from_json(json.loads(content))
        )

    @classmethod
    def _from_ranks(cls, content: bytes) -> "BytePairModel":
        ids = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        candidate_merges = (
            (rank, token[:i], token[i:])
            for token, rank in ids.items()
            for i in range(1, len(token))
        )
        return cls(
            ids,
            (
                merge
                for merge in candidate_merges
                if merge[1] in ids and merge[2] in ids
            ),
            {},
        )

    @classmethod
    def _from_json(cls, config: dict) -> "BytePairModel":
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                [
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ],
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ["single_word", "lstrip", "rstrip"]
            ),
        ]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or any(unsupported_options)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        byte_decoder = _unicode_to_bytes()
        token_bytes = {
            token: bytes(map(byte_decoder.__getitem__, token))
            for token in model["vocab"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            (
                (rank, token_bytes[left], token_bytes[right])
                for rank, (left, right) in enumerate(pairs)
            ),
            {token["content"]: token["id"] for token in added_tokens},
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply merges in ascending rank order, breaking ties leftmost first, in O(n log n) for n bytes.

        Symbols are stored in a doubly linked list. The heap uses lazy deletion: entries invalidated by a merge
        are skipped when popped, because their pair no longer matches their rank.
        """
        ranks = self._ranks
        merged_ids = self._merged
        length = len(piece)
        symbols = [*map(self._byte_ids.__getitem__, piece), _SENTINEL]
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        heap = [
            rank | i
            for i in range(length - 1)
            if (rank := ranks[symbols[i]].get(symbols[i + 1]))
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            right, rank = next_pos[left], entry - left
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            symbol = symbols[left] = merged_ids[rank]
            symbols[right] = _SENTINEL
            before, after = prev_pos[left], next_pos[right]
            next_pos[left], prev_pos[after] = after, left
            if rank := ranks[symbols[before]].get(symbol):
                heappush(heap, rank | before)
            if rank := ranks[symbol].get(symbols[after]):
                heappush(heap, rank | left)
        return [symbol for symbol in symbols if symbol != _SENTINEL]

    def encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes text to packed token ids, caching the result for each word."""
        # Pre-tokenized pieces never cross a word boundary, so words can be encoded and cached independently.
        split_words = re.compile(
            f"[{WHITESPACE_CHARS}]*[^{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+"
        ).findall
        special_by_length = sorted(self._special, key=len, reverse=True)
        split_on_special = re.compile(
            f"({'|'.join(map(re.escape, special_by_length)) or '(?!)'})"
        ).split

        def encode_word(word: str) -> bytes:
            pieces = self._pieces.findall(word)
            if len(pieces) > 1:
                return b"".join([cache_proxy[piece] for piece in pieces])
            return array("I", self.merge(word.encode())).tobytes()

        cache = BoundedCache(encode_word)
        # A strong reference would create a reference cycle and keep the cache in memory after the task ends.
        encode_cached = cache.__getitem__
        cache_proxy = weakref.proxy(cache)

        def encode_text(text: str) -> bytes:
            parts = split_on_special(text)
            parts[::2] = (
                b"".join(map(encode_cached, split_words(plain_text)))
                for plain_text in parts[::2]
            )
            parts[1::2] = (
                array("I", [self._special[token]]).tobytes() for token in parts[1::2]
            )
            return b"".join(parts)

        return encode_text


def _unpack_token_ids(packed: Iterable[bytes | None]) -> pa.ListArray:
    return pa.array(
        [np.frombuffer(ids or b"", "<i4") for ids in packed], pa.list_(pa.int32())
    )


def _make_batch_encoder(
    model: BytePairModel, packed: bool
) -> Callable[[pa.Array], pa.Array]:
    encode_text = model.encoder()

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded = [encode_text(text) for text in texts.to_pylist()]
        return pa.array(encoded, pa.binary()) if packed else _unpack_token_ids(encoded)

    return encode_batch


def _make_batch_decoder(model: BytePairModel) -> Callable[[pa.Array], pa.Array]:
    vocab = pa.array([*model.strings, b""], pa.binary())
    unknown_id = len(model.strings)

    def decode_batch(ids: pa.Array) -> pa.Array:
        id_lists = (
            ids if isinstance(ids, pa.ListArray) else _unpack_token_ids(ids.to_pylist())
        )
        flat_ids = id_lists.values.fill_null(-1).to_numpy()
        tokens = vocab.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decode_batch


def _token_ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _token_count(packed: bool) -> Column:
    return (F.octet_length("token_ids") / 4 if packed else F.size("token_ids")).cast(
        "long"
    )


def encode(docs: DataFrame, model: BytePairModel, packed: bool = False) -> DataFrame:
    """Tokenize ``text``, adding or replacing ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens.

    The ids are an integer array or, if ``packed``, a binary of little-endian uint32 values, the format that
    training data loaders read. No special tokens are added, and there is no truncation or padding.
    """
    ids = apply_batch_udf(
        docs.sparkSession,
        sanitized_text(),
        partial(_make_batch_encoder, model, packed),
        _token_ids_type(packed),
    )
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", _token_count(packed)
    )


def decode(df: DataFrame, model: BytePairModel) -> DataFrame:
    """Decode packed or unpacked ``token_ids``, adding or replacing ``decoded_text``.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    text = apply_batch_udf(
        df.sparkSession,
        F.col("token_ids"),
        partial(_make_batch_decoder, model),
        "string",
    )
    return df.withColumn("decoded_text", text)


def round_trip(
    docs: DataFrame, model: BytePairModel, packed: bool = False
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single UDF, using one Python worker per task instead of two."""

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        encode_batch = _make_batch_encoder(model, packed)
        decode_batch = _make_batch_decoder(model)

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encode_batch(texts)
            return pa.StructArray.from_arrays([ids, decode_batch(ids)], ["ids", "text"])

        return round_trip_batch

    result = apply_batch_udf(
        docs.sparkSession,
        sanitized_text(),
        make_batch_fn,
        f"ids {_token_ids_type(packed)}, text string",
    )
    output_cols = {
        "token_ids": F.col("token_ids.ids"),
        "decoded_text": F.col("token_ids.text"),
    }
    return (
        docs.withColumn("token_ids", result)
        .withColumns(output_cols)
        .withColumn("n_tokens", _token_count(packed))
    )
