"""Count unigram tokenizer tokens without materializing them. This is a narrow transformation with no shuffle."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from heapq import merge
from math import inf, log
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spokehouse.llm.documents import sanitized_text
from spokehouse.llm.tasks import BoundedCache, apply_batch_udf

# Unigram tokenizers encode spaces as this marker, and score unknown characters as the lowest score minus this penalty.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of scored pieces. Text is segmented into the sequence of pieces with the highest total score.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per byte; otherwise each run of such
    characters is one unknown token. ``normalizer`` is a serialized SentencePiece model whose rules normalize the
    text. Without one, a leading space is added and spaces are replaced with ``SPACE_MARK``.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def load(cls, path: str) -> "UnigramModel":
        """Load the pieces, scores and normalization rules from a SentencePiece ``.model`` file."""
        model_proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(processor.get_piece_size())
        exclusion_checks = [
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        ]
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in exclusion_checks)
        }
        return cls(scores, any(map(processor.is_byte, piece_ids)), model_proto)

    def with_zipf_scores(self) -> "UnigramModel":
        """Return a copy scored by Zipf's law, for BPE vocabularies whose scores are only ranks.

        The resulting counts approximate the BPE tokenizer's to within a few percent. Scores are rounded to multiples
        of 1/256 so that floating-point sums, and therefore ties, are exact.
        """
        ranked_pieces = sorted(self.scores, key=self.scores.get, reverse=True)
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
        scores = {
            piece: -round(256 * log(rank * harmonic_sum)) / 256
            for rank, piece in enumerate(ranked_pieces, start=1)
        }
        return replace(self, scores=scores)

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text, caching the count for each word."""
        normalize = (
            SentencePieceProcessor(model_proto=self.normalizer).normalize
            if self.normalizer
            else _mark_spaces
        )
        word_end_pattern = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
        tokens_span_words = SPACE_MARK not in self.scores or any(
            map(word_end_pattern.search, self.scores)
        )
        pretokenize = re.compile(
            "(?s).+"
            if tokens_span_words
            else f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+"
        ).findall
        cached_count = BoundedCache(self._viterbi()).__getitem__
        return lambda text: sum(map(cached_count, pretokenize(normalize(text))))

    def _viterbi(self) -> Callable[[str], int]:
        """Build a Viterbi token counter that tracks the best score and token count per position, but not the path.

        The automaton yields matches by end position, longest first. A later match must score strictly higher, so
        ties go to the path with the longest final piece, as in the reference tokenizers.
        """
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        alphabet = {piece for piece in self.scores if len(piece) == 1}
        unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY

        def iter_unknown_matches(word: str):
            """Yield a match per unknown character. A count of 0 means it shares one token with adjacent unknowns."""
            for index, character in enumerate(word):
                if character not in alphabet:
                    yield index, (
                        1,
                        unknown_score,
                        len(character.encode()) if self.byte_fallback else 0,
                    )

        def count_word_tokens(word: str) -> int:
            matches = automaton.iter(word)
            if not alphabet.issuperset(word):
                matches = merge(matches, iter_unknown_matches(word), key=itemgetter(0))
            # Indexed by end position. The sentinel at index -1 represents the empty prefix.
            best_scores = [-inf] * len(word) + [0.0]
            token_counts = [0] * (len(word) + 1)
            unknown_end = None
            for end, (length, score, added_tokens) in matches:
                prev_end = end - length
                path_score = best_scores[prev_end] + score
                if path_score > best_scores[end]:
                    if not added_tokens:
                        added_tokens = unknown_end != prev_end
                        unknown_end = end
                    best_scores[end], token_counts[end] = (
                        path_score,
                        token_counts[prev_end] + added_tokens,
                    )
            return token_counts[-2]

        return count_word_tokens


def _mark_spaces(text: str) -> str:
    return text and f" {text}".replace(" ", SPACE_MARK)


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text`` excluding BOS/EOS. Null or empty text gives 0."""

    def make_batch_counter() -> Callable[[pa.Array], pa.Array]:
        count = model.counter()
        return lambda texts: pa.array(
            [count(text) for text in texts.to_pylist()], pa.int64()
        )

    return docs.withColumn(
        "n_tokens",
        apply_batch_udf(
            docs.sparkSession, sanitized_text(), make_batch_counter, "bigint"
        ),
    )
