"""Language identification using rank-order n-gram profiles, following Cavnar and Trenkle (1994).

A word is a run of letters. An n-gram is one to three characters of a lowercased word padded with a space at each end.
Each n-gram is packed into a single integer, using 21 bits per character.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.characters import to_lookup_table, letters
from spokehouse.llm.documents import sanitized_text
from spokehouse.llm.tasks import apply_batch_udf, map_batches, find_run_boundaries

UNDETERMINED = "und"

_CHARACTER_BITS = 21
_CHARACTER_MASK = (1 << _CHARACTER_BITS) - 1
_SPACE = ord(" ")
_BLOCK_CHARACTERS = 1 << 18


def _sum_counts_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = find_run_boundaries(ngrams)[:-1]
    return ngrams[starts], np.add.reduceat(counts, starts)


def count_ngrams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the full text in ascending order, along with their counts."""
    padded = f" {text.lower()}  "
    trigrams = counts = np.empty(0, np.int64)
    for start in range(0, len(padded) - 2, _BLOCK_CHARACTERS):
        code_points = np.frombuffer(
            padded[start : start + _BLOCK_CHARACTERS + 2].encode("utf-32-le"), "<u4"
        )
        code_points = np.where(is_letter[code_points], code_points, _SPACE).astype(
            np.int64
        )
        packed = (
            code_points[:-2] << _CHARACTER_BITS | code_points[1:-1]
        ) << _CHARACTER_BITS | code_points[2:]
        block_trigrams, block_counts = np.unique(packed, return_counts=True)
        trigrams = np.concatenate([trigrams, block_trigrams])
        counts = np.concatenate([counts, block_counts])
        if start:
            order = np.argsort(trigrams, kind="stable")
            trigrams, counts = _sum_counts_by_ngram(trigrams[order], counts[order])
    # Every unigram and bigram is a trigram prefix, so their counts can be derived from the trigram counts.
    bigrams, bigram_counts = _sum_counts_by_ngram(trigrams >> _CHARACTER_BITS, counts)
    unigrams, unigram_counts = _sum_counts_by_ngram(
        bigrams >> _CHARACTER_BITS, bigram_counts
    )
    two_spaces = _SPACE << _CHARACTER_BITS | _SPACE
    middle_chars = trigrams >> _CHARACTER_BITS & _CHARACTER_MASK
    in_word = np.concatenate(
        [unigrams != _SPACE, bigrams != two_spaces, middle_chars != _SPACE]
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    counts = np.concatenate([unigram_counts, bigram_counts, counts])
    return ngrams[in_word], counts[in_word]


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` of the most frequent n-grams per language, in descending order of frequency."""

    ranked: Mapping[str, Sequence[int]]
    size: int

    def classifier(
        self, is_letter: np.ndarray, document_size: int
    ) -> Callable[[str], tuple[str, float]]:
        """Return a function that maps a text to its nearest language and a score."""
        languages = sorted(self.ranked)
        # The last entry is a sentinel for out-of-vocabulary n-grams.
        vocabulary = np.array(
            sorted(
                {ngram for ngrams in self.ranked.values() for ngram in ngrams}
                | {2**63 - 1}
            )
        )
        ranks = np.full(
            (len(vocabulary), len(languages)), self.size + document_size, np.int32
        )
        for column, language in enumerate(languages):
            ranks[np.searchsorted(vocabulary, self.ranked[language]), column] = (
                np.arange(len(self.ranked[language]))
            )

        def classify(text: str) -> tuple[str, float]:
            ngrams, counts = count_ngrams(text, is_letter)
            if not len(ngrams) or not languages:
                return UNDETERMINED, 0.0
            top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:document_size]]
            rows = np.searchsorted(vocabulary, top_ngrams)
            profile_ranks = ranks[np.where(vocabulary[rows] == top_ngrams, rows, -1)]
            distances = np.minimum(
                np.abs(profile_ranks - np.arange(len(top_ngrams))[:, None]), self.size
            ).sum(axis=0)
            nearest = distances.argmin()
            return languages[nearest], 1 - distances[nearest] / (
                len(top_ngrams) * self.size
            )

        return classify


def train_profiles(
    labelled_docs: DataFrame, size: int = 1000, max_languages: int = 1000
) -> LanguageProfiles:
    """Rank n-grams by frequency over the full texts of each ``lang``. Rows with a null ``lang`` are ignored.

    Only the profiles are collected to the driver. Raises ``ValueError`` if there are more than ``max_languages``,
    since that suggests the column does not contain language labels.
    """
    letter_ranges = letters()

    def count_batch_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_letter = to_lookup_table(letter_ranges)
        by_language = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        ngrams, counts = zip(
            *(
                count_ngrams(" ".join(texts.as_py()), is_letter)
                for texts in by_language["text_list"]
            )
        )
        language = (
            by_language["lang"]
            .combine_chunks()
            .take(np.repeat(np.arange(len(ngrams)), list(map(len, ngrams))))
        )
        return pa.record_batch(
            {
                "lang": language,
                "gram": np.concatenate(ngrams),
                "times": np.concatenate(counts),
            }
        )

    texts = labelled_docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).filter("lang IS NOT NULL")
    partial_counts = map_batches(
        texts, count_batch_ngrams, "lang string, gram bigint, times bigint"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("times").alias("times")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    )
    top_ngrams = total_counts.withColumn("rank", rank).filter(F.col("rank") <= size)
    ngrams_by_rank = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    ranked = dict(
        top_ngrams.groupBy("lang")
        .agg(ngrams_by_rank)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(ranked) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    return LanguageProfiles(ranked, size)


def _compute_predictions(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int
) -> DataFrame:
    letter_ranges = letters()
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    def make_batch_classifier() -> Callable[[pa.Array], pa.Array]:
        classify = profiles.classifier(to_lookup_table(letter_ranges), document_size)
        return lambda texts: pa.array(
            [classify(text) for text in texts.to_pylist()], result_type
        )

    prediction = apply_batch_udf(
        docs.sparkSession,
        sanitized_text(),
        make_batch_classifier,
        "lang_pred string, score double",
    )
    return docs.select(F.struct("*").alias("document"), prediction.alias("prediction"))


def predict_language(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int = 300
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, based only on each row's full ``text``.

    The text's ``document_size`` most frequent n-grams are ranked. Each n-gram's out-of-place distance is the
    difference from its rank in a profile, or the profile size if it is missing. The language with the smallest total
    distance is predicted, with ties broken by name. The score ranges from 0 (every n-gram is missing) to 1 (all ranks
    match). Texts that are null or contain no letters get ``und`` and 0, as do all texts if there are no profiles.
    """
    document = F.col("document")
    for name in ["lang_pred", "score"]:
        document = document.withField(name, F.col(f"prediction.{name}"))
    return (
        _compute_predictions(docs, profiles, document_size)
        .select(document.alias("document"))
        .select("document.*")
    )


def filter_by_language_score(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.25,
    document_size: int = 300,
) -> DataFrame:
    """Drop documents that :func:`predict_language` labels ``und`` or scores below ``min_score``. Adds no columns."""
    is_accepted = (F.col("prediction.lang_pred") != UNDETERMINED) & (
        F.col("prediction.score") >= min_score
    )
    return (
        _compute_predictions(docs, profiles, document_size)
        .filter(is_accepted)
        .select("document.*")
    )
