"""Tests for language profiles, checked against reference n-gram counts and for accuracy on held-out documents."""

from collections import Counter

import pytest

from spokehouse.llm import language, queries
from spokehouse.llm.characters import to_lookup_table, letters
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows

SYLLABLES = {
    "aa": "ka lo mi ne ru".split(),
    "bb": "sz cz ów prz ie".split(),
    "cc": "на ро ст ви ель".split(),
}


def count_ngrams(text: str) -> Counter:
    padded_words = [
        f" {word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    ngrams = (
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return Counter(
        sum(ord(c) << 21 * i for i, c in enumerate(reversed(ngram)))
        for ngram in ngrams
        if ngram != " "
    )


def top_ngrams(counts: Counter, limit: int) -> list[int]:
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:limit]


@pytest.fixture(scope="module")
def lessons() -> list[tuple]:
    training_rows = [
        (n, " ".join(words(50, n, syllables)), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    return [*training_rows, (7, None, "aa"), (8, "qqq xxx", None), (None, "123", "dd")]


@pytest.fixture(scope="module")
def profiles(spark, lessons) -> language.LanguageProfiles:
    return language.train_profiles(documents(spark, lessons, ", lang string"), size=60)


def test_ngram_counts_cover_full_text():
    is_letter = to_lookup_table(letters())
    for text in [*EDGE_CASE_TEXTS[1:], make_prose(12_000, "long") + " zq"]:
        assert dict(zip(*language.count_ngrams(text, is_letter))) == count_ngrams(text)


def test_profiles_rank_most_frequent_ngrams_per_language(lessons, profiles):
    text_by_lang = {
        lang: " ".join(text or "" for _, text, label in lessons if label == lang)
        for lang in SYLLABLES
    }
    assert profiles.ranked == {
        lang: top_ngrams(count_ngrams(text), 60) for lang, text in text_by_lang.items()
    }


def test_predicts_language_with_smallest_out_of_place_distance(spark, profiles):
    def reference_predict(text):
        doc_ngrams = top_ngrams(count_ngrams(text or ""), 30)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 60
                    for rank, ngram in enumerate(doc_ngrams)
                ),
                lang,
            )
            for lang, profile in profiles.ranked.items()
        )
        return (
            (lang, 1 - distance / (60 * len(doc_ngrams)))
            if doc_ngrams
            else ("und", 0.0)
        )

    rows = with_edge_case_rows(
        [
            " ".join(words(num_words, "new", syllables))
            for syllables in SYLLABLES.values()
            for num_words in (1, 5, 200)
        ]
    )
    predictions_df = language.predict_language(
        documents(spark, rows), profiles, document_size=30
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", "score"),
        [(doc_id, *reference_predict(text)) for doc_id, text in rows],
    )


def test_filter_drops_only_documents_matching_no_language(spark, profiles):
    docs_df = documents(
        spark,
        enumerate(["kalo mine ruka", "наро стви", "γειά σου κόσμε", "1 2 3", None]),
    )
    assert_same_rows(
        language.filter_by_language_score(docs_df, profiles),
        docs_df.filter("doc_id < 2"),
    )


def test_language_is_undetermined_without_labelled_training_data(spark):
    empty_profiles = language.train_profiles(
        documents(spark, [(1, "some words", None)], ", lang string")
    )
    predictions_df = language.predict_language(
        documents(spark, [(1, "some words")]), empty_profiles
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_rejects_too_many_distinct_labels(spark, lessons):
    with pytest.raises(ValueError, match="more than 2"):
        language.train_profiles(
            documents(spark, lessons, ", lang string"), max_languages=2
        )


def test_accuracy_on_held_out_documents(spark, data):
    input_dir = str(data / "sf0.01")
    predictions = (
        queries.language_id(spark, input_dir)
        .join(queries.read_table(spark, input_dir), "doc_id")
        .collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert 0.25 < len(held_out) / len(predictions) < 0.4
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.99 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions)
