"""Tests for licence scanning, checked against a naive word-by-word search and on modified notices."""

import random
import re

import pytest

from spokehouse.llm import queries
from spokehouse.llm.license_templates import (
    BASE_PHRASES,
    EXTENDED_PHRASES,
    NOTICES,
    LicenseTemplate,
)
from spokehouse.llm.licenses import scan_licenses
from tests.llm.corpus import documents, make_prose, with_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan


def split(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(words: list[str], phrases) -> list[tuple[int, str]]:
    patterns = [(label, split(text)) for label, text, _ in phrases]
    return [
        (i, label)
        for i in range(len(words))
        for label, pattern in patterns
        if words[i : i + len(pattern)] == pattern
    ]


def test_phrases_match_on_consecutive_words(spark, tmp_path, sample_texts):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "general public",
        "public_License",
        "license",
        "CC",
        "by",
        "nc",
        "MIT",
        "émit",
        "apache",
    ]
    random_texts = [
        "".join(rng.choice(fragments) + rng.choice(" -\n.\xa0") for _ in range(60))
        for _ in range(60)
    ]
    rows = with_edge_case_rows(
        [
            *random_texts,
            *sample_texts,
            "cc by " * 3000,
            f"{make_prose(9000, 'long')} MIT\nLicense",
            "cc",
        ]
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text in rows:
        words = split(text)
        base_matches, all_matches = find_phrase_positions(
            words, BASE_PHRASES
        ), find_phrase_positions(words, BASE_PHRASES + EXTENDED_PHRASES)
        first_and_last = (
            (base_matches[0][0], base_matches[-1][0]) if base_matches else (None, None)
        )
        labels = (
            ",".join(sorted({label for _, label in matches}))
            for matches in (base_matches, all_matches)
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(base_matches),
                *first_and_last,
                *labels,
                float(bool(all_matches)),
            )
        )
    result_df = queries.license_scan(spark, str(tmp_path))
    assert_same_rows(result_df, expected)
    assert not re.search("Python|Arrow|NestedLoop", get_physical_plan(result_df))


def test_each_notice_matches_only_its_own_label(spark):
    rows = [
        (n, f"{make_prose(2, n)}\n# {notice.text.upper().replace(' ', ' * ')}")
        for n, notice in enumerate(NOTICES)
    ]
    matches_df = scan_licenses(documents(spark, rows), NOTICES).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = [
        (n, 18, 17 + len(split(text)), n, label, 1.0)
        for n, (label, text, _) in enumerate(NOTICES)
    ]
    assert_same_rows(matches_df, expected)


def test_nearby_alignment_diagonals_merge_into_one_span(spark):
    notice = [f"w{n}" for n in range(30)]
    variants = [
        [*notice[:10], "two", "more", *notice[10:]],
        notice[:10] + notice[13:],
        [*notice[:15], "other", *notice[16:]],
        notice + notice,
        notice[:20],
        notice[15:] + notice[:15],
        notice[:15] + ["far"] * 7 + notice[15:],
    ]
    docs_df = documents(spark, enumerate(map(" ".join, variants)))
    scanned_df = scan_licenses(
        docs_df, [LicenseTemplate("x", " ".join(notice), verbatim=False)]
    )
    matches_df = scanned_df.selectExpr("doc_id", "inline(matches)").select(
        "doc_id", "first_word", "last_word", "score"
    )
    expected = [
        (0, 0, 31, 30 / 32),
        (1, 0, 26, 27 / 30),
        (2, 0, 29, 29 / 30),
        (3, 0, 29, 1.0),
        (3, 30, 59, 1.0),
    ]
    assert_same_rows(matches_df, expected)


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(documents(spark, []), [LicenseTemplate("x", "...")])
