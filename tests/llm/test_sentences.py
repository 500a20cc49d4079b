"""Tests for sentence span deduplication, checked against a sequential single-pass reference implementation."""

from spokehouse.llm.sentences import SpanConfig, remove_repeated_spans, split_sentences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_prose
from tests.support import assert_same_rows


def reference_remove_spans(rows, config: SpanConfig = SpanConfig()) -> list[tuple]:
    def is_long_enough(span):
        num_bytes = sum(len(sentence.encode()) + 1 for sentence in span)
        return num_bytes >= config.min_bytes and (
            len(span) >= config.sentences or num_bytes >= config.ample_bytes
        )

    first_occurrences, results = {}, []
    for doc_id, text in rows:
        sentences = split_sentences(text or "")
        normalized = tuple(" ".join(sentence.lower().split()) for sentence in sentences)
        removed_indices = set()
        for start in range(len(normalized)):
            for stop in range(start + 1, min(start + 60, len(normalized)) + 1):
                span = normalized[start:stop]
                if is_long_enough(span[1:]) and is_long_enough(span[:-1]):
                    break
                if is_long_enough(span) and first_occurrences.setdefault(
                    span, (doc_id, start)
                ) != (doc_id, start):
                    removed_indices.update(range(start, stop))
        deduped_text = (
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
            if removed_indices
            else text or ""
        )
        results.append(
            (
                doc_id,
                len(sentences),
                len(removed_indices),
                len(text or "") - len(deduped_text),
                deduped_text,
            )
        )
    return results


def test_split_sentences_preserves_text():
    text = '\n He said "Go." Version 2.0 is out!\n\nA heading\n次の文。Last'
    assert split_sentences(text) == [
        '\n He said "Go." ',
        "Version 2.0 is out!\n\n",
        "A heading\n",
        "次の文。",
        "Last",
    ]
    assert split_sentences(" \n ") == []


def test_removes_only_later_occurrences(spark):
    shared_span = make_prose(4, "shared")
    short_span = make_prose(2, "two")
    unique_spans = [make_prose(3, n) for n in range(6)]
    rows = [
        (
            5,
            f"{unique_spans[0]} {shared_span.upper().replace(' ', '  ')}\n{unique_spans[1]}",
        ),
        (2, f"{shared_span} {unique_spans[2]} {short_span} Yes. No. Maybe."),
        (2, f"{shared_span} {unique_spans[2]} {short_span} Yes. No. Maybe."),
        (None, f"{unique_spans[3]} {shared_span}"),
        (7, f"{short_span} {unique_spans[4]} Yes. No. Maybe."),
        (8, f"{unique_spans[5]}\n{unique_spans[5]}"),
    ]
    expected = [
        (5, 4, f"{unique_spans[0]} {unique_spans[1]}"),
        *[(2, 0, rows[1][1])] * 2,
        (None, 4, f"{unique_spans[3]} "),
    ]
    expected += [(7, 0, rows[4][1]), (8, 3, f"{unique_spans[5]}\n")]
    assert_same_rows(
        remove_repeated_spans(documents(spark, rows)).select(
            "doc_id", "n_removed", "text"
        ),
        expected,
    )


def test_result_matches_sequential_reference(spark, sample_texts, many_tasks):
    long_sentence = make_prose(7, "long").replace(".", ",")
    overlapping_texts = [
        f"{make_prose(2, n)}\n{long_sentence}\n{make_prose(n % 5, 'footer')}"
        for n in range(100)
    ]
    rows = list(
        enumerate(
            [
                *sample_texts,
                *overlapping_texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "Again and again. " * 5000,
            ]
        )
    )
    expected = reference_remove_spans(rows)

    assert all(
        num_removed
        for _, _, num_removed, *_ in expected[
            len(sample_texts) + 1 : len(sample_texts) + 100
        ]
    )
    assert_same_rows(remove_repeated_spans(documents(spark, rows)), expected)
