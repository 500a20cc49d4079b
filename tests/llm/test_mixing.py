"""Tests for source mixing, covering hand-computed targets and exact truncation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokehouse.llm.mixing import Recipe, mix, plan_mix
from tests.llm.corpus import documents, words
from tests.support import assert_same_rows

RECIPE = Recipe(weights=(5, 2, 1), share=1.5, max_epochs=2)

# In code-point order the weights are 5, 2, 1, 5, 2, and 150% of 3,800 words is 5,700. "B" and "é" reach the epoch
# cap first, followed by the null source, which leaves 3,500 words to be split 2:1.
SOURCE_SIZES = {"B": 200, "a": 1500, "z": 1200, "é": 0, None: 900}
EXPECTED_TARGETS = {"B": 400, "a": 7000 / 3, "z": 3500 / 3, "é": 0, None: 1800}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    doc_sizes = [
        (source, size)
        for source, total in SOURCE_SIZES.items()
        for size in [3, 10, 37] * (total // 50)
    ]
    doc_rows = [
        (n, " \t".join(["\n", *words(size, n), ""]), source)
        for n, (source, size) in enumerate(doc_sizes)
    ]
    doc_rows[15], doc_rows[16] = doc_rows[12], (None, *doc_rows[16][1:])
    return [*doc_rows, (900, None, "a"), (901, " ", "é"), (902, "", None)]


def test_each_source_is_sampled_to_its_target(spark, rows, many_tasks):
    docs_df = documents(spark, rows, ", source string")
    plan = plan_mix(docs_df, RECIPE).collect()

    assert_same_rows(
        [(r.doc_id, r.size, r.source) for r in plan],
        [(n, len((t or "").split()), s) for n, t, s in rows],
    )
    for source, target in EXPECTED_TARGETS.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.target == pytest.approx(target)
            and row.source_size == SOURCE_SIZES[source]
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == round(target)
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) <= min(min(epochs) + 1, 2)
            and sum(doc_epochs % 1 > 0 for doc_epochs in epochs) <= 1
        )
    assert_same_rows(plan_mix(docs_df.repartition(7), RECIPE), plan)


def test_mix_word_counts_match_plan(spark, rows):
    docs_df = documents(spark, rows, ", source string")
    mixed_df = mix(docs_df, RECIPE)
    planned_counts = Counter()
    actual_counts = Counter()
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    for row in plan_mix(docs_df, RECIPE).collect():
        planned_counts[row.doc_id] += row.taken
    for row in mixed_df.collect():
        assert row.text.strip() and text_by_id[row.doc_id].startswith(row.text)
        actual_counts[row.doc_id] += len(row.text.split())

    assert mixed_df.dtypes == docs_df.dtypes
    assert actual_counts == planned_counts


def test_supports_named_weights_custom_size_column_and_seed(spark):
    rows = [(n, "text", "xyz"[n % 3], None if n == 0 else 10) for n in range(300)]
    docs_df = documents(spark, rows, ", source string, tokens int")
    plan_dfs = [
        plan_mix(
            docs_df, Recipe({"x": 9, "y": 1, "absent": 5}, 2, 10, seed), F.col("tokens")
        )
        for seed in (0, 1)
    ]

    assert_same_rows(
        plan_dfs[0].groupBy("source").sum("taken"), [("x", 5382), ("y", 598), ("z", 0)]
    )
    assert not plan_dfs[0].exceptAll(plan_dfs[1]).isEmpty()


def test_oversized_mix_is_capped_at_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c", "y")], ", source string")
    assert_same_rows(
        mix(docs_df, Recipe((1,), 5000, 1500)).groupBy("text").count(),
        [("a b", 1500), ("c", 1500)],
    )


def test_only_ascii_whitespace_separates_words(spark):
    single_word = "a\xa0b\x85c\x1cd\N{EM SPACE}🙂"
    docs_df = documents(
        spark,
        [(1, f"{single_word}\x0bsecond\x0cthird\rfourth", "x")],
        ", source string",
    )
    assert_same_rows(
        mix(docs_df, Recipe((1,), share=0.5)).select("text"),
        [(f"{single_word}\x0bsecond",)],
    )
