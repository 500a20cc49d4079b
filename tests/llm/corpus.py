"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "12345 !!! ...",
    "Two words",
    "two  WORDS\n",
    "École ÉCOLE école İstanbul straße",
    "日本語の文章です。次の文！🙂🙂",
    "it's we'LL don't ' 's  \n\n  x\x00y \x1c\x1d \x85\xa0z\N{IDEOGRAPHIC SPACE}\N{LINE SEPARATOR} ",
    "a" * 1500,
    "ab" * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *"key document node group size hash content start copies weight target taken prediction words".split(),
    *"_ticket kept score n_tokens token_ids component_id matches".split(),
    "with.dot",
]


def words(
    count: int,
    seed: object,
    syllables: Sequence[str] = "ka lo mi ne ru sta ver on ith al".split(),
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(num_sentences: int, seed: object) -> str:
    return " ".join(
        f"{' '.join(words(9, (seed, n))).capitalize()}." for n in range(num_sentences)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ID, text and any ``extra_schema`` columns, plus conflicting columns."""
    df = make_df(spark, f"doc_id bigint, text string{extra_schema}", rows).repartition(
        3
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the given and edge-case texts, then append a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, make_prose(8, "reused id")),
        (None, texts[2]),
        (None, make_prose(8, "no id")),
    ]


def least_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)


def reference_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components
