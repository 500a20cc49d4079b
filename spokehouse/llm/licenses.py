"""License text detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined against the template n-grams. A hit votes for its diagonal: its position in
the document minus its position in the template. A verbatim copy puts all its votes on one diagonal, and each inserted
or deleted word shifts the remaining votes to an adjacent one. Only hits are shuffled, never the texts.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.llm.documents import ascii_lower, select_keyed_texts
from spokehouse.llm.license_templates import TEMPLATES, LicenseTemplate
from spokehouse.operators.joins import lookup_join

# Matches runs of ASCII alphanumerics and non-ASCII characters. The excluded characters are listed individually because
# the JVM checks those with a lookup table, whereas it tests ranges sequentially.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Maximum total word count across all templates, which limits the broadcast size to tens of MB.
MAX_TEMPLATE_WORDS = 500_000

_TEMPLATE_COLUMNS = ["template", "label", "verbatim", "length", "width"]


def _ngram_hash(words: Sequence[Column]) -> Column:
    return F.xxhash64(F.lit(len(words)), *words)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return one row per template n-gram, and the n-gram widths in use. A short template forms a single n-gram."""
    rows = []
    for template_id, (label, text, verbatim) in enumerate(templates):
        words = re.findall(_WORD_PATTERN, text.encode().lower().decode())
        if not words or len(rows) + len(words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates need a word each, and at most {MAX_TEMPLATE_WORDS} together."
            )
        width = min(ngram_size, len(words))
        metadata = dict(
            zip(_TEMPLATE_COLUMNS, [template_id, label, verbatim, len(words), width])
        )
        rows += [
            {**metadata, "offset": i, "wording": words[i : i + width]}
            for i in range(len(words) - width + 1)
        ]
    widths = sorted({row["width"] for row in rows})
    hashes = (
        F.when(
            F.col("width") == n, _ngram_hash([F.col("wording")[i] for i in range(n)])
        )
        for n in widths
    )
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
            "gram", F.coalesce(*hashes)
        ),
        widths,
    )


def _match_ngrams(
    texts: DataFrame, template_ngrams: DataFrame, widths: list[int]
) -> DataFrame:
    """Join document n-grams to template n-grams by hash, then compare the words to rule out hash collisions."""
    shifts = range(max(widths))
    tokenized = texts.select(
        "key",
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    shifted = (
        F.slice("words", shift + 1, F.size("words")).alias(f"word_{shift}")
        for shift in shifts
    )
    sliding_windows = tokenized.select(
        "key", F.posexplode(F.arrays_zip(*shifted)).alias("position", "ahead")
    )
    window_words = [
        F.col("ahead")[name] for name in sliding_windows.schema["ahead"].dataType.names
    ]
    doc_ngrams = sliding_windows.withColumn(
        "gram",
        F.explode(F.array(*(_ngram_hash(window_words[:width]) for width in widths))),
    )
    return doc_ngrams.join(F.broadcast(template_ngrams), "gram").filter(
        F.slice(F.array(*window_words), 1, "width") == F.col("wording")
    )


def _group_diagonal_bands(hits: DataFrame, max_shift: int) -> DataFrame:
    """Collect ``votes`` per diagonal, then merge consecutive diagonals at most ``max_shift`` apart into bands."""
    votes = F.collect_set(
        F.struct("offset", F.col("position").cast("long").alias("position"))
    ).alias("votes")
    diagonals = hits.groupBy(
        "key", *_TEMPLATE_COLUMNS, F.expr("position - offset AS diagonal")
    ).agg(votes)
    # A shift that is large relative to the template length indicates a separate occurrence of the template.
    max_gap = F.when(F.col("verbatim"), 0).otherwise(
        F.least(F.lit(max_shift), F.col("length") / 4)
    )
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    with_band_starts = diagonals.withColumn(
        "opens", F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    )
    banded = with_band_starts.withColumn("band", F.count_if("opens").over(window))
    return banded.groupBy("key", *_TEMPLATE_COLUMNS, "band").agg(
        F.flatten(F.collect_list("votes")).alias("votes")
    )


def _score_bands(bands: DataFrame, min_score: float) -> DataFrame:
    """Score each band as its in-order aligned words over the longer of the template and the span; drop low scores."""
    chain_sql = """
        aggregate(
            votes,
            struct(votes[0].offset AS offset, votes[0].position AS position, width AS words),
            (last, vote) -> IF(
                vote.offset > last.offset AND vote.position > last.position,
                struct(
                    vote.offset AS offset,
                    vote.position AS position,
                    last.words + least(width, vote.offset - last.offset, vote.position - last.position) AS words
                ),
                last
            )
        )"""
    aligned = bands.withColumn("votes", F.sort_array("votes")).withColumn(
        "chain", F.expr(chain_sql)
    )
    spans = aligned.selectExpr(
        "*",
        "votes[0].position AS first_word",
        "chain.position + width - 1 AS last_word",
    )
    scored = spans.withColumn(
        "score", F.expr("chain.words / greatest(length, last_word - first_word + 1)")
    )
    return scored.filter(
        F.col("score") >= F.when(F.col("verbatim"), 1.0).otherwise(min_score)
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep only the top-scoring of overlapping matches, since notices are similar. All verbatim matches are kept."""
    window = Window.partitionBy("key", "verbatim").orderBy("first_word", "template")
    max_previous_end = F.max("last_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    midpoint = (F.col("first_word") + F.col("last_word")) / 2
    passages = matches.withColumn("opens", midpoint > max_previous_end).withColumn(
        "passage", F.count_if("opens").over(window)
    )
    best_score = F.max("score").over(Window.partitionBy("key", "verbatim", "passage"))
    return passages.withColumn("best", best_score).filter("score = best")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 6,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` in each row's full text, ordered by position.

    Each match has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index, its ``label``, and a
    ``score`` that is 1 for a verbatim copy. Matching ignores ASCII case, punctuation and line breaks. Null or empty
    texts have no matches. Duplicate rows each get the same result as a single row would.
    """
    texts = select_keyed_texts(docs)
    hits = _match_ngrams(
        texts, *_build_template_ngrams(docs.sparkSession, templates, ngram_size)
    )
    # All later steps group within a document, so they can reuse this single shuffle by key.
    hits_by_document = (
        hits.select("key", *_TEMPLATE_COLUMNS, "offset", "position")
        .distinct()
        .repartition("key")
    )
    matches = _resolve_overlapping_matches(
        _score_bands(_group_diagonal_bands(hits_by_document, max_shift), min_score)
    )
    match = F.struct("first_word", "last_word", "template", "label", "score")
    matches_by_document = matches.groupBy("key").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    word_counts = texts.select(
        "key",
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("n_words"),
    )
    result = lookup_join(word_counts, matches_by_document, ["key"])
    return result.select(
        "key.doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )
