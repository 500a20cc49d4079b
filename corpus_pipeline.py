"""Pipeline that turns raw documents into token ids for training. Built on :mod:`spokehouse.llm`.

Each stage takes a session, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. Null ids, languages and sources pass through, empty input produces empty output, and
each stage documents how it handles texts with no words.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import bpe, exact, language, minhash, mixing
from spokehouse.llm.queries import (
    TRAINING_MIX,
    train_language_profiles,
    read_table,
    load_training_tokenizer,
)
from spokehouse.llm.tasks import workspace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the language profiles trained on ``docs``."""
    return language.filter_by_language_score(docs, train_language_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest id. Null text is treated as empty."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are never clustered."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents to each source's word budget. Texts with no words are dropped."""
    mixed = mixing.mix(docs, TRAINING_MIX)
    return (
        mixed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and flag whether the encoding round-trips."""
    decoded = bpe.round_trip(docs, load_training_tokenizer())
    return decoded.withColumn(
        "round_trips", F.expr("decoded_text = coalesce(text, '')")
    ).drop("text", "decoded_text")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared directory and deleted once the next stage finishes.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        with workspace(spark) as checkpoint:
            return checkpoint(stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)
