"""Queries that run each operator with production settings on a folder's full ``documents`` or ``embeddings`` table.

Where an operator returns texts or token ids, the query reports their sizes and SHA-256 digests. Tokenizer files
are loaded from ``TOKENIZER_DIR`` unless another directory is given.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import bpe, language
from spokehouse.llm.embeddings import find_near_duplicate_vectors
from spokehouse.llm.exact import find_exact_duplicates
from spokehouse.llm.license_templates import BASE_PHRASES, TEMPLATES
from spokehouse.llm.licenses import scan_licenses
from spokehouse.llm.minhash import find_near_duplicates
from spokehouse.llm.mixing import Recipe, plan_mix
from spokehouse.llm.sentences import remove_repeated_spans
from spokehouse.llm.suffixes import remove_repeated_substrings
from spokehouse.llm.unigram import UnigramModel, count_tokens
from spokehouse.sources.folders import literal_path

TRAINING_MIX = Recipe(weights=(5, 2, 1), share=1.5, max_epochs=2)


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{table_name}.parquet"))


def _tokenizer_path(filename: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], filename)


def load_training_tokenizer(tokenizers: str | None = None) -> bpe.BytePairModel:
    return bpe.BytePairModel.load(_tokenizer_path("byte_bpe_50k.json", tokenizers))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_language_profiles(docs: DataFrame) -> language.LanguageProfiles:
    """Train on the labelled documents, holding out a third for testing based on the CRC of the id."""
    return language.train_profiles(docs.filter(~_is_held_out()))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its packed token ids and decoded text."""
    model = load_training_tokenizer(tokenizers)
    encoded = bpe.encode(
        read_table(spark, folder).select("doc_id", "text"), model, packed=True
    )
    return bpe.decode(encoded, model).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its cluster, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster at Jaccard similarity >= 0.75 on five-word shingles, and whether it is kept."""
    return find_near_duplicates(read_table(spark, folder))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document lies in repeated 200-byte substrings, and the digest of the remainder."""
    return remove_repeated_substrings(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def sentence_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen three-sentence spans removed."""
    return remove_repeated_spans(read_table(spark, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return where each document mentions one of the four base licences, all its matched labels, and its top score."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    return (
        scan_licenses(read_table(spark, folder))
        .withColumn("base", base_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
            "coalesce(array_max(matches.score), 0D) AS score",
        )
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 150% of the corpus with source weights 5, 2, 1."""
    return plan_mix(read_table(spark, folder), TRAINING_MIX)


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count under a unigram model built from the 32k vocabulary's pieces and ranks."""
    model = UnigramModel.load(
        _tokenizer_path("piece_bpe_32k.model", tokenizers)
    ).with_zipf_scores()
    return count_tokens(read_table(spark, folder).select("doc_id", "text"), model).drop(
        "text"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out from training."""
    docs = read_table(spark, folder)
    unlabelled = docs.select("doc_id", _is_held_out().alias("held_out"), "text")
    return language.predict_language(unlabelled, train_language_profiles(docs)).drop(
        "text"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group of exact duplicates, ignoring ASCII case. The largest id in a group is kept."""
    return find_exact_duplicates(read_table(spark, folder))
