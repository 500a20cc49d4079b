"""Mix sources to target weights by sampling each source's documents in random order up to an exact budget.

Only sizes and keys are sorted. Range partitioning spreads each source over as many partitions as its rows fill, so
no task has to hold an entire source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.arithmetic import integer_divide
from spokehouse.llm.documents import document_key, fetch, sanitized_text, word_count
from spokehouse.llm.tasks import workspace
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.sequences import TASK_ROW_ID, number_rows, with_task_row_id
from spokehouse.sources.scratch import materialize


@dataclass(frozen=True)
class Recipe:
    """Settings for a mix of ``share`` times the corpus size, with each source capped at ``max_epochs`` epochs.

    ``weights`` is either a mapping by source, which excludes unlisted sources, or a sequence assigned round-robin
    to the sources in code-point order, with the null source last. ``seed`` determines the random order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return lookup_join(sources, weights_df, ["source"], nulls_match=True).fillna(
            {"weight": 0.0}
        )
    round_robin = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return (
        number_rows(sources, [F.asc_nulls_last("source")], "place")
        .withColumn("weight", round_robin)
        .drop("place")
    )


def _with_target_sizes(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources until no more reach their cap."""
    cap = F.col("source_size") * float(recipe.max_epochs)
    weight = F.col("weight")
    is_capped, prev_num_capped = F.lit(False), None
    while True:
        remaining_budget, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size") * float(recipe.share)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        quota = (
            weight * remaining_budget / uncapped_weight
            if uncapped_weight
            else F.lit(0.0)
        )
        if num_capped == prev_num_capped:
            return sources.select(
                "source",
                "source_size",
                F.when(is_capped, cap).otherwise(quota).alias("target"),
            )
        is_capped = is_capped | (quota > cap)
        prev_num_capped = num_capped


def _with_cumulative_size(doc_sizes: DataFrame) -> DataFrame:
    """Add ``size_before``, the total size of the preceding documents in the source's random order."""
    order = ["draw", "key", TASK_ROW_ID]
    ranged = materialize(
        doc_sizes.repartitionByRange("source", *order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_totals = ranged.groupBy("source", "range").agg(
        F.sum("size").alias("total")
    )
    running_total = F.sum("total").over(Window.partitionBy("source").orderBy("range"))
    offsets = partition_totals.select(
        "source", "range", (running_total - F.col("total")).alias("offset")
    )
    local_sums = ranged.withColumn(
        "so_far",
        F.sum("size").over(Window.partitionBy("source", "range").orderBy(*order)),
    )
    with_offsets = lookup_join(
        local_sums, offsets, ["source", "range"], nulls_match=True
    )
    return with_offsets.selectExpr(
        "key", "source", "size", "offset + so_far - size AS size_before"
    )


def _build_mix_plan(docs: DataFrame, recipe: Recipe, size: Column) -> DataFrame:
    with workspace(docs.sparkSession) as persist_result:
        clamped_size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
        doc_sizes = docs.select(
            document_key(), F.col("source").cast("string"), clamped_size
        )
        doc_sizes = materialize(
            with_task_row_id(
                doc_sizes.withColumn("draw", F.xxhash64(F.lit(recipe.seed), "key"))
            )
        )
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = _with_target_sizes(
            materialize(_with_source_weights(sources, recipe.weights)), recipe
        )

        budget = F.round("target").cast("long")
        epoch_size = F.greatest("source_size", F.lit(1))
        last_epoch_tokens = F.least(
            "size", F.greatest(budget % epoch_size - F.col("size_before"), F.lit(0))
        )
        taken = integer_divide(budget, epoch_size) * F.col("size") + last_epoch_tokens
        joined = lookup_join(
            _with_cumulative_size(doc_sizes), targets, ["source"], nulls_match=True
        )
        return persist_result(
            joined.select(
                "key", "size", "source_size", "target", taken.alias("taken"), "source"
            )
        )


def plan_mix(docs: DataFrame, recipe: Recipe, size: Column | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, per-source ``target``, ``taken`` and ``source``.

    ``size`` is a document's token count and defaults to its word count; null counts as 0. Each source contributes
    as many full epochs as fit its target, then documents in random order, truncating the last so that ``taken``
    sums to the rounded target. The order depends only on ids, texts and the seed, so reruns are deterministic. Null
    is treated as a regular source, and duplicate rows are counted separately.
    """
    plan = _build_mix_plan(
        docs, recipe, word_count(sanitized_text()) if size is None else size
    )
    return plan.select("key.doc_id", *plan.columns[1:])


def mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the rows that :func:`plan_mix` selects by word count, repeating a document once per epoch it is in.

    The text that exhausts a source's budget is truncated after the last word that fits. Documents without words
    do not count towards a budget and are dropped.
    """
    selected = _build_mix_plan(docs, recipe, word_count(sanitized_text())).filter(
        "taken > 0"
    )
    copies = fetch(
        docs,
        selected.selectExpr(
            "key", "size", "explode(sequence(taken, 1, -size)) AS words_left"
        ),
    )
    text = F.col("document.text")
    words = F.split(text, r"(?=\s)(?<!\s|\A)")
    truncated = F.array_join(F.slice(words, 1, F.col("words_left").cast("int")), "")
    doc = F.col("document").withField(
        "text", F.when(F.col("words_left") < F.col("size"), truncated).otherwise(text)
    )
    return copies.select(doc.alias("document")).select("document.*")
