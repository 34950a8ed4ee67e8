"""Mix sources to target weights using capped water-filling and seeded resampling.

The sampling plan is computed from one narrow row per document and has one row per source: the number
of full epochs, and the sample key cutoff up to which documents get one extra copy. The document texts
are only ever joined with that plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    try_divide,
    when,
)

from tilltune.llm.frames import (
    broadcast_if_small,
    seeded_sample_key,
    unnest_columns,
    text_or_empty,
    nest_columns,
)
from tilltune.operators.joins import keyed_join
from tilltune.operators.windows import add_row_index, add_start_offsets
from tilltune.sources.scratch import materialize, releases_scratch


@dataclass(frozen=True)
class Budget:
    """Size limits for the mix: `share` times the corpus word count, with at most `max_epochs` epochs per source."""

    share: float = 1.0
    max_epochs: float = 3.0


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign the weights in `weight_cycle` to sources round-robin, in code point order with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", col("source").isNull())
    )
    ranked = add_row_index(sources, ["unnamed", "source"], "rank")
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source", weights[col("rank") % len(weight_cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Return the mixed corpus: each row, unchanged, repeated the number of times given by `count_copies`."""
    sampled = _with_sampling_plan(docs, weights, budget, seed).filter(col("copies") > 0)
    return unnest_columns(
        sampled.withColumn("epoch", explode(sequence(lit(1), "copies")))
    )


def count_copies(
    docs: DataFrame, weights: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Add each document's `size` in words, its `source_size`, its source's `target` and its `copies` in the mix.

    `weights` has `source` and `weight` columns. Null is treated as a regular source. Sources with no
    positive weight or no words get no copies, and if the budget exceeds the combined caps, every
    source is limited to its cap. Documents are never split, so a source deviates from its target by at
    most half a document. For that bound, rows with the same source, id and text count as one document.
    """
    return unnest_columns(
        _with_sampling_plan(docs, weights, budget, seed),
        "size",
        "source_size",
        "target",
        "copies",
    )


def _with_sampling_plan(
    docs: DataFrame, weights: DataFrame, budget: Budget, seed: int
) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    measured = nest_columns(
        docs, source=col("source"), size=word_count, draw=seeded_sample_key(seed)
    )
    plan = broadcast_if_small(_build_sampling_plan(measured, weights, budget))
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return keyed_join(measured, plan, ["source"]).withColumn(
        "copies", col("epochs") + extra_copy
    )


@releases_scratch
def _build_sampling_plan(
    measured: DataFrame, weights: DataFrame, budget: Budget
) -> DataFrame:
    draw_sizes = materialize(
        measured.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    return materialize(
        _compute_epochs(
            draw_sizes, _compute_source_targets(draw_sizes, weights, budget)
        )
    )


def _compute_source_targets(
    draw_sizes: DataFrame, weights: DataFrame, budget: Budget
) -> DataFrame:
    source_sizes = draw_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        keyed_join(source_sizes, positive_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    cap = col("source_size") * float(budget.max_epochs)
    return sources.withColumn(
        "target",
        least(col("weight") * _solve_words_per_weight(sources, cap, budget.share), cap),
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Solve for words per unit of weight by clamping sources to their cap and redistributing until convergence."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _compute_epochs(draw_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's number of full `epochs` and `last_draw`, the sample key cutoff for its partial epoch."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    targets = targets.select("source", "source_size", "target", epochs.alias("epochs"))
    with_offsets = add_start_offsets(
        draw_sizes, ["draw"], col("size"), "before", ["source"]
    )
    cutoffs = (
        keyed_join(with_offsets, targets, ["source"])
        .filter(
            col("before") + col("size") / 2
            < col("target") - col("epochs") * col("source_size")
        )
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
    return keyed_join(targets, cutoffs, ["source"], "left")
