"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Uses only built-in expressions and scans the text once to count words. Running totals are computed
in blocks, with one summary row per block, so no single task has to process an entire source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import (
    WORD,
    count_matches,
    documents,
    assign_ranges,
    materialize,
)
from holdfast.operators.relational import with_preceding_aggregates, splittable_join

# Non-null join key that sorts sources by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('+', source), '-') AS source_key"
_IS_SAMPLEABLE = "size > 0 AND priority > 0 AND priority < double('inf')"
_RANK_BLOCKS = 256
_BLOCKS_PER_DOUBLING = 256


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.selectExpr("source", _SOURCE_KEY, "1 AS sources").distinct()
    ranked = with_preceding_aggregates(
        assign_ranges(sources, "source_key"),
        [],
        ["range_no", "source_key"],
        sums=["sources"],
    )
    index = (F.col("sources_before") % len(pattern)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, pattern))), index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = 1.5,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in a training mix.

    A budget of ``epochs`` times the total word count is allocated to sources by ``weights``
    (``source``, ``weight``). Each source's ``target`` is capped at ``max_copies`` times its
    ``source_size``, and the excess is redistributed to the other sources.

    Every document first gets as many whole copies as fit the target. The remainder is sampled with
    an ``inclusion`` probability proportional to ``priority``, capped at 1. Documents are ranked by
    the ratio of random odds to inclusion odds and selected until the remainder is filled, to within
    half the size of the document at the cutoff. The priority defaults to the logarithm of ``size``
    in words, so short fragments are least likely to repeat. ``taken`` is copies times size.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    duplicate weight entries are summed. Documents with no words or no positive priority get whole
    copies only. The random draw depends only on ``seed`` and ``doc_id``; ties go to the smaller id.
    See ``holdfast.llm`` for the handling of null texts, null or duplicate ids, extra columns and
    empty tables.
    """
    size = count_matches(WORD).alias("size")
    if priority is None:
        doc_sizes = documents(docs, "source").select("doc_id", "source", size)
        doc_sizes = doc_sizes.withColumn("priority", F.ceil(F.log2(F.col("size") + 1)))
    else:
        prioritized = documents(
            docs, "source", priority.cast("double").alias("priority")
        )
        doc_sizes = prioritized.select("doc_id", "source", size, "priority")
    doc_sizes = materialize(doc_sizes.selectExpr("*", _SOURCE_KEY), "sizes")
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, epochs, max_copies), "targets"
    )

    demands = doc_sizes.where(_IS_SAMPLEABLE).selectExpr(
        "source_key",
        "1 / priority AS full_at",
        "size AS cap",
        "priority * size AS weight",
    )
    levels = _compute_fill_levels(
        demands, sources.selectExpr("source_key", "drawable - rest AS spare")
    )
    sampling_params = sources.join(levels, "source_key", "left")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    inclusion = F.expr(
        f"if({_IS_SAMPLEABLE} AND rest > 0, least(1, level * priority), 0)"
    )
    candidates = splittable_join(
        doc_sizes, sampling_params, ["source_key"]
    ).withColumns({"inclusion": inclusion, "uniform": uniform})
    has_extra_copy = "inclusion > 0 AND size_before + size / 2 < rest"
    return (
        _add_size_before(candidates)
        .withColumn("copies", F.expr(f"whole_copies + int({has_extra_copy})"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "source",
            "copies",
            "inclusion",
        )
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` in ``mix``, with a 1-based ``copy_no``."""
    copies = mix.where("copies > 0").select("doc_id", "copies")
    selected = docs.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id")
    columns = (F.col("row")[name].alias(name) for name in docs.drop("copy_no").columns)
    return selected.select(
        *columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, epochs: float, max_copies: int
) -> DataFrame:
    """Compute each source's target as ``whole_copies`` plus a remainder in words (``rest``)."""
    source_weights = weights.where("weight > 0").selectExpr(
        _SOURCE_KEY, "double(weight) AS weight"
    )
    source_weights = source_weights.groupBy("source_key").agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("source_key")
        .agg(
            *map(
                F.expr,
                (
                    "sum(size) AS source_size",
                    f"sum(if({_IS_SAMPLEABLE}, size, 0)) AS drawable",
                ),
            )
        )
        .join(source_weights, "source_key", "left")
        .withColumn(
            "cap", F.expr(f"if(weight > 0, {int(max_copies)} * source_size, 0)")
        ),
        "sources",
    )
    demands = sources.where("cap > 0").selectExpr(
        "cap / weight AS full_at", "cap", "weight"
    )
    slack = sources.agg(F.sum("cap") - epochs * F.sum("source_size")).first()[0]
    level = (
        _add_running_totals(demands, [])
        .agg(_solve_fill_level(F.lit(slack or 0.0)))
        .first()[0]
    )
    return (
        sources.withColumn(
            "target", F.least(F.col("cap"), F.col("weight") * (level or 0.0))
        )
        .withColumn("whole_copies", F.expr("int(target / greatest(source_size, 1))"))
        .selectExpr(
            "* EXCEPT (cap, weight)", "target - whole_copies * source_size AS rest"
        )
    )


def _compute_fill_levels(demands: DataFrame, slack: DataFrame) -> DataFrame:
    """Compute the water-filling ``level`` per source that leaves ``spare`` capacity unused."""
    totals = splittable_join(
        _add_running_totals(demands, ["source_key"]), slack, ["source_key"]
    )
    return totals.groupBy("source_key").agg(_solve_fill_level(F.col("spare")))


def _add_running_totals(demands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute running totals of ``cap`` and ``weight`` in descending order of saturation level."""
    steps = demands.groupBy(*keys, (-F.log2("full_at")).alias("step")).agg(
        F.sum("cap").alias("cap"), F.sum("weight").alias("weight")
    )
    blocked = steps.withColumn("block", F.floor(F.col("step") * _BLOCKS_PER_DOUBLING))
    return with_preceding_aggregates(
        blocked, keys, ["block", "step"], sums=["cap", "weight"]
    )


def _solve_fill_level(slack: Column) -> Column:
    """Solve ``sum(least(cap, level * weight)) = sum(cap) - slack`` without iterating.

    Each running total gives a candidate level, assuming that only the demands up to that row stay
    below their caps. A wrong assumption overestimates the allocation, so the highest candidate is
    the solution.
    """
    level = (F.expr("cap_before + cap") - slack) / F.expr("weight_before + weight")
    return F.max(level).alias("level")


def _add_size_before(candidates: DataFrame) -> DataFrame:
    """Add ``size_before``: the total words in same-source documents with a lower Pareto rank."""
    # Map the odds ratio q to q / (1 + q), which preserves the order and lies between 0 and 1.
    ratio = "uniform * (1 - inclusion) / (uniform * (1 - inclusion) + (1 - uniform) * inclusion)"
    # Documents with inclusion 1 or 0 would tie at the endpoints, so spread them outside that range.
    rank = (
        f"CASE inclusion WHEN 1 THEN -uniform WHEN 0 THEN 1 + uniform ELSE {ratio} END"
    )
    ranked = candidates.selectExpr(
        "*",
        f"int({rank} * {_RANK_BLOCKS}) AS wide_block",
        f"int({rank} * {_RANK_BLOCKS**2}) AS block",
        f"struct({rank}, doc_id) AS place",
    )
    order_by = ["wide_block", "block", "place"]
    return with_preceding_aggregates(
        materialize(ranked, "ranks"), ["source_key"], order_by, sums=["size"]
    )
