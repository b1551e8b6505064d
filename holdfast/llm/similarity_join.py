"""Exact Jaccard self-join on word shingles, using T-occurrence search over a sharded index.

1. Identical sets are deduplicated into one equivalence *class*, which is searched once. Sets that
   share too few shingles with the rest of the corpus are pruned.
2. The remaining sets are partitioned into bounded shards by their minimum shared shingle, which
   co-locates most near-duplicates. Each task builds one shard's inverted index and searches it
   with DivideSkip.
3. Two similar sets must share one of their rarest shingles (prefix filtering). Those shingles
   route each set to the other shards it must probe, which makes the result exact.

When only connected components are needed, sets that are already connected are not compared again,
so the cost of a large near-duplicate cluster is roughly linear in its size rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.arrays import Batches, rows_to_batches, flatten_lists, iter_groups
from holdfast.llm.corpus import materialize_for_join, materialize
from holdfast.llm.divide_skip import Shard
from holdfast.llm.shingles import build_shingle_sets
from holdfast.operators.graphs import connected_components
from holdfast.operators.relational import first_per_key, splittable_join, union_by_name

_LINK_SCHEMA = pa.schema(
    [("high", pa.int64()), ("low", pa.int64()), ("jaccard", pa.float64())]
)
# A set's contribution to shard size. The constant also caps the number of tiny sets per shard.
_WEIGHT = "n_shared + 64"


class JaccardJoin:
    """Find all document pairs whose shingle sets have Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A to Z are lowercased. A document's set contains the
    64-bit hashes of its distinct ``width``-word shingles; a shorter document is a single shingle.
    Text that is null or has no words gives an empty set and matches nothing. See ``holdfast.llm``
    for the handling of null or duplicate ids, extra columns and empty tables.

    ``block_bytes`` (of text) and ``shard_postings`` limit task memory without affecting results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: Fraction = Fraction(3, 4),
        block_bytes: int = 4 * 2**20,
        shard_postings: int = 2**18,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and at most at 1")
        self._threshold = threshold
        self._shard_postings = shard_postings
        self._sets = build_shingle_sets(docs, width, threshold, block_bytes)
        # Compute these before the shuffle so that sizing the anchors does not shuffle shingles.
        sets_with_stats = self._sets.withColumns(
            {"n_shared": F.size("shared"), "anchor": F.array_min("shared")}
        )
        unique_sets = first_per_key(
            sets_with_stats.where("n_shared > 0"), ["signature"], ["doc_id"]
        )
        self._indexed = materialize(self._in_shards(unique_sets), "shards")

    def classes(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``class_id`` (minimum id with the same set)."""
        members = self._sets.select("doc_id", "n_shingles", "signature")
        min_ids = members.groupBy("signature").agg(F.min("doc_id").alias("smallest"))
        return splittable_join(members, min_ids, ["signature"]).selectExpr(
            "doc_id", "n_shingles", "if(n_shingles > 0, smallest, doc_id) AS class_id"
        )

    def links(self) -> DataFrame:
        """Return all similar class pairs as ``low`` and ``high`` ids with their ``jaccard``."""
        singletons = self._indexed.withColumn("group", F.col("doc_id"))
        local_links = self._search(
            singletons.selectExpr("*", "shard AS task", "true AS asks"), unite=False
        )
        return union_by_name(
            [local_links, self._search(self._visits(singletons), unite=False)]
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``classes`` with ``component_id``, the minimum id in each connected component."""
        singletons = self._indexed.selectExpr("*", "doc_id AS group", "true AS asks")
        local_tasks = singletons.withColumn(
            "task", F.explode(F.array_distinct(F.array("shard", "sibling")))
        )
        local_components = self._united(local_tasks)
        global_components = self._united(
            self._visits(
                _with_component_id(self._indexed, local_components, "doc_id", "group")
            )
        )
        grouped = _with_component_id(
            self.classes(), local_components, "class_id", "group"
        )
        return _with_component_id(
            grouped, global_components, "group", "component_id"
        ).drop("group")

    def _united(self, tasks: DataFrame) -> DataFrame:
        """Map each group the tasks merge (``high``) to its component's minimum id (``low``)."""
        edges = self._search(tasks, unite=True).drop("jaccard")
        return materialize_for_join(connected_components(edges), "components")

    def _in_shards(self, sets: DataFrame) -> DataFrame:
        """Assign each set a ``shard`` and a ``sibling`` shard of its anchor, salting skewed ones.

        Also searching the sibling connects groups that span many shards.
        """
        skewed_anchors = materialize_for_join(
            self._parts(sets, "anchor").where("parts > 1"), "crowded-anchors"
        )
        return splittable_join(sets, skewed_anchors, ["anchor"], "left").selectExpr(
            "doc_id",
            "n_shingles",
            "n_shared",
            "shared",
            "xxhash64(anchor, pmod(xxhash64(doc_id, 1), parts)) AS shard",
            "xxhash64(anchor, pmod(xxhash64(doc_id, 2), parts)) AS sibling",
        )

    def _parts(self, sets: DataFrame, key: str) -> DataFrame:
        """Compute the number of partitions (``parts``) needed per key for each to fit in a task."""
        n_partitions = F.ceil(F.sum(F.expr(_WEIGHT)) / self._shard_postings)
        return sets.groupBy(key).agg(n_partitions.alias("parts"))

    def _visits(self, sets: DataFrame) -> DataFrame:
        """Build cross-shard tasks, each with one shard and some of the sets that must probe it."""
        routes = materialize_for_join(_route_to_shards(self._claims(sets)), "routes")
        routed_sets = materialize(sets.drop("shard").join(routes, "doc_id"), "visitors")
        partition_counts = materialize_for_join(
            self._parts(routed_sets, "shard"), "visited-shards"
        )
        probe_side = splittable_join(
            routed_sets, partition_counts, ["shard"]
        ).selectExpr("*", "pmod(xxhash64(doc_id, 3), parts) AS part", "true AS asks")
        build_side = sets.join(partition_counts, "shard").selectExpr(
            "*", "explode(sequence(0L, parts - 1)) AS part", "false AS asks"
        )
        return union_by_name([probe_side, build_side]).withColumn(
            "task", F.xxhash64("shard", "part")
        )

    def _claims(self, sets: DataFrame) -> DataFrame:
        """Find each set's prefix (rarest) shingles that another group has in another shard.

        Shingles with the same shards and groups route identically, so they are collapsed into one
        ``pattern``, along with the ``largest`` group containing them. ``reach`` is the maximum
        size of a set that can still meet the threshold without sharing a rarer shingle.
        """
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        min_overlap = (
            f"({numerator} * n_shingles + {denominator - 1}) div {denominator}"
        )
        prefix = f"slice(shared, 1, int(size(shared) - {min_overlap} + 1))"
        set_cols = ("doc_id", "shard", "group", "n_shingles")
        postings = sets.selectExpr(
            *set_cols, "n_shared", f"posexplode({prefix}) AS (rarer, shingle)"
        )
        shard_stats = postings.groupBy("shingle", "shard").agg(
            *map(
                F.expr,
                ("min(group) AS low", "max(group) AS high", "count(*) AS holders"),
            )
        )
        cross_shard_shingles = (
            shard_stats.groupBy("shingle")
            .agg(
                F.expr("max(struct(low = high, holders, low)).low AS largest"),
                F.expr("bit_xor(xxhash64(shard, low, high)) AS places"),
                F.expr("count(*) > 1 AND min(low) < max(high) AS contested"),
            )
            .where("contested")
            .selectExpr("shingle", "largest", "xxhash64(places, largest) AS pattern")
        )
        max_match_size = f"max(n_shared - rarer) * {numerator + denominator}L div {numerator} - n_shingles AS reach"
        prefix_postings = splittable_join(
            postings,
            materialize_for_join(cross_shard_shingles, "contested"),
            ["shingle"],
        )
        return materialize(
            prefix_postings.groupBy("pattern", "largest", *set_cols).agg(
                F.expr(max_match_size)
            ),
            "claims",
        )

    def _search(self, sets: DataFrame, unite: bool) -> DataFrame:
        """Match each query set (``asks``) against the preceding sets in its ``task``.

        Sets with the lowest share of unique shingles sort first, since most others match them.
        """
        return (
            sets.select("task", "asks", "doc_id", "group", "n_shingles", "shared")
            .repartition("task")
            .sortWithinPartitions(
                "task", "asks", F.expr("n_shingles / size(shared)"), "doc_id"
            )
            .mapInArrow(
                partial(_search_tasks, threshold=self._threshold, unite=unite),
                from_arrow_schema(_LINK_SCHEMA),
            )
        )


def _route_to_shards(prefix_postings: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with every other ``shard`` to probe for a match in a different group.

    When two sets share a pattern, only one needs to be routed. Sets in the largest group are never
    routed, which avoids a cross product of that group's members and its many shards.
    """
    shard_stats = prefix_postings.groupBy("pattern", F.col("shard").alias("place")).agg(
        *map(F.expr, ("min(group) AS low", "max(group) AS high")),
        *map(F.expr, ("min(n_shingles) AS least_size", "max(reach) AS most_reach")),
    )
    return (
        splittable_join(
            prefix_postings.where("group != largest"), shard_stats, ["pattern"]
        )
        .where("place != shard AND NOT (low = group AND high = group)")
        .where("least_size <= reach AND n_shingles <= most_reach")
        .where("place > shard OR largest BETWEEN low AND high")
        .selectExpr("doc_id", "place AS shard")
        .distinct()
    )


def _with_component_id(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum id in the component of each row's ``node_col``."""
    joined = splittable_join(
        df, components.withColumnRenamed("high", node_col), [node_col], "left"
    )
    return joined.select(*df.columns, F.coalesce("low", node_col).alias(output_col))


def _search_tasks(batches: Batches, threshold: Fraction, unite: bool) -> Batches:
    tasks = map(pa.Table.from_batches, iter_groups(batches, "task"))
    return rows_to_batches(
        (link for task in tasks for link in _find_links(task, threshold, unite)),
        _LINK_SCHEMA,
    )


def _find_links(task: pa.Table, threshold: Fraction, unite: bool) -> Iterator[tuple]:
    """Yield a task's similar pairs or, with ``unite``, each merged group and its new minimum id."""
    ids, sizes, groups = (
        task[name].to_numpy() for name in ("doc_id", "n_shingles", "group")
    )
    shard = Shard(*flatten_lists(task["shared"]), sizes, groups)
    for query in np.flatnonzero(task["asks"].to_numpy()).tolist():
        for other, overlap in shard.partners(query, threshold, unite):
            if not unite:
                low, high = sorted(ids[[query, other]].tolist())
                yield high, low, overlap / (sizes[query] + sizes[other] - overlap)
    group_edges = set(zip(groups.tolist(), shard.groups.tolist(), strict=True))
    yield from ((high, low, None) for high, low in group_edges if high != low)
