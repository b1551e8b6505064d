"""I-Match fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

A signature is the hash of a document's sorted terms, restricted to a lexicon of mid-frequency
terms, so edits to stop words and rare words do not change it. Additional signatures use random
subsets of the lexicon and are unaffected by edits outside their subset.

The terms of a heavily duplicated text become too frequent for the lexicon, so every document also
gets signatures over random subsets of all its terms, which are independent of other documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import documents, materialize, extract_terms

# The lexicon is randomly split into groups, and each group is repeatedly subsampled to a quarter.
_GROUPS = 16
_SUBSAMPLING_LEVELS = 4
_SUBSETS_COMPARED = 16
# Each long packs two signatures: one for a lexicon subset and one for a subset of all terms.
_LEXICON_MASK = -(2**32)
_ALL_TERMS_MASK = 2**32 - 1
# Larger lexicons use a shuffle join, where Spark splits partitions skewed by common terms.
_BROADCAST_TERMS = 2_000_000


def build_idf_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(2000),
    seed: int = 0,
) -> DataFrame:
    """Return the terms whose inverse document frequency is between ``min_idf`` and ``max_idf``.

    The defaults keep terms found in at most a tenth, and at least one in 2,000, of the documents.
    This caps the lexicon at 2,000 times an average document's term count, regardless of corpus size.
    Columns: the ``term`` hash, and a random ``code`` that determines which subsets contain the term.
    """
    docs = documents(docs)
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    terms = docs.select(
        F.explode(F.array_distinct(extract_terms("text"))).alias("term")
    )
    doc_frequencies = terms.groupBy(F.xxhash64("term").alias("term")).count()
    lexicon = doc_frequencies.where(idf.between(min_idf, max_idf))
    return materialize(
        lexicon.select("term", F.hash("term", F.lit(seed)).alias("code")), "lexicon"
    )


def fingerprint(docs: DataFrame, lexicon: DataFrame, min_terms: int = 5) -> DataFrame:
    """Compute each document's ``signatures``: for the full lexicon, then per subset, sparsest first.

    Signatures depend only on the text and the lexicon. Each entry after the first packs a lexicon
    subset's signature into its upper 32 bits and an all-terms subset's into its lower 32 bits, using
    0 if the subset contains none of the document's terms. If a document has fewer than ``min_terms``
    lexicon terms, the first signature hashes all its terms instead, so that short texts are not all
    treated as duplicates. Null and empty texts share one fingerprint. See ``holdfast.llm`` for the
    handling of null or duplicate ids, extra columns and empty tables.
    """
    if lexicon.count() <= _BROADCAST_TERMS:
        lexicon = F.broadcast(lexicon)
    all_term_signatures = F.struct(
        F.xxhash64("terms").alias("whole"), _subset_signatures("terms").alias("subsets")
    )
    terms = (
        documents(docs)
        .select("doc_id", F.array_distinct(extract_terms("text")).alias("terms"))
        .selectExpr(
            "doc_id", "sort_array(transform(terms, term -> xxhash64(term))) AS terms"
        )
        .select("doc_id", "terms", all_term_signatures.alias("all_terms"))
        .selectExpr("doc_id", "all_terms", "posexplode_outer(terms) AS (term_no, term)")
        .selectExpr("doc_id", "term", "if(term_no > 0, NULL, all_terms) AS all_terms")
    )
    full_signature = (
        f"if(size(codes) >= {int(min_terms)}, xxhash64(codes), all_terms.whole)"
    )
    packed_signatures = F.zip_with(
        _subset_signatures("codes"),
        "all_terms.subsets",
        lambda upper, lower: upper.bitwiseAND(_LEXICON_MASK)
        + lower.bitwiseAND(_ALL_TERMS_MASK),
    )
    return (
        terms.join(lexicon, "term", "left")
        .where("code IS NOT NULL OR all_terms IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.max("all_terms").alias("all_terms"), F.collect_list("code").alias("codes")
        )
        .withColumn("codes", F.sort_array("codes"))
        .select(
            "doc_id",
            F.array_prepend(packed_signatures, F.expr(full_signature)).alias(
                "signatures"
            ),
        )
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1.

    The score is 1 if the full-lexicon signatures match. Otherwise it is the ratio of matching
    signatures among the sparsest subsets that contain a term from either document. These contain
    one or two terms regardless of text length, so scores are comparable for long and short
    documents. Lexicon subsets and all-terms subsets are scored separately and the higher ratio is
    used: near-duplicates of a very common text may have many lexicon terms, but only those in which
    they differ.
    """
    match_ratios = (
        _signature_match_ratio(left, right, mask)
        for mask in (_LEXICON_MASK, _ALL_TERMS_MASK)
    )
    return F.when(F.get(left, 0) == F.get(right, 0), 1.0).otherwise(
        F.greatest(*match_ratios)
    )


def format_fingerprint(signatures: Column | str) -> Column:
    """Format a fingerprint as colon-separated hexadecimal signatures."""
    return F.lower(F.array_join(F.transform(signatures, lambda sig: F.hex(sig)), ":"))


def _signature_match_ratio(
    left: Column | str, right: Column | str, mask: int
) -> Column:
    """Return the signature match ratio under ``mask``, assuming the first signatures differ."""

    def compare_signatures(left_sig: Column, right_sig: Column) -> Column:
        left_sig = left_sig.bitwiseAND(mask)
        right_sig = right_sig.bitwiseAND(mask)
        return F.when(left_sig.bitwiseOR(right_sig) != 0, left_sig == right_sig)

    subset_matches = F.slice(
        F.zip_with(left, right, compare_signatures), 2, _GROUPS * _SUBSAMPLING_LEVELS
    )
    comparisons = F.slice(F.array_compact(subset_matches), 1, _SUBSETS_COMPARED)
    return F.size(F.array_remove(comparisons, False)) / (F.size(comparisons) + 1)


def _subset_signatures(codes_col: str) -> Column:
    """Compute the subset signatures of the sorted array in ``codes_col``, sparsest first."""
    # Splitting into buckets of four groups first halves the number of checks per code.
    bucket_filter = f"filter({codes_col}, c -> (c & {_GROUPS - 4}) = first_group)"
    buckets = (
        f"transform(sequence(0, {_GROUPS - 4}, 4), first_group -> {bucket_filter})"
    )
    bucket_groups = (
        "transform(array(0, 1, 2, 3), place -> filter(part, c -> (c & 3) = place))"
    )
    groups = f"flatten(transform({buckets}, part -> {bucket_groups}))"
    subset_hashes = (
        "transform(subsets, subset -> if(size(subset) > 0, xxhash64(subset), 0L))"
    )
    signatures = subset_hashes
    for level in reversed(range(1, _SUBSAMPLING_LEVELS)):
        is_sampled = f"pmod(c, {_GROUPS * 4**level}) < {_GROUPS}"
        subsampled = f"transform(subsets, subset -> filter(subset, c -> {is_sampled}))"
        signatures = f"concat(transform(array({subsampled}), subsets -> {signatures})[0], {subset_hashes})"
    return F.expr(f"transform(array({groups}), subsets -> {signatures})[0]")
