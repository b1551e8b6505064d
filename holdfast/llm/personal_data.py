"""Detect and redact PII by classifying pattern-matched candidate spans with boosted trees.

The trees are compiled to SQL, so detection and redaction use only built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.boosting import Tree, apply_trees, fit_trees, trees_to_sql
from holdfast.llm.candidate_spans import FEATURES, KINDS, candidate_spans
from holdfast.llm.corpus import documents
from holdfast.llm.logistic import fit_logistic, sigmoid

_UNREACHABLE_THRESHOLD = 2.0
# UTF-32 is fixed-width, so the text can be sliced by code point without rescanning from the start.
_REDACTION_SQL = """transform(array(encode(text, 'UTF-32')), wide -> concat_ws('',
    transform(cuts, (cut, n) -> concat(
        decode(substring(wide, 4 * coalesce(get(cuts, n - 1).end, 0) + 1,
                         4 * (cut.start - coalesce(get(cuts, n - 1).end, 0))), 'UTF-32'),
        '<', upper(cut.kind), '>')),
    decode(substring(wide, 4 * element_at(cuts, -1).end + 1), 'UTF-32')))[0]"""


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree classifier with logistic calibration and a decision threshold per PII kind."""

    trees: tuple[Tree, ...]
    intercept: float
    slope: float
    thresholds: Mapping[str, float]

    def probability(self) -> Column:
        """Return the calibrated probability that a ``candidate_spans`` row is PII of its kind."""
        raw_score = F.expr(trees_to_sql(self.trees, list(FEATURES)))
        return 1 / (1 + F.exp(-self.intercept - self.slope * raw_score))

    def threshold(self) -> Column:
        """Return the minimum probability required to redact a candidate of the row's kind."""
        thresholds = [self.thresholds[kind] for kind in KINDS]
        return F.map_from_arrays(F.lit(list(KINDS)), F.lit(thresholds))[F.col("kind")]


def fit_detector(
    annotated: DataFrame, max_candidates: int = 20_000, min_precision: float = 0.98
) -> PiiDetector:
    """Train a detector on documents whose ``spans`` (``kind``, ``start``, ``end``) list all PII.

    A candidate is positive if it exactly matches an annotated span; null ``spans`` means no PII.
    Fitting uses a deterministic sample of at most ``max_candidates``. Three quarters of the
    documents are used to train the trees. The rest are held out to calibrate the scores and set
    each kind's threshold as low as ``min_precision`` allows, but never below 0.5. The model never
    predicts a kind that has no held-out positives.
    """
    annotated = documents(annotated, "spans")
    is_positive = (
        "exists(spans, s -> s.kind = kind AND s.start = start AND s.end = end)"
    )
    columns = (
        f"coalesce({is_positive}, false)",
        "pmod(xxhash64(doc_id), 4) = 0",
        *FEATURES,
    )
    sample = (
        candidate_spans(annotated.drop("spans"))
        .join(annotated.drop("text"), "doc_id")
        .orderBy(F.xxhash64("doc_id", "start", "end", *FEATURES))
        .limit(max_candidates)
        .selectExpr("kind", *columns)
        .collect()
    )
    kinds = np.array([row[0] for row in sample], dtype=str)
    matrix = np.array([row[1:] for row in sample], dtype=float).reshape(
        -1, len(columns)
    )
    labels, held_out, features = matrix[:, 0], matrix[:, 1] == 1, matrix[:, 2:]

    trees = fit_trees(features[~held_out], labels[~held_out])
    raw_scores = apply_trees(trees, features[held_out])
    labels, kinds = labels[held_out], kinds[held_out]
    slope, intercept = fit_logistic(np.vander(raw_scores, 2), labels).tolist()
    calibrated = sigmoid(intercept + slope * raw_scores)
    thresholds = {
        kind: _threshold(
            calibrated[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return PiiDetector(trees, intercept, slope, thresholds)


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return PII spans: ``doc_id``, ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    Spans flagged ``certain`` are always returned: well-formed email addresses, IPv4 addresses, card
    numbers of 16 to 19 digits that pass the Luhn check, and international phone numbers. Other
    candidates are returned if they meet their threshold and are not nested in a selected span.

    Null or empty texts have no spans. See ``holdfast.llm`` for the handling of null or duplicate
    ids, extra columns and empty tables.
    """
    detected = (
        candidate_spans(documents(docs))
        .withColumn("probability", detector.probability())
        .drop(*FEATURES)
        .where(F.col("certain") | (F.col("probability") >= detector.threshold()))
    )
    return _with_max_prior_end(detected).where("certain OR end > reach").drop("reach")


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, with each span replaced by a placeholder like ``<EMAIL>``.

    A span nested in another does not get its own placeholder.
    """
    span = F.expr("struct(int(start) AS start, int(end) AS end, kind)")
    outermost = _with_max_prior_end(spans).where("end > reach")
    doc_spans = outermost.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("cuts")
    )
    return (
        documents(docs)
        .join(doc_spans, "doc_id", "left")
        .selectExpr("doc_id", f"if(cuts IS NULL, text, {_REDACTION_SQL}) AS text")
    )


def _with_max_prior_end(spans: DataFrame) -> DataFrame:
    """Add ``reach``: the maximum ``end`` of the preceding spans in the same document.

    Spans are ordered by start, with ties going to longer, then certain, then more probable spans.
    """
    order_by = ("start", *map(F.desc, ("end", "certain", "probability")), "kind")
    doc_window = Window.partitionBy("doc_id").orderBy(*order_by)
    preceding = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("reach", F.coalesce(F.max("end").over(preceding), F.lit(0)))


def _threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets ``min_precision``, or an unreachable one."""
    for threshold in np.arange(0.5, 1, 0.01).tolist():
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return threshold
    return _UNREACHABLE_THRESHOLD
