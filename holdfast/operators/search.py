"""Ranked search over the error codes of app logs.

Every log with an error code is a document. Documents with the same code have the same score, so
terms are indexed and scored once per distinct code, and documents are only read to select the
latest. Ranking uses BM25 (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.bank import IS_ERROR
from holdfast.functions.text import words
from holdfast.functions.times import format_timestamp_millis, in_time_range
from holdfast.operators.relational import splittable_join, top_per_key

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

# Columns that support equality filters in a request.
FILTERS = ("customer_id", "event_type", "device_os", "page_url")
HIT_COLUMNS = (
    "request_id",
    "hit_rank",
    "log_id",
    "event_timestamp",
    "error_code",
    "score",
)

_MAX_LISTED_CODES = 1000
# Up to this threshold, Spark applies the per-group top-k limit map-side.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class Index:
    """An inverted index: documents, postings, document count and mean document length."""

    documents: DataFrame
    postings: DataFrame
    document_count: int
    mean_length: float


def search_corpus(logs: DataFrame) -> DataFrame:
    """Return the searchable logs for export, with timestamps formatted as strings."""
    return logs.where(IS_ERROR).withColumn(
        "event_timestamp", format_timestamp_millis("event_timestamp")
    )


def code_postings(documents: DataFrame) -> DataFrame:
    """Build one posting per distinct code and term, with the code's count in ``documents``."""
    code_counts = documents.groupBy("error_code").agg(F.expr("count(*) AS documents"))
    terms = words("error_code")
    return (
        code_counts.select(
            "*", F.size(terms).alias("doc_length"), F.explode(terms).alias("term")
        )
        .groupBy("term", "error_code", "doc_length", "documents")
        .agg(F.expr("int(count(*)) AS term_count"))
    )


def inverse_document_frequency(document_count: int) -> Column:
    """Return the BM25 IDF of a term that occurs in ``doc_freq`` documents."""
    return F.expr(f"ln(1 + ({document_count} - doc_freq + 0.5D) / (doc_freq + 0.5D))")


def term_statistics(index: Index) -> DataFrame:
    """Compute each term's document frequency, total occurrences and IDF."""
    term_counts = index.postings.groupBy("term").agg(
        F.expr("sum(documents) AS doc_freq"),
        F.expr("sum(documents * term_count) AS occurrences"),
    )
    return term_counts.withColumn(
        "idf", inverse_document_frequency(index.document_count)
    )


def document_postings(index: Index) -> DataFrame:
    """Expand the index to one row per document and term."""
    postings = splittable_join(
        index.documents, _weighted_postings(index), ["error_code"]
    )
    return postings.select("term", "log_id", "term_count", "doc_length", "doc_freq")


def search(
    index: Index, requests: DataFrame, limit: int = 10, before: datetime | None = None
) -> DataFrame:
    """Return each request's top documents that match any term in its ``search_text``.

    ``requests`` must have ``request_id`` and ``search_text``, and may have the filters described
    in ``top_hits``. Filters do not affect scores.
    """
    query_terms = _request_terms(requests)
    length_norm = f"{1 - B}D + {B}D * doc_length / {index.mean_length!r}D"
    term_score = (
        f"idf * {K1 + 1}D * term_count / (term_count + {K1}D * ({length_norm}))"
    )
    scores = (
        splittable_join(_weighted_postings(index), query_terms, ["term"])
        .groupBy("request_id", "error_code")
        .agg(F.expr(f"sum({term_score}) AS score"))
    )
    return top_hits(index.documents, requests, scores, limit, before)


def top_hits(
    documents: DataFrame,
    requests: DataFrame,
    code_scores: DataFrame,
    limit: int,
    before: datetime | None = None,
) -> DataFrame:
    """Return each request's top documents, ordered by code score, then newest first, then ID.

    A request's non-null ``FILTERS`` must equal the document's, and ``not_before`` is its lower time
    bound. ``before`` is the upper time bound for all requests. Hits include all their attributes.

    To avoid joining requests to every matching document, each document is keyed once per
    combination of filter columns in use (at most 16), and only the latest ``limit`` per code and
    filter key are joined. Because the latest are retained, ``not_before`` can be applied after
    the join.
    """
    if limit > int(documents.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        raise ValueError(
            f"raise {_WINDOW_GROUP_LIMIT_SETTING} to {limit}, or one task would rank a whole code"
        )
    requests = _with_filter_columns(requests)
    documents, filter_sets = _prefilter_documents(
        documents, requests, code_scores, before
    )
    candidates = _prune_candidates(
        documents, requests, set().union(*filter_sets), limit
    )
    latest = _latest_per_key(
        _with_filter_keys(candidates, filter_sets), ["error_code", "demand"], limit
    )
    rank_order = [F.round("score", 6).desc(), *_newest_first()]
    hits = _match_requests(latest, requests, code_scores)
    ranked = top_per_key(hits, ["request_id"], rank_order, limit, "hit_rank")
    return ranked.select(*HIT_COLUMNS, "attributes.*")


def affected_customers(
    index: Index, requests: DataFrame, scores: DataFrame, before: datetime | None = None
) -> DataFrame:
    """Return the risk tier, hit count, time range and latest hit per request and customer.

    A hit must contain every query term that occurs in the corpus and satisfy the filters and time
    bounds of ``top_hits``. No limit is applied. ``risk_class`` is null for unknown customers.
    """
    postings = index.postings.select("term", "error_code").distinct()
    matches = splittable_join(postings, _request_terms(requests), ["term"])
    required_counts = matches.groupBy("request_id").agg(
        F.expr("count(DISTINCT term) AS count")
    )
    codes = (
        matches.groupBy("request_id", "error_code")
        .count()
        .join(required_counts, ["request_id", "count"])
    )

    requests = _with_filter_columns(requests)
    hits = _match_requests(
        _with_filter_keys(
            *_prefilter_documents(index.documents, requests, codes, before)
        ),
        requests,
        codes,
    )
    detail_columns = ("log_id", "event_type", "device_os", "page_url", "error_code")
    tiebreakers = ", ".join(
        f"isnull({name}) AS no_{name}, {name}" for name in detail_columns
    )
    per_customer = (
        hits.select("*", "attributes.*")
        .groupBy("request_id", "customer_id")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("min(event_timestamp) AS first_hit_at"),
            F.expr("max(event_timestamp) AS last_hit_at"),
            F.expr(
                f"min(struct(TIMESTAMP_NTZ '1970-01-01' - event_timestamp, {tiebreakers})) AS latest"
            ),
        )
    )
    tiers = scores.select("customer_id", "risk_class")
    return per_customer.join(tiers, "customer_id", "left").select(
        "request_id",
        "customer_id",
        "risk_class",
        "hits",
        "first_hit_at",
        "last_hit_at",
        *(f"latest.{name}" for name in detail_columns),
    )


def _request_terms(requests: DataFrame) -> DataFrame:
    terms = F.explode(F.array_distinct(words("search_text")))
    return requests.select("request_id", terms.alias("term"))


def _with_filter_columns(requests: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in (*FILTERS, "not_before") if name not in requests.columns
    ]
    return requests.withColumns(dict.fromkeys(missing_columns, F.lit(None)))


def _prefilter_documents(
    documents: DataFrame, requests: DataFrame, codes: DataFrame, before: datetime | None
) -> tuple[DataFrame, list[list[str]]]:
    """Return the candidate documents and the combinations of filter columns in use.

    Error codes, time bounds and filter values common to all requests are pushed down to the scan.
    If there are too many codes for an IN list, they are matched with a semi join instead.
    """
    capped_codes = codes.select("error_code").distinct().limit(_MAX_LISTED_CODES + 1)
    common_value_sql = (
        "if(count({0}) = count(*) AND min({0}) = max({0}), min({0}), NULL) AS {0}"
    )
    summary = requests.selectExpr(
        f"collect_set(array({', '.join(f'isnotnull({name})' for name in FILTERS)})) AS patterns",
        "if(count(not_before) = count(*), min(not_before), NULL) AS not_before",
        *map(common_value_sql.format, FILTERS),
    )
    pushdown = summary.withColumn(
        "codes", capped_codes.agg(F.collect_list("error_code")).scalar()
    ).first()

    documents = documents.where(
        in_time_range("event_timestamp", pushdown.not_before, before)
    )
    for name in FILTERS:
        if pushdown[name] is not None:
            documents = documents.where(F.col(name) == pushdown[name])
    if len(pushdown.codes) <= _MAX_LISTED_CODES:
        documents = documents.where(F.col("error_code").isin(pushdown.codes))
    else:
        documents = splittable_join(documents, codes, ["error_code"], "left_semi")
    filter_sets = sorted(
        list(compress(FILTERS, mask)) for mask in pushdown.patterns
    ) or [[]]
    return documents.withColumn("attributes", F.struct(*FILTERS)), filter_sets


def _match_requests(
    keyed_documents: DataFrame, requests: DataFrame, codes: DataFrame
) -> DataFrame:
    """Join documents to requests on error code and filter key, then apply ``not_before``."""
    filter_keys = requests.selectExpr(
        "request_id", f"{_filter_key_sql(FILTERS)} AS demand", "not_before"
    )
    keyed_requests = splittable_join(codes, filter_keys, ["request_id"])
    hits = splittable_join(keyed_documents, keyed_requests, ["error_code", "demand"])
    return hits.where("not_before IS NULL OR event_timestamp >= not_before")


def _prune_candidates(
    documents: DataFrame,
    requests: DataFrame,
    filter_columns: Collection[str],
    limit: int,
) -> DataFrame:
    """Keep the latest ``limit`` documents per error code and combination of filter values.

    Customers that no request filters on are grouped together.
    """
    if "customer_id" in filter_columns:
        requested_customers = requests.selectExpr(
            "customer_id", "customer_id AS named"
        ).distinct()
        joined = splittable_join(
            documents, requested_customers, ["customer_id"], "left"
        )
        documents = joined.withColumn("customer_id", F.col("named"))
    return _latest_per_key(documents, ["error_code", *sorted(filter_columns)], limit)


def _latest_per_key(documents: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    # Error codes share a prefix, so sorting is much faster with a hash as the leading key.
    hashed = documents.withColumn("group_hash", F.xxhash64(*keys))
    return top_per_key(
        hashed, ["group_hash", *keys], _newest_first(), limit, "age_rank"
    )


def _newest_first() -> list[Column]:
    return [
        F.desc("event_timestamp"),
        *map(F.asc, ("log_id", "error_code", "attributes")),
    ]


def _filter_key_sql(columns: Collection[str]) -> str:
    """Build SQL for a struct of the filter columns, with nulls for those not in ``columns``."""
    fields = [
        f"string({name if name in columns else 'NULL'}) AS {name}" for name in FILTERS
    ]
    return f"struct({', '.join(fields)})"


def _with_filter_keys(
    documents: DataFrame, filter_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode each document into one row per filter set, with the join key in ``demand``."""
    key_exprs = []
    for columns in filter_sets:
        all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in columns) or "true"
        key_exprs.append(f"if({all_non_null}, {_filter_key_sql(columns)}, NULL)")
    filter_key = f"explode(array({', '.join(key_exprs)})) AS demand"
    return documents.selectExpr(
        "log_id", "event_timestamp", "error_code", "attributes", filter_key
    )


def _weighted_postings(index: Index) -> DataFrame:
    """Deduplicate postings across segments to one row per code and term, and add the term's IDF."""
    postings = index.postings.select(
        "term", "error_code", "term_count", "doc_length"
    ).distinct()
    return splittable_join(postings, term_statistics(index), ["term"])
