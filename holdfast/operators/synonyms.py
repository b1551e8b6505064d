"""Search error logs with synonym expansion, so that "password" finds ERR_AUTH_LOCKED and ERR_401.

A glossary maps words to concepts. Queries and error codes are represented as sparse IDF-weighted
vectors of concepts and word stems. Cosine similarity is computed by joining on shared dimensions.
Words missing from the glossary are not expanded, and lower a query's scores when unmatched.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.text import words
from holdfast.operators.relational import splittable_join, union_by_name
from holdfast.operators.search import Index, top_hits, inverse_document_frequency

# Online banking concepts, each with its synonyms and related HTTP status codes.
GLOSSARY = {
    "sign-in": "auth authentication login logon signin sign password credential session face 401",
    "one-time code": "otp sms passcode verification verify 2fa mfa",
    "biometrics": "face selfie fingerprint biometric recognise recognize",
    "slowness": "timeout slow hang stuck freeze frozen spinning forever waiting 408 504",
    "outage": "server down outage crash unavailable broken gateway upstream 500 502 503 504",
    "connection": "net network offline dns internet wifi connect connection signal réseau tls",
    "encryption": "tls ssl handshake certificate secure encryption",
    "lockout": "locked lockout blocked suspended disabled frozen 423",
    "refusal": "declined denied rejected refused forbidden permission allowed 401 403",
    "expiry": "expired outdated old stale lapsed update upgrade version",
    "card": "card debit credit purchase checkout shop terminal",
    "transfer": "wire transfer send remittance abroad payee",
    "recipient": "payee recipient beneficiary receiver",
    "limit": "limit maximum cap exceeded quota throttled 429",
    "deadline": "cutoff deadline late",
    "funds": "funds insufficient overdrawn overdraft balance afford enough",
    "missing": "unknown missing found find vanished 404",
    "wrong value": "invalid mismatch wrong incorrect 400",
    "document": "pdf render statement document download print",
    "picture": "photo blurry picture image camera scan cheque",
    "bill": "bill invoice charged payment paid",
    "repetition": "duplicate twice double repeated retry",
    "database": "db database storage",
}


def synonym_search(
    index: Index,
    requests: DataFrame,
    limit: int = 10,
    before: datetime | None = None,
    glossary: Mapping[str, str] = GLOSSARY,
) -> DataFrame:
    """Return each request's top documents by cosine similarity (0 to 1) after synonym expansion.

    The request format, filters and tie-breaking are the same as in keyword search.
    """
    codes = index.postings.groupBy("error_code", "term").agg(
        F.expr("sum(documents) AS documents")
    )
    code_features = (
        _expand_terms(codes, glossary)
        .select("error_code", "documents", "sense")
        .distinct()
    )
    query_terms = requests.select(
        "request_id", F.explode(words("search_text")).alias("term")
    )
    query_features = (
        _expand_terms(query_terms, glossary).select("request_id", "sense").distinct()
    )
    weights = (
        union_by_name([code_features, query_features])
        .groupBy("sense")
        .agg(F.expr("coalesce(sum(documents), 0) AS doc_freq"))
        .select(
            "sense", inverse_document_frequency(index.document_count).alias("weight")
        )
    )
    scores = (
        splittable_join(
            _unit_vectors(code_features, weights, "error_code", "in_code"),
            _unit_vectors(query_features, weights, "request_id", "in_request"),
            ["sense"],
        )
        .groupBy("request_id", "error_code")
        .agg(F.expr("least(1, sum(in_code * in_request)) AS score"))
    )
    return top_hits(index.documents, requests, scores, limit, before)


def _stem(word: Column | str) -> Column:
    """Strip common English suffixes, so that "declined", "declines" and "decline" share a stem."""
    return F.regexp_replace(word, "(?<=...)(ing|ed|es|e|s)$", "")


def _expand_terms(terms: DataFrame, glossary: Mapping[str, str]) -> DataFrame:
    """Expand each term into one row for its stem and one per matching glossary concept."""
    glossary_map = F.create_map(
        *(F.lit(text) for entry in glossary.items() for text in entry)
    )
    concepts = (
        terms.sparkSession.range(0, 1, numPartitions=1)
        .select(F.explode(glossary_map).alias("concept", "text"))
        .select("concept", F.explode(words("text")).alias("word"))
        .groupBy(_stem("word").alias("stem"))
        .agg(F.expr("collect_set(concat('concept: ', concept)) AS concepts"))
    )
    joined = terms.withColumn("stem", _stem("term")).join(
        F.broadcast(concepts), "stem", "left"
    )
    return joined.selectExpr(
        "*", "explode(array_append(coalesce(concepts, array()), stem)) AS sense"
    )


def _unit_vectors(
    features: DataFrame, weights: DataFrame, key: str, output_col: str
) -> DataFrame:
    weighted = splittable_join(features, weights, ["sense"])
    l2_norm = f"sqrt(sum(weight * weight) OVER (PARTITION BY {key}))"
    return weighted.selectExpr(key, "sense", f"weight / {l2_norm} AS {output_col}")
