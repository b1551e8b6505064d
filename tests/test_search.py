"""Tests for the persisted error log index, keyword search and synonym search."""

from __future__ import annotations

import math

import pytest

from holdfast.jobs import indexing
from holdfast.jobs.indexing import SearchIndex
from holdfast.operators.search import document_postings, search
from holdfast.operators.synonyms import synonym_search
from holdfast.schemas import LOGS, SEARCH_REQUESTS
from holdfast.sources.extracts import read_extract
from tests.support import (
    AS_OF,
    DAY,
    SimulatedCrash,
    app_log,
    assert_results_equal,
    read_extract_rows,
    make_df,
    physical_plan,
    collect_rows,
    settings,
    run_reference_sql,
    values,
)


def add_logs(warehouse, batch_name, *codes):
    rows = [
        app_log(AS_OF - age * DAY, error_code=code) for age, code in enumerate(codes)
    ]
    warehouse.table(LOGS).append(make_df(warehouse.spark, LOGS, rows), batch_name)


def make_search_requests_df(spark, *texts):
    rows = [{"request_id": i, "search_text": text} for i, text in enumerate(texts)]
    return make_df(spark, SEARCH_REQUESTS, rows)


def test_scores_match_bm25_and_search_text_is_not_executed(spark, warehouse):
    add_logs(warehouse, "logs", "ERR_500_RETRY_500", "ERR_500", "ERR_404", "", None)
    # The dummy SQL injection payload is treated as ordinary search terms.
    hits_df = search(
        SearchIndex(warehouse).build(),
        make_search_requests_df(spark, "500 500'); DROP TABLE x; --"),
    )
    idf = math.log(1 + (4 - 2 + 0.5) / (2 + 0.5))
    assert values(hits_df, "hit_rank", "error_code", "score") == [
        (
            1,
            "ERR_500_RETRY_500",
            pytest.approx(idf * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 2))),
        ),
        (2, "ERR_500", pytest.approx(idf)),
    ]


def test_search_pushes_down_filters_and_returns_affected_customers(
    spark, warehouse, monkeypatch
):
    add_logs(warehouse, "logs", "ERR_DNS", "ERR_DNS", "ERR_500", "ERR_DNS")
    request = {
        "request_id": 1,
        "search_text": "dns",
        "customer_id": "C1",
        "not_before": AS_OF - 2 * DAY,
    }
    index = SearchIndex(warehouse).build()
    requests_df = make_df(spark, SEARCH_REQUESTS, [request])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        hits_df = search(index, requests_df, before=AS_OF)
        plan = physical_plan(hits_df)
    for pushed_filter in (
        "error_code,ERR_DNS",
        "customer_id,C1",
        "event_timestamp,2024-01-29",
    ):
        assert pushed_filter in plan
    assert values(hits_df, "customer_id", "event_timestamp") == [("C1", AS_OF - DAY)]
    monkeypatch.setattr("holdfast.operators.search._MAX_LISTED_CODES", 0)
    assert_results_equal(search(index, requests_df, before=AS_OF), hits_df)
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        search(index, requests_df, limit=1001)


def test_incremental_refresh_matches_full_rebuild(warehouse):
    index_store = SearchIndex(warehouse)
    add_logs(warehouse, "old", "ERR_500", "???")
    index_store.refresh()
    add_logs(warehouse, "new", "ERR_500", "ERR_DB_LOCKED")
    warehouse.table(LOGS).compact()
    index_store.refresh()
    refreshed = index_store.refresh()
    assert len(index_store.segments()) == 2
    rebuilt = index_store.build()
    assert (refreshed.document_count, refreshed.mean_length) == (4, 7 / 4)
    assert_results_equal(document_postings(refreshed), document_postings(rebuilt))


def test_failed_build_or_refresh_leaves_index_usable(warehouse, monkeypatch):
    def crash(documents_df):
        raise SimulatedCrash

    index_store = SearchIndex(warehouse)
    add_logs(warehouse, "old", "ERR_500")
    index_store.build()
    add_logs(warehouse, "new", "ERR_404")
    with monkeypatch.context() as patch:
        patch.setattr(indexing, "code_postings", crash)
        for update in (index_store.build, index_store.refresh):
            with pytest.raises(SimulatedCrash):
                update()
    assert values(index_store.read().documents, "error_code") == ["ERR_500"]
    assert values(index_store.refresh().documents, "error_code") == [
        "ERR_404",
        "ERR_500",
    ]


def test_synonym_search_matches_codes_without_shared_terms(
    spark, warehouse, sample_dir
):
    expected = {
        "my purchase was refused at the shop": "ERR_CARD_DECLINED",
        "the sms passcode is wrong": "ERR_OTP_INVALID",
        "cannot download my statement": "ERR_PDF_RENDER",
        "remittance exceeded the maximum": "ERR_WIRE_LIMIT",
        "it says that I am overdrawn": "ERR_LOW_FUNDS",
        "an invoice was charged twice": "ERR_BILL_DUPLICATE",
        "my password is blocked": "ERR_AUTH_LOCKED",
    }
    warehouse.attach_extracts(sample_dir, [LOGS])
    queries = [*expected, "mortgage rates", "", None]
    hits_df = synonym_search(
        SearchIndex(warehouse).build(),
        make_search_requests_df(spark, *queries),
        limit=1,
    )
    actual = values(hits_df, "request_id", "error_code")
    assert {queries[request_id]: code for request_id, code in actual} == expected


def test_synonym_scores_match_cosine_similarity_with_custom_glossary(spark, warehouse):
    add_logs(warehouse, "logs", "HOT_TEA", "WARM", "ICE")
    index = SearchIndex(warehouse).build()
    glossary = {"heat": "hot warm boil"}
    hits_df = synonym_search(
        index, make_search_requests_df(spark, "boiling"), glossary=glossary
    )
    shared_idf, unique_idf, unseen_idf = (
        math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5)) for doc_freq in (2, 1, 0)
    )
    query_weight = shared_idf / math.hypot(shared_idf, unseen_idf)
    assert values(hits_df, "hit_rank", "error_code", "score") == [
        (
            1,
            "WARM",
            pytest.approx(
                query_weight * shared_idf / math.hypot(shared_idf, unique_idf)
            ),
        ),
        (
            2,
            "HOT_TEA",
            pytest.approx(
                query_weight
                * shared_idf
                / math.hypot(shared_idf, unique_idf, unique_idf)
            ),
        ),
    ]


def test_synonym_search_covers_keyword_matched_requests_and_applies_filters(
    spark, warehouse, sample_dir
):
    warehouse.attach_extracts(sample_dir, [LOGS])
    requests_df = read_extract(spark, sample_dir, SEARCH_REQUESTS)
    hits = collect_rows(synonym_search(SearchIndex(warehouse).build(), requests_df))
    keyword_hits = collect_rows(run_reference_sql(sample_dir, "search_logs_filtered"))
    assert {hit["request_id"] for hit in hits} >= {
        hit["request_id"] for hit in keyword_hits
    }
    requests_by_id = {
        row["request_id"]: row for row in read_extract_rows(sample_dir, SEARCH_REQUESTS)
    }
    for hit in hits:
        not_before = requests_by_id[hit["request_id"]]["not_before"]
        assert 0 < hit["score"] <= 1 and hit["hit_rank"] <= 10
        assert not_before is None or hit["event_timestamp"] >= not_before
