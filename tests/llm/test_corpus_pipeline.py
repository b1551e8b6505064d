"""Test that each pipeline stage removes only the content it targets and accepts empty tables.

The toxic words are made up.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm import queries
from holdfast.llm.candidate_spans import KINDS
from holdfast.llm.corpus import materialize
from holdfast.llm.fingerprints import fingerprint, build_idf_lexicon
from holdfast.llm.personal_data import PiiDetector, find_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    collect_by_doc_id,
    generate_words,
    table,
    split_words,
)
from tests.support import physical_plan

FOOTER = "Made with care by the people of example.org"


@pytest.fixture(scope="module")
def no_rows(spark, sample_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no-rows")
    for name in ("documents", "labels", "benchmark", "pages"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(9)
    texts = {doc_id: " ".join(generate_words(rng, 80)) for doc_id in range(150)}
    toxic_ids = set(range(100, 130))
    question = " ".join(generate_words(rng, 15))
    texts |= {doc_id: f"zarg {texts[doc_id]} grolsnik" for doc_id in toxic_ids}
    texts |= {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in (1, 2, 3, 100)}
    texts |= {
        11: texts[10],
        21: f"{texts[20]} more",
        22: f"so {texts[20]}",
        30: f"{texts[30]} {question}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 200))
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(125)]
    table(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, "item_id int, text string", [(0, question)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = input_docs = make_corpus_df(spark, texts).withColumns(
        {
            "source": F.expr("nullif(string(doc_id % 3), '0')"),
            "n_chars": F.length("text").cast("long"),
        }
    )

    expected = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in toxic_ids
    }
    removed_ids = {"near_duplicates": (11, 21, 22), "decontamination": (30,)}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        if name == "line_dedup":
            expected |= {
                doc_id: expected[doc_id].removesuffix(f"\n{FOOTER}")
                for doc_id in (1, 2)
            }
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids.get(name, ())
        }
        assert docs.dtypes == input_docs.dtypes
        assert collect_by_doc_id(docs, "text") == expected, name
        assert docs.where("NOT n_chars <=> length(text) OR row != 'extra'").isEmpty()

    mix = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert len({(row.doc_id, row.copy_no) for row in mix}) == len(mix)
    available_words = sum(len(split_words(text)) for text in expected.values())
    assert sum(len(split_words(row.text)) for row in mix) == pytest.approx(
        1.5 * available_words, abs=150
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.archived_pages,
        queries.benchmark_overlap,
        queries.deduplicated_lines,
        queries.deduplicated_substrings,
        queries.license_labels,
        queries.near_duplicate_components,
        queries.source_mix,
        queries.toxicity_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, written_plans
):
    docs = queries.read_table(spark, sample_dir, "documents")
    results = [
        queries.source_mix(spark, sample_dir),
        queries.license_labels(spark, sample_dir),
        fingerprint(docs, build_idf_lexicon(docs)),
        find_personal_data(docs, PiiDetector((0.0,), 0, 1, dict.fromkeys(KINDS, 0.5))),
    ]
    plans = "\n".join([*map(physical_plan, results), *written_plans])
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
