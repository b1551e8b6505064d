"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight by source.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Edge cases are handled as described in ``holdfast.llm``: rows with a null id are dropped, rows are
deduplicated by id, null texts are treated as empty but stay null, and other columns are unchanged.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.corpus import materialize_for_join, deduplicate_by_key, materialize
from holdfast.llm.decontamination import measure_contamination
from holdfast.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from holdfast.llm.mixing import assign_cyclic_weights, mix_sources, repeat_documents
from holdfast.llm.phrase_index import build_index
from holdfast.llm.queries import SOURCE_WEIGHTS, read_table, read_training_labels
from holdfast.llm.similarity_join import JaccardJoin
from holdfast.llm.toxicity import fit_toxicity, predict_toxicity
from holdfast.session import build_session
from holdfast.sources.folders import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and keep documents that score below 0.5."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return deduplicate_by_key(docs).where(predict_toxicity(spark, model)["score"] < 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute ``n_chars``.

    If every line of a document is removed, the document is kept with empty text.
    """
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        new_length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_dropped") > 0, new_length).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    deduped_df = apply_bitmaps(deduplicate_by_key(docs), build_keep_bitmaps(docs))
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    duplicates_df = JaccardJoin(docs).components().where("doc_id != component_id")
    return _exclude_docs(docs, duplicates_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the text overlaps with ``benchmark``."""
    index = build_index(docs, scratch_folder(spark, "phrase-index"))
    overlap_df = measure_contamination(index, read_table(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, overlap_df.where("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per copy with its ``copy_no``."""
    docs = deduplicate_by_key(docs)
    mix_df = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return repeat_documents(
        docs, materialize_for_join(mix_df.select("doc_id", "copies"), "mix")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_ids = materialize_for_join(rejected_df.select("doc_id"), "rejected")
    docs = deduplicate_by_key(docs)
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder of documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the training mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
