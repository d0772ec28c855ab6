"""Test the corpus pipeline on hand-crafted cases. The insults and the email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.storage.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def write_input_tables(spark, input_dir, rows, benchmark_items=()):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame(
        list(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return spark.read.parquet(f"{input_dir}/documents.parquet")


@pytest.mark.usefixtures("as_if_large")
def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    rows = [
        (1, generate_text(1, 900)),
        (2, f"{generate_text(2, 40)} you stupid m0ron"),
        (3, generate_text(1, 900)),
        (4, f"{generate_text(1, 900)} more"),
        (5, f"{generate_text(5, 80)} {generate_text(50, 20)}"),
        (6, f"{generate_text(6, 80)} jo@mail.example.com"),
        *make_edge_case_rows(),
    ]
    docs_df = source_df = write_input_tables(
        spark, tmp_path, rows, [(1, generate_text(50, 20))]
    )
    affected_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == source_df.dtypes
        affected_ids_by_stage[name] = {
            row.doc_id for row in previous_df.exceptAll(docs_df).collect()
        }
    assert affected_ids_by_stage == {
        "toxicity": {2},
        "near_duplicates": {3, 4, 902, 903, 904},
        "decontamination": {5},
        "personal_data": {6},
    }
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in pieces_df.collect()} == {
        1,
        6,
        901,
        904,
        None,
        -906,
        907,
        908,
    }


def test_empty_tables(spark, tmp_path):
    write_input_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_retains_most_sample_documents(spark, small_sample):
    retained_count = (
        corpus_pipeline.run(spark, small_sample).select("doc_id").distinct().count()
    )
    assert (
        0.7
        < retained_count
        / spark.read.parquet(f"{small_sample}/documents.parquet").count()
        < 0.95
    )
