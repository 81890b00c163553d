"""Test that the corpus pipeline drops defective documents, keeps clean ones and handles edge cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    sort_rows,
    edge_case_rows,
    random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

QUESTION = random_text(500, 30)
FOOTER = "made-up footer that every page of the site carries at its end"
STAGES = dict(corpus_pipeline.STAGES)


def make_corpus_df(spark, rows):
    metadata_columns = {
        "lang": F.lit("en"),
        "source": F.when(F.col("doc_id") < 900, "site"),
    }
    docs = table(spark, "doc_id long, text string", rows).withColumns(metadata_columns)
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = table(
        spark, "item_id long, text string", [(1, QUESTION), (2, None), (None, "")]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, data_dir, monkeypatch):
    clean_texts = {doc_id: random_text(doc_id, 120, 20) for doc_id in range(20)}
    defective_texts = {
        20: "the same five words again " * 20,
        21: FOOTER,
        22: clean_texts[0],
        23: random_text(1, 120, 30),
        24: f"{random_text(24, 100)} {QUESTION}",
    }
    pages = {doc_id: f"{text}\n{FOOTER}" for doc_id, text in clean_texts.items()}
    make_corpus_df(spark, {**pages, **defective_texts}.items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    original_write_table = corpus_pipeline.write_table
    stage_outputs = []

    def write_table_spy(df, output_dir):
        stage_outputs.append(original_write_table(df, output_dir))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "write_table", write_table_spy)
    chunks_df = corpus_pipeline.run(spark, data_dir)

    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}
        for df in stage_outputs
    ]
    assert [ids - clean_texts.keys() for ids in ids_by_stage] == [
        {22, 23, 24},
        {23, 24},
        {24},
        set(),
        set(),
    ]
    assert collect_sorted_tuples(
        stage_outputs[-2], "doc_id", "text", "n_chars"
    ) == sort_rows((doc_id, text, len(text)) for doc_id, text in clean_texts.items())
    token_counts_df = chunks_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum("length").alias("packed")
    )
    assert token_counts_df.where("packed = doc_tokens").count() == len(clean_texts)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [None, None, 904, 904]),
        ("line_dedup", [None, None, None, 900, 901, 902, 903, 904, 904]),
        ("near_copies", [None, None, None, 902, 903, 904]),
        ("decontamination", [None, None, None, 900, 901, 902, 903, 904, 904]),
        ("packing", [None, None, None, 900, 901, 902, 903, 904, 904]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, data_dir, name, ids
):
    docs = with_conflicting_columns(make_corpus_df(spark, edge_case_rows()))
    result_df = STAGES[name](spark, docs, data_dir)
    if name == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    always_retained_ids = [905, 905, -(2**62), 2**62]
    assert collect_sorted_tuples(result_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in [*ids, *always_retained_ids]
    )


def test_handles_empty_corpus(spark, data_dir):
    make_corpus_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
