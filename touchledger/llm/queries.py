"""Predefined corpus reports that run each operator with its standard settings.

The data directory contains `documents.parquet` (doc_id, text, lang, source) and, for the reports
that need them, `benchmark.parquet` (item_id, text) and `labels.parquet` (doc_id, toxic).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm import secret_scan
from touchledger.llm.decontamination import benchmark_overlap, index_corpus
from touchledger.llm.documents import read_corpus_table
from touchledger.llm.jaccard_join import cluster_near_duplicates
from touchledger.llm.language_id import fit_languages, identify_languages
from touchledger.llm.line_dedup import dedup_lines
from touchledger.llm.packing import pack_documents
from touchledger.llm.quality_rules import evaluate_quality
from touchledger.llm.sharding import assign_shards, shard_for_key
from touchledger.llm.tokenizing import resolve_tokenizer_path
from touchledger.llm.toxicity import fit_toxicity, score_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 40

# Storage overhead per record, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, in words and matched items."""
    index = index_corpus(_read_documents(spark, data_dir))
    return benchmark_overlap(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (its earliest member's id) and link count."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.select(
        "doc.doc_id", F.col("head.doc_id").alias("class_id"), "n_links"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold(5) == 0
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.to_json("evidence").alias("evidence"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag weak matches. A third is held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold(3) == 1
    return identify_languages(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("cosine").alias("score"),
        (F.col("language") != F.col("nearest")).alias("rejected"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with lines within one edit of an earlier line removed."""
    return dedup_lines(_read_documents(spark, data_dir).select("doc_id", "text"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in cost-balanced sequences of 2,048 tokens."""
    pieces = pack_documents(
        _read_documents(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in one of 40 shards, and its shard after resharding to 41."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches.

    A span covers the full match, so the span of an assignment starts at the variable name.
    """
    docs = _read_documents(spark, data_dir)
    model = secret_scan.fit_secret_model(secret_scan.self_labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_span(span: Column, i: Column) -> Column:
        text = F.concat_ws(":", span.kind, span.match_start, span.end)
        return F.struct(
            span.match_start.alias("start"), i.alias("at"), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_span))["text"], ","
        )

    kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and boilerplate metrics, and whether it passes the rules."""
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("boilerplate").cast("long").alias("n_boilerplate_lines"),
        "n_words_left",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
