"""Turn a raw corpus into packed training sequences.

Each stage consumes the output of the previous one. That output is written as Parquet to the
cluster's shared storage and read back, so losing an executor recomputes at most part of one stage.
A stage's intermediate tables are deleted once its output is written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.decontamination import drop_contaminated
from touchledger.llm.documents import read_corpus_table
from touchledger.llm.jaccard_join import drop_near_duplicates
from touchledger.llm.line_dedup import drop_repeated_lines
from touchledger.llm.packing import pack_documents
from touchledger.llm.quality_rules import apply_quality_rules
from touchledger.llm.queries import PACKING_TOKENIZER
from touchledger.llm.tokenizing import resolve_tokenizer_path
from touchledger.sources.scratch import create_scratch_folder, scratch_scope
from touchledger.sources.sinks import write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and filter out low-quality documents.

    Drops texts that are repetitive, short, empty or null, or that lose too much to the stripping.
    """
    return _update_char_count(apply_quality_rules(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, dropping documents with none left.

    Null and empty texts have no lines to remove and are kept. Duplicate rows get the same result.
    """
    return _update_char_count(drop_repeated_lines(docs))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest row per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages.

    Documents with no words are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into 2,048-token sequences, treating null text as empty."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_dir = create_scratch_folder(spark, stage_name)
        with scratch_scope():
            docs = write_table(stage_fn(spark, docs, sf_dir), output_dir)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
