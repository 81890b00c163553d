"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.documents import anti_join_docs
from touchledger.llm.phrase_index import (
    build_index,
    find_phrases,
    indexed_documents,
    extract_phrases,
    write_index,
)
from touchledger.sources import filesystem
from touchledger.sources.scratch import create_scratch_folder
from touchledger.sources.sinks import stage


def index_corpus(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Index a corpus and write it to `path` for reuse across benchmarks (default: scratch space)."""
    path = path or filesystem.join(
        create_scratch_folder(docs.sparkSession, "index"), "segments"
    )
    return write_index(build_index(docs), path)


def benchmark_overlap(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    slop: int = 0,
) -> DataFrame:
    """Return `doc`, `n_words`, `n_hit`, `items` and `contaminated` for each indexed row.

    Searches for every n-gram of `window` words in each benchmark `text`, or for the whole text if
    it is shorter, allowing up to `slop` intervening words. `n_hit` counts the words covered by any
    match, and `items` lists the matched `item_id`s as sorted strings. A document is contaminated if
    it has a match and at least `min_percent` percent of its words are covered.

    Null or empty texts have no words, in both the corpus and the benchmark. Item ids are
    deduplicated; items with a null id count towards `n_hit` but are not listed. An empty benchmark
    matches nothing.
    """
    phrases = stage(extract_phrases(benchmark, window), "phrases")
    matches = stage(find_phrases(index, phrases, slop), "matches")
    report = (
        indexed_documents(index)
        .join(_count_matched_words(matches), "doc", "left")
        .join(_collect_matched_items(matches, phrases), "doc", "left")
    )
    hit_count = F.coalesce("n_hit", F.lit(0))
    return report.select(
        "doc",
        "n_words",
        hit_count.alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        ((hit_count > 0) & (100 * hit_count >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **overlap_options: float
) -> DataFrame:
    """Drop the rows of `docs` that `benchmark_overlap` flags as contaminated with these options."""
    report = benchmark_overlap(index_corpus(docs), benchmark, **overlap_options)
    return anti_join_docs(
        docs, stage(report.where("contaminated").select("doc"), "contaminated")
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", prev_max_end), F.lit(0)
    )
    spans = matches.select("doc", "start", "end").distinct()
    return (
        spans.withColumn("added", newly_covered)
        .groupBy("doc")
        .agg(F.sum("added").alias("n_hit"))
    )


def _collect_matched_items(matches: DataFrame, phrases: DataFrame) -> DataFrame:
    matched_phrases = matches.select("doc", "phrase").distinct()
    items = matched_phrases.join(
        phrases.select("phrase", "item_id").distinct(), "phrase"
    )
    return items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
