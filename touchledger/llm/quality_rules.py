"""Filter documents by internal repetition and per-host boilerplate.

Menus, footers and notices recur across the pages of a site. Each line is normalised and hashed, and
the distinct texts containing it are counted per host. Lines above the thresholds are removed, and
documents with too little remaining text are rejected. Evaluation shuffles hashes rather than text,
and is implemented entirely with built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import (
    update_doc_columns,
    broadcast_if_small,
    doc_key,
    temp_column_name,
)
from touchledger.llm.expressions import (
    WORD_PATTERN,
    has_word,
    indices,
    let,
    split_lines,
    total,
)
from touchledger.sources.sinks import stage

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. `host` names the column used to group pages by site.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated n-grams. A line is boilerplate if it occurs in
    more than `max_line_documents` and more than `max_line_percent` of a host's distinct texts. A
    document is `depleted` if boilerplate removal leaves it with fewer than `min_words` words or
    less than `min_left_percent` of its original words.
    """

    host: str = "source"
    min_words: int = 10
    max_repeat_percent: float = 20
    max_line_documents: int = 10
    max_line_percent: float = 0.1
    min_left_percent: float = 20


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `doc` key, quality metrics and `kept` flag for each row of `docs`.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line), `n_repeat_words` (words in 5-grams that occur more than once),
    `boilerplate` (zero-based line numbers), and `n_words_left` after boilerplate removal. A
    document is kept unless it is `base_failed` or `depleted`.

    For boilerplate detection, lines are lowercased, all numbers are treated as equal, and ASCII
    punctuation and whitespace are ignored. Exact copies and duplicate rows count as one text, so
    duplication alone does not make a document boilerplate. Rows with a null host are grouped as one
    host. Null or empty text has no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    host = F.col(rules.host)
    profiles = docs.select(
        doc_key(host),
        F.xxhash64(host).alias("host"),
        F.xxhash64(text).alias("content"),
        let(split_lines(text), lambda lines: _profile_text(text, lines)).alias(
            "profile"
        ),
    )
    profiles = stage(profiles.select("doc", "host", "content", "profile.*"), "profiles")

    n_words = F.col("n_words")
    n_words_left = n_words - F.zeroifnull("boilerplate_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    too_few_words_left = (n_words_left < rules.min_words) | (
        100 * n_words_left < rules.min_left_percent * n_words
    )
    result_columns = {
        "boilerplate": F.coalesce("boilerplate", F.array()),
        "n_words_left": n_words_left,
        "base_failed": (n_words < rules.min_words) | is_repetitive,
        "depleted": (n_words_left < n_words) & too_few_words_left,
    }
    return (
        profiles.join(_find_boilerplate_lines(profiles, rules), "doc", "left")
        .withColumns(result_columns)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .drop("host", "content", "lines", "boilerplate_words")
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with boilerplate lines removed from `text`."""
    results = evaluate_quality(docs, rules).where("not kept or size(boilerplate) > 0")
    keep_col = temp_column_name()

    def build_updates(result: Column) -> dict[str, Column]:
        def remove_boilerplate(lines: Column) -> Column:
            line_numbers = F.array_except(indices(F.size(lines)), result["boilerplate"])
            return F.array_join(
                F.transform(line_numbers, lambda number: lines[number]), "\n"
            )

        text = F.when(
            result["kept"], let(split_lines(F.col("text")), remove_boilerplate)
        )
        return {
            "text": F.coalesce(text, "text"),
            keep_col: F.coalesce(result["kept"], F.lit(True)),
        }

    results = results.select("doc", "kept", "boilerplate").distinct()
    return (
        update_doc_columns(docs, results, build_updates, doc_key(F.col(rules.host)))
        .where(F.col(keep_col))
        .drop(keep_col)
    )


def _profile_text(text: Column, lines: Column) -> Column:
    def compute_metrics(words_by_line: Column) -> Column:
        def profile_line(words: Column, line_number: Column) -> Column:
            line_hash = F.xxhash64(_normalise_line(F.array_join(words, ""))).alias(
                "line"
            )
            return F.struct(
                line_number.alias("number"), line_hash, F.size(words).alias("words")
            )

        line_profiles = F.filter(
            F.transform(words_by_line, profile_line), lambda line: line["words"] > 0
        )
        words = F.flatten(words_by_line)
        non_blank_lines = F.filter(lines, has_word)
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(non_blank_lines)
            - F.size(F.array_distinct(non_blank_lines)),
            "n_repeat_words": let(let(words, _window_hashes), _count_repeated_words),
        }
        metric_columns = (
            metric.cast("long").alias(name) for name, metric in metrics.items()
        )
        return F.struct(*metric_columns, line_profiles.alias("lines"))

    return let(
        F.transform(
            lines, lambda line: F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)
        ),
        compute_metrics,
    )


def _normalise_line(line: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(F.lower(line), r"\p{Punct}+", ""), "[0-9]+", "0"
    )


def _window_hashes(words: Column) -> Column:
    starts = indices(F.size(words) - REPEAT_WINDOW + 1)
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count words in repeated windows. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash = F.get(sorted_windows, i - 1)["hash"]
            next_hash = F.get(sorted_windows, i + 1)["hash"]
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, non_overlapping_length))

    indexed_windows = F.transform(
        windows, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    count = let(
        let(F.sort_array(indexed_windows), find_repeated_starts), count_covered_words
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(
        0
    )


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each `doc` that has any."""
    lines = profiles.select("doc", "host", "content", F.inline("lines"))
    host_sizes = profiles.groupBy("host").agg(
        F.count_distinct("content").alias("host_texts")
    )
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("content").alias("texts"))
        .where(F.col("texts") > rules.max_line_documents)
        .join(broadcast_if_small(stage(host_sizes, "hosts")), "host")
        .where(100 * F.col("texts") > rules.max_line_percent * F.col("host_texts"))
    )
    frequent_lines = broadcast_if_small(
        stage(frequent_lines.select("host", "line"), "frequent-lines")
    )
    matched_lines = F.sort_array(F.collect_set(F.struct("number", "words"))).alias(
        "found"
    )
    return (
        lines.join(frequent_lines, ["host", "line"], "left_semi")
        .groupBy("doc")
        .agg(matched_lines)
        .select(
            "doc",
            F.col("found.number").alias("boilerplate"),
            total(F.col("found.words")).alias("boilerplate_words"),
        )
    )
