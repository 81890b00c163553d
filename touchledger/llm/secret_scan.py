"""Detect secrets in text with regex rules and a classifier for random-looking strings.

Two character-level Markov models estimate transition probabilities, one for random strings and
one for identifiers and words. A long token is flagged as a secret if its log-likelihood ratio
reaches a threshold. Training and scanning use only built-in Spark functions, and scanning runs
row by row without a shuffle.
"""

import math
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import semi_join_docs, doc_key, sample_per_label
from touchledger.llm.expressions import let, running_totals
from touchledger.sources.sinks import stage


class Rule(NamedTuple):
    """A regex rule. Capture `group` is the secret; it must end the match and meet `min_length`."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Match credential assignments, cloud access key IDs and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# The kind given to spans detected only by the models, and the alphabet of the tokens they score.
RANDOM_KIND = "random"
TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
_ALPHABET_SIZE = 26 + 26 + 10 + 4

_ASCII = 128


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios of character transitions in random versus ordinary text.

    `log_ratios[128 * a + b]` is the ratio for ASCII code b following a. Code 0 marks a token start.
    """

    log_ratios: tuple[float, ...]

    def table(self) -> Column:
        """Return the log ratios as a constant array column."""
        ratios_csv = F.lit(",".join(f"{ratio:.4g}" for ratio in self.log_ratios))
        return F.split(ratios_csv, ",").cast("array<double>")


def log_ratio(token: Column, table: Column) -> Column:
    """Score an ASCII token against a model's log-ratio table. Positive scores suggest randomness."""
    return F.aggregate(
        _steps(token), F.lit(0.0), lambda acc, transition: acc + table[transition]
    )


def fit_secret_model(samples: DataFrame, smoothing: float = 0.5) -> SecretModel:
    """Fit both Markov models from a string column `sample` and a boolean label `is_random`.

    Samples are split on characters outside the token alphabet, and rows with a null are ignored.
    `smoothing` is added to every transition count (additive smoothing). With no samples, all log
    ratios are 0.
    """
    tokens = F.regexp_extract_all("sample", F.lit(f"[{TOKEN_CHARACTERS}]+"), 0)
    labelled = samples.where("is_random is not null").select(
        "is_random", F.explode(tokens)
    )
    transitions = labelled.select(
        "is_random", F.explode(_steps(F.col("col"))).alias("step")
    )
    transition_counts = Counter()
    outgoing_counts = Counter()
    # Safe to collect: there are at most two rows per character pair.
    for is_random, step, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        transition_counts[is_random, step] = count
        outgoing_counts[is_random, step // _ASCII] += count

    def probability(is_random: bool, step: int) -> float:
        total = outgoing_counts[is_random, step // _ASCII] + smoothing * _ALPHABET_SIZE
        return (transition_counts[is_random, step] + smoothing) / total

    ratios = (
        math.log(probability(True, step) / probability(False, step))
        for step in range(_ASCII**2)
    )
    return SecretModel(tuple(ratios))


def self_labelled_samples(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Generate training samples for an unlabelled corpus from at most `max_documents` texts.

    Ordinary samples are word pairs from the corpus, formatted in common identifier styles.
    Random samples are hashes of those pairs, encoded in the alphabets typically used for keys and
    tokens.
    """
    doc_keys = docs.select(F.lit(0).alias("label"), doc_key())
    sample = stage(
        sample_per_label(doc_keys, F.col("doc.text_hash"), max_documents), "sample"
    )
    pairs = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z][a-z]* [A-Za-z][a-z]*\b"), 0
    )
    texts = semi_join_docs(docs.select("doc_id", "text"), sample)
    distinct_pairs = texts.select(F.explode(pairs).alias("pair")).distinct()

    pair, digest = F.col("pair"), F.md5("pair")
    number = F.pmod(F.hash(pair), F.lit(10_000)).cast("string")
    ordinary_styles = [
        *(F.translate(pair, " ", separator) for separator in ("", "_", "-", "/")),
        F.translate(F.initcap(pair), " ", ""),
        F.translate(F.upper(pair), " ", "_"),
        F.concat(F.translate(pair, " ", "_"), F.lit("_"), number),
        F.concat_ws("-", number, F.crc32(pair).cast("string")),
    ]
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(21))
    alnum = F.translate(base64, "+/", "")
    random_styles = [
        *(F.left(hex_digest, F.lit(16)) for hex_digest in (digest, F.upper(digest))),
        *(
            base64,
            F.translate(base64, "+/", "-_"),
            alnum,
            F.upper(alnum),
            F.lower(alnum),
        ),
    ]

    def pick_sample(styles: list[Column], is_random: bool) -> Column:
        style = F.get(
            F.array(*styles), F.pmod(F.xxhash64(pair), F.lit(len(styles))).cast("int")
        )
        return F.struct(style.alias("sample"), F.lit(is_random).alias("is_random"))

    return distinct_pairs.select(
        F.inline(
            F.array(
                pick_sample(ordinary_styles, False), pick_sample(random_styles, True)
            )
        )
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Add a `secrets` array of spans with `start`, `end`, `kind`, `log_ratio` and `match_start`.

    Offsets are zero-based code points, and `end` is exclusive. Each rule in `RULES` yields its
    leftmost non-overlapping matches. For assignments, `start` points to the value and `match_start`
    to the name; for other kinds the two are equal. The models add a 'random' span for each token of
    at least `min_length` characters that reaches `min_log_ratio`, unless the token is a prefix of a
    rule's span. Spans are sorted by start, then by rule order, with 'random' last.
    Null or empty texts have no spans. Rows are scanned independently, so duplicates get equal spans.
    """
    kinds = F.lit([*(rule.kind for rule in RULES), RANDOM_KIND])
    long_token_rule = Rule(
        RANDOM_KIND, f"(?<![{TOKEN_CHARACTERS}])[{TOKEN_CHARACTERS}]{{{min_length},}}"
    )
    text = F.coalesce("text", F.lit(""))

    def score_candidates(table: Column) -> Column:
        def score_rule_spans(spans: Column, rank: Column) -> Column:
            return F.transform(
                spans,
                lambda span: F.struct(
                    span["start"].alias("start"),
                    rank.alias("rank"),
                    (span["start"] + F.length(span["value"])).alias("end"),
                    log_ratio(span["value"], table).alias("log_ratio"),
                    span["match_start"].alias("match_start"),
                ),
            )

        spans_by_rule = F.array(
            *(_find_secret_spans(text, rule) for rule in (*RULES, long_token_rule))
        )
        return F.sort_array(F.flatten(F.transform(spans_by_rule, score_rule_spans)))

    def is_secret(span: Column, index: Column, spans: Column) -> Column:
        # Rule spans with the same start sort immediately before the token's span.
        preceding = F.array(
            *(F.get(spans, index - lag - 1) for lag in range(len(RULES)))
        )
        is_covered = F.exists(
            preceding,
            lambda other: other["start"].eqNullSafe(span["start"])
            & (other["end"] >= span["end"]),
        )
        return (span["rank"] < len(RULES)) | (
            (span["log_ratio"] >= min_log_ratio) & ~is_covered
        )

    def format_span(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            kinds[span["rank"]].alias("kind"),
            span["log_ratio"].alias("log_ratio"),
            span["match_start"].alias("match_start"),
        )

    candidates = let(model.table(), score_candidates)
    secrets = let(
        candidates,
        lambda spans: F.filter(spans, lambda span, i: is_secret(span, i, spans)),
    )
    return docs.withColumn("secrets", F.transform(secrets, format_span))


def _find_secret_spans(text: Column, rule: Rule) -> Column:
    """Return each secret's `match_start`, `start` and `value`, using cumulative match/gap lengths."""
    pattern = F.lit(rule.pattern)

    def to_capture(match: Column, value: Column) -> Column:
        return F.struct(match.alias("match"), value.alias("value"))

    def to_span(end: Column, capture: Column) -> Column:
        return F.struct(
            (end - F.length(capture["match"])).alias("match_start"),
            (end - F.length(capture["value"])).alias("start"),
            capture["value"].alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        captures = F.zip_with(matches, values, to_capture)
        spans = F.zip_with(running_totals(strides), captures, to_span)
        valid_spans = F.filter(
            spans, lambda span: F.length(span["value"]) >= rule.min_length
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _steps(token: Column) -> Column:
    """Encode each character transition of an ASCII token as `128 * previous + current`."""

    def encode_transitions(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(0)) * _ASCII + code,
        )

    return let(
        F.transform(F.split(token, ""), lambda character: F.ascii(character)),
        encode_transitions,
    )
