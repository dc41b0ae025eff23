"""Detect credentials using fixed patterns and formats learned from labelled examples.

The patterns match password and token assignments, cloud access keys and long hexadecimal strings.
In addition, every token of at least `min_length` characters is scored by its log-likelihood ratio
between a learned format and a background model of benign tokens, and is reported if almost no
benign token scores as high. This detects credentials even when the surrounding text gives no
indication of them. Scanning requires no shuffle.
"""

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.llm.arrays import merge_spans, outside
from tickmark.llm.automata import (
    Automaton,
    fit_char_class_markov_chain,
    infer_automaton,
)
from tickmark.llm.harmless_tokens import generate_benign_tokens
from tickmark.llm.rows import text_or_empty
from tickmark.llm.tasks import apply_scalar_udf
from tickmark.plans.frames import to_struct_array
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize, release

PLACEHOLDER = "[REDACTED]"

_TOKEN_CHAR = "[A-Za-z0-9+/_.=-]"
_TOKEN_PART = re.compile("[A-Za-z0-9+/_-]++")
# A token may have dots between its parts and trailing equals signs; any others are punctuation.
_TOKEN = re.compile(
    rf"{_TOKEN_PART.pattern}(?:\.{_TOKEN_PART.pattern})*+(?:=++(?!{_TOKEN_PART.pattern}))?"
)
_SECRET_NAME = "(?:password|passwd|secret|token|api_?key)"
_ASSIGNMENT = rf"""(?i){_SECRET_NAME}["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""

# Maps each kind to its regex, whose only capture group is the secret, and the minimum secret length.
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, re.ASCII), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f][0-9a-f]{23,})"), 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
LEARNED_KIND = "learned"

_SECRETS_SCHEMA = """array<struct<kind: string, start: long, stop: long, format: string, log_odds: double,
    match_start: long>>"""


class Secret(NamedTuple):
    """A secret's span in code points, with its most likely matching format and log-odds, if any.

    `match_start` is the start of the full match: the variable name for an assignment, and `start`
    otherwise.
    """

    kind: str
    start: int
    stop: int
    format: str | None
    log_odds: float | None
    match_start: int


class CredentialFormat(NamedTuple):
    """A learned credential format and the log-odds threshold above which a token matches it."""

    name: str
    automaton: Automaton
    threshold: float


class FormatModel(NamedTuple):
    """The learned formats and the background model of benign tokens they are scored against."""

    learned: list[CredentialFormat]
    harmless: Automaton
    min_length: int

    def best(self, token: str) -> tuple[str | None, float | None]:
        """Return the name and log-odds of the most likely matching format, or `(None, None)`."""
        baseline = self.harmless.log_likelihood(token)
        best_match = (-math.inf, None)
        for name, automaton, threshold in self.learned:
            if (
                log_odds := automaton.log_likelihood(token, baseline + threshold)
                - baseline
            ) > threshold:
                best_match = max(best_match, (log_odds, name))
        return (None, None) if best_match[1] is None else best_match[::-1]


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    benign_tokens: DataFrame | None = None,
    min_length: int = 16,
    max_examples: int = 1000,
    max_example_length: int = 512,
    significance: float = 0.01,
    max_false_positive_rate: float = 0.002,
    min_log_odds: float = 10.0,
) -> FormatModel:
    """Infer an automaton for each kind of labelled credential and calibrate its threshold.

    Positive examples are the fixed-pattern matches in `docs`, labelled by pattern, plus any
    `credentials`. Negative examples come from `generate_benign_tokens`, plus any `benign_tokens`.
    Both optional tables have `kind` and `value` columns; rows with a null, or with characters other
    than ASCII letters, digits and `+/_.=-`, are ignored. For each class, at most `max_examples`
    distinct values of up to `max_example_length` characters are sampled by hash, evenly across
    kinds.

    Each threshold accepts at most `max_false_positive_rate` of each benign kind and is never below
    `min_log_odds` (natural logarithm).
    """

    def sample_examples(labelled_df: DataFrame) -> dict[str, list[str]]:
        is_valid = F.col("value").rlike(rf"\A{_TOKEN_CHAR}{{1,{max_example_length}}}\z")
        return _stratified_sample(
            labelled_df.select("kind", "value").filter(is_valid).dropna(), max_examples
        )

    positives_df = _extract_pattern_matches(docs)
    if credentials is not None:
        positives_df = positives_df.union(credentials.select("kind", "value"))
    negatives = list(generate_benign_tokens().values())
    if benign_tokens is not None:
        negatives += sample_examples(benign_tokens).values()
    background = fit_char_class_markov_chain(chain.from_iterable(negatives))

    def compute_threshold(automaton: Automaton, tokens: list[str]) -> float:
        scores = sorted(
            automaton.log_likelihood(t) - background.log_likelihood(t) for t in tokens
        )
        return scores[-1 - int(max_false_positive_rate * len(tokens))]

    learned_formats = []
    for kind, values in sorted(sample_examples(positives_df).items()):
        automaton = infer_automaton(values, significance)
        max_threshold = max(
            compute_threshold(automaton, tokens) for tokens in negatives
        )
        learned_formats.append(
            CredentialFormat(kind, automaton, max(max_threshold, min_log_odds))
        )
    return FormatModel(learned_formats, background, min_length)


def find_secrets(docs: DataFrame, model: FormatModel) -> DataFrame:
    """Add or replace the `secrets` column, an array of structs with the fields of `Secret`.

    Secrets are ordered by start, then by kind: `assign`, `access`, `hex`, `learned`. Spans of
    different kinds may overlap, and pattern matches are always kept. A token they do not cover is
    reported as `learned` if it matches a format; otherwise, any of its dot-separated parts that
    match are reported. Null and empty texts have no secrets, very long texts are scanned in full,
    duplicate rows get identical results, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    secrets = apply_scalar_udf(
        lambda t: _scan_text(t, broadcast_model.value),
        _SECRETS_SCHEMA,
        F.make_valid_utf8(text_or_empty()),
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame, model: FormatModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each merged `find_secrets` span in `text` with `placeholder`. Nulls are preserved."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def redact(text: str) -> str:
        spans = merge_spans(
            (secret.start, secret.stop)
            for secret in _scan_text(text, broadcast_model.value)
        )
        return placeholder.join(outside(text, spans))

    redacted_text = apply_scalar_udf(
        redact, "string", F.make_valid_utf8(text_or_empty())
    )
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted_text))


def _extract_pattern_matches(docs: DataFrame) -> DataFrame:
    matches_by_kind = to_struct_array(
        {
            "kind": kind,
            "least": min_length,
            "found": F.regexp_extract_all("text", F.lit(regex.pattern)),
        }
        for kind, (regex, min_length) in _PATTERNS.items()
    )
    matches = docs.select(F.inline(matches_by_kind)).withColumn(
        "value", F.explode("found")
    )
    return matches.filter(F.length("value") >= F.col("least")).select("kind", "value")


def _stratified_sample(
    labelled_df: DataFrame, sample_size: int
) -> dict[str, list[str]]:
    """Sample distinct values by hash. A hash scaled by its kind's count estimates its rank in that kind."""
    distinct_df = materialize(labelled_df.distinct())
    with_counts = skew_aware_join(
        distinct_df, distinct_df.groupBy("kind").count(), ["kind"], spread_by="value"
    )
    rank = F.shiftrightunsigned(F.xxhash64("value"), 1).cast("double") * F.col("count")
    examples = defaultdict(list)
    for kind, value, _ in with_counts.orderBy(rank, "kind", "value").take(sample_size):
        examples[kind].append(value)
    release(distinct_df)
    return examples


def _find_pattern_secrets(text: str, model: FormatModel) -> list[Secret]:
    return [
        Secret(kind, *match.span(1), *model.best(match[1]), match.start())
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]


def _find_learned_secrets(
    tokens: Iterable[re.Match], covered_spans: list[tuple[int, int]], model: FormatModel
) -> Iterator[Secret]:
    """Score long tokens not fully covered by a span, falling back to their dot-separated parts."""
    for token in tokens:
        start, stop = token.span()
        span_index = bisect_right(covered_spans, (start, math.inf)) - 1
        if stop - start < model.min_length or (
            span_index >= 0 and covered_spans[span_index][1] >= stop
        ):
            continue
        name, log_odds = model.best(token[0])
        if name is not None:
            yield Secret(LEARNED_KIND, start, stop, name, log_odds, start)
        elif not _TOKEN_PART.fullmatch(token[0]):
            yield from _find_learned_secrets(
                _TOKEN_PART.finditer(token.string, start, stop), covered_spans, model
            )


def _scan_text(text: str, model: FormatModel) -> list[Secret]:
    secrets = _find_pattern_secrets(text, model)
    runs = re.finditer(f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{{model.min_length},}}", text)
    tokens = (token for run in runs for token in _TOKEN.finditer(text, *run.span()))
    secrets += _find_learned_secrets(
        tokens, merge_spans((secret.start, secret.stop) for secret in secrets), model
    )
    return sorted(secrets, key=lambda secret: secret.start)
