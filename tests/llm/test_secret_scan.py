"""Tests for secret patterns and learned formats. All credentials in this file are fake."""

import math
import random
import re
import string
import uuid
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tickmark.llm.automata import infer_automaton
from tickmark.llm.queries import document_secrets
from tickmark.llm.secret_scan import (
    FormatModel,
    find_secrets,
    learn_formats,
    redact_secrets,
)
from tickmark.llm.tables import read_table

ALPHANUMERIC = string.ascii_letters + string.digits
URL_SAFE = ALPHANUMERIC + "-_"

# Each format is a list of parts: a literal string or an (alphabet, min length, max length) tuple.
FORMATS = {
    "deploy": ["dpl_", (ALPHANUMERIC, 30, 30)],
    "cloud": ["ZQID", (string.ascii_uppercase + string.digits, 16, 16)],
    "session": [("0123456789abcdef", 20, 20)],
    "dotted": ["QZ.", (URL_SAFE, 22, 22), ".", (URL_SAFE, 43, 43)],
    "signed": [
        "eyJ",
        (URL_SAFE, 17, 33),
        ".eyJ",
        (URL_SAFE, 30, 150),
        ".",
        (URL_SAFE, 43, 43),
    ],
    "padded": [(ALPHANUMERIC + "+/", 22, 22), "=="],
}


def generate_fake_secret(kind: str, seed: int) -> str:
    rng = random.Random(f"{kind} {seed}")

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    return "".join(
        part if isinstance(part, str) else random_string(*part)
        for part in FORMATS[kind]
    )


def generate_uuids(count: int) -> list[str]:
    return [
        str(uuid.UUID(bytes=random.Random(n).randbytes(16), version=4))
        for n in range(count)
    ]


def labelled(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "kind string, value string").coalesce(1)


def collect_secrets(spark, texts: list[str], formats: FormatModel) -> list[list]:
    return [
        row.secrets for row in find_secrets(documents(spark, texts), formats).collect()
    ]


@pytest.fixture(scope="module")
def formats(spark) -> FormatModel:
    rows = [
        (kind, generate_fake_secret(kind, seed))
        for kind in FORMATS
        for seed in range(200)
    ]
    rows += [(None, "nameless"), ("cloud", None), ("cloud", "not one token")]
    return learn_formats(documents(spark, []), labelled(spark, rows))


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    keywords = "(password|passwd|secret|token|api_?key)"
    assign_pattern = re.compile(
        rf"""{keywords}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
    )
    spans = [
        ("assign", *m.span()) for m in assign_pattern.finditer(text) if len(m[2]) > 5
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 19
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_preserves_prefix_and_fixed_length():
    automaton = infer_automaton(
        (generate_fake_secret("deploy", seed) for seed in range(300)), 0.01
    )
    assert len(automaton.moves) == 35
    for transitions in automaton.moves:
        assert sum(
            math.exp(log_prob) for _, log_prob in transitions.values()
        ) == pytest.approx(1)
    held_out = generate_fake_secret("deploy", 999)
    for malformed in (
        "lpd_" + held_out[4:],
        held_out + "a",
        held_out[:20] + "." + held_out[21:],
    ):
        assert (
            automaton.log_likelihood(held_out) > automaton.log_likelihood(malformed) + 8
        )
    assert (
        automaton.log_likelihood(held_out) > automaton.log_likelihood(held_out[:-1]) + 8
    )


def test_state_merging_creates_loops_for_variable_length_parts():
    examples = [generate_fake_secret("signed", seed) for seed in range(300)]
    automaton = infer_automaton(examples, 0.01)
    assert 43 < len(automaton.moves) < max(map(len, examples))


def test_detects_held_out_credentials_and_ignores_benign_tokens(spark, formats):
    for kind in FORMATS:
        values = [generate_fake_secret(kind, seed) for seed in range(1000, 1200)]
        actual = collect_secrets(spark, [f"see={value}." for value in values], formats)
        expected = [[("learned", 4, 4 + len(value), kind)] for value in values]
        detected = [
            [secret[:4] for secret in secrets] == spans
            for secrets, spans in zip(actual, expected)
        ]
        assert sum(detected) >= 0.95 * len(values), kind
    benign = [prose(seed, 5).replace(" ", "").capitalize() for seed in range(500)]
    benign += [
        "internationalisation",
        "12345678901234567890",
        "state-of-the-art-methods",
    ]
    benign += [
        "org.apache.spark.sql.SparkSession",
        "docs.example.org/en/v3.12/index.html",
    ]
    assert not any(collect_secrets(spark, benign + generate_uuids(1_000), formats))


def test_formats_learned_from_corpus_flag_under_one_percent_of_uuids(spark, sample_dir):
    formats = learn_formats(read_table(spark, sample_dir, "documents"))
    assert sum(map(bool, collect_secrets(spark, generate_uuids(2_000), formats))) < 20


def test_negative_examples_raise_the_threshold(spark):
    sessions = [generate_fake_secret("session", seed) for seed in range(700)]
    empty_docs = documents(spark, [])
    positives = labelled(spark, [("key", s) for s in sessions[:100]])
    negatives = labelled(spark, [("build", s) for s in sessions[100:500]])
    assert (
        sum(
            map(
                bool,
                collect_secrets(
                    spark, sessions[500:], learn_formats(empty_docs, positives)
                ),
            )
        )
        > 190
    )
    assert (
        sum(
            map(
                bool,
                collect_secrets(
                    spark,
                    sessions[500:],
                    learn_formats(empty_docs, positives, negatives),
                ),
            )
        )
        < 5
    )


def test_learned_spans_match_reference_scorer(spark, formats):
    def log_likelihood(automaton, value: str) -> float:
        state, log_probs = 0, []
        for symbol in value + "$":
            state, log_prob = automaton.moves[state][symbol]
            log_probs.append(log_prob)
        return math.fsum(log_probs)

    def is_accepted(value: str) -> bool:
        baseline = log_likelihood(formats.harmless, value)
        matches = (
            log_likelihood(model, value) - baseline > threshold
            for _, model, threshold in formats.learned
        )
        return len(value) >= 16 and any(matches)

    rng, text, expected = random.Random(0), "", []
    for seed in range(2_000, 2_600):
        value = generate_fake_secret(rng.choice(list(FORMATS)), seed)
        value = rng.choice(
            [value, f"host.{value}", value[1:], value.swapcase(), prose(seed, 1)]
        )
        text += rng.choice([" ", ". ", " é=", "\n..."])
        parts = (
            [value]
            if is_accepted(value)
            else filter(is_accepted, value.strip("=").split("."))
        )
        expected += [
            (start := len(text) + value.index(part), start + len(part))
            for part in parts
        ]
        text += value
    [actual] = collect_secrets(spark, [text], formats)
    assert len(expected) > 200 and [secret[1:3] for secret in actual] == expected


def test_pattern_boundary_cases(spark):
    cases = {
        "😀 PassWord = 'abcdef' token: abcde": [("assign", 14, 20)],
        "ſecret=abcdefgh to\N{KELVIN SIGN}en=abcdefgh": [],
        "token=token :abcdefgh": [],
        f"AKIA{'X' * 15} AKIA{'X' * 16}": [("access", 20, 40)],
        f"{'a' * 23} {'a' * 24}": [("hex", 24, 48)],
        f'"api_key": "{"0f" * 12}"': [("assign", 12, 36), ("hex", 12, 36)],
        "": [],
        None: [],
    }
    docs = documents(spark, list(cases))
    rows = find_secrets(docs, learn_formats(docs.limit(0))).orderBy("doc_id").collect()
    assert [[secret[:3] for secret in row.secrets] for row in rows] == list(
        cases.values()
    )


def test_redaction_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (None, f"token={'0f' * 12}!"),
        *[(1, "passwd: hunter22")] * 2,
        (2, None),
        (3, ""),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (4, f"{long_text} {'ab' * 50_000}")])
    )
    formats = learn_formats(docs)
    redacted = redact_secrets(docs, formats, placeholder="#")
    expected = ["token=#!", "passwd: #", "passwd: #", None, "", f"{long_text} #"]
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == expected
    assert preserves_clashing_columns(redacted)
    assert redact_secrets(docs.limit(0), formats).collect() == []


def test_query_includes_all_reference_pattern_spans(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = document_secrets(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        expected_spans = [f"{kind}:{start}:{stop}" for kind, start, stop in spans]
        kinds = [kind for kind, _, _ in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(row.spans.split(","))


def test_query_lists_full_matches_ordered_by_start_offset(spark, tmp_path):
    cases = {
        "😀 PassWord = 'abcdef' token: abcde": (1, 0, 0, "assign:2:20"),
        f'"api_key": "{"0f" * 12}"': (1, 0, 1, "assign:1:36,hex:12:36"),
        f"secret=AKIA{'7' * 24}": (1, 1, 1, "assign:0:35,access:7:35,hex:11:35"),
        f"{'0' * 23}apikey=hunter": (1, 0, 1, "hex:0:24,assign:23:36"),
        "token=token :abcdefgh": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (*counts, expected_spans) in zip(rows, cases.values(), strict=True):
        assert row[1:5] == (*counts, sha256(expected_spans.encode()).hexdigest())
        assert [
            span for span in row.spans.split(",") if "learned" not in span
        ] == expected_spans.split(",")
