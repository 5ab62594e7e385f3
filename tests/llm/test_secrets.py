"""Tests for secret detection, using Python regular expressions as the reference. All credentials are synthetic."""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import pyspark
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text, table, words
from tideline.llm import reports, secrets

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token",
    "API_KEY",
    "PassWd",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "😀",
    "é",
    "AKIA",
    "EXAMPLE0",
    "0123456789ab",
    "x",
]


def find_expected_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    matches = [
        (match.start(0 if whole_matches else group), rank, match.end(group), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark, [None, "", *(generate_text(seed, 300) for seed in range(30))]
    )
    return secrets.train_markov_model(secrets.bootstrap_samples(corpus_df))


def test_rule_spans_match_python_regex(spark, model):
    texts = [
        "".join(Random(seed).choices(FRAGMENTS, [1] * 10 + [3, 6, 6, 1], k=40))
        for seed in range(150)
    ]
    texts += [
        None,
        "",
        "token=token = abcdefgh",
        f"secret={'a' * 24}",
        f"secret={'a' * 24}",
        "😀 token=abcdef " * 3000,
    ]
    for row in secrets.with_secrets(
        documents(spark, texts).withColumnRenamed("row", "secrets"), model
    ).collect():
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == find_expected_spans(row.text)


def test_report_counts_and_hashes_whole_matches(spark, tmp_path):
    texts = [
        f'😀 Token = "{"a1" * 12}"',
        "secret: Zq8xK2mP9vLw4RtY7nBc1Xj5",
        "passwd=short",
        None,
        "",
        generate_text(0, 3000),
    ]
    texts += [
        "".join(Random(seed).choices(FRAGMENTS, [1] * 10 + [3, 6, 6, 1], k=40))
        for seed in range(150)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(reports.secret_spans(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows[:5]] == [
        "assign:2:35,hex:11:35",
        "assign:0:32",
        "",
        "",
        "",
    ]
    for text, row in zip(texts, rows, strict=True):
        spans = find_expected_spans(text, whole_matches=True)
        counts = Counter(kind for _, _, kind in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            counts[kind] for kind in PATTERNS
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()


def test_markov_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    keys = [
        "".join(Random(seed).choices(string.ascii_letters + string.digits, k=32))
        for seed in range(100)
    ]
    naming_styles = [
        "_".join,
        "-".join,
        "/".join,
        lambda parts: "".join(map(str.title, parts)),
    ]
    identifiers = [
        naming_styles[seed % 4](words(1000 + seed, 6)) for seed in range(100)
    ] + ["1234567890" * 2]
    rows = secrets.with_secrets(
        documents(spark, [f"use {value} here" for value in keys + identifiers]), model
    ).collect()
    assert sum(row.secrets == [(4, 36, "random")] for row in rows[:100]) >= 97
    assert not any(row.secrets for row in rows[100:])


@pytest.fixture(scope="module")
def real_names() -> list[str]:
    """Return PySpark function and class names that are at least 20 characters long."""
    sources = (
        path.read_text(encoding="utf-8")
        for path in Path(pyspark.__file__).parent.rglob("*.py")
    )
    return sorted(
        {
            name
            for source in sources
            for name in re.findall(r"(?:def|class) (\w{20,})", source)
        }
    )


def generate_random_keys(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    alphabets = [string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase]
    return [
        "".join(rng.choices(alphabets[i % 3] + string.digits, k=rng.randint(20, 40)))
        for i in range(count)
    ]


def test_flags_random_keys_but_not_real_identifiers(spark, model, real_names):
    def compute_flag_rate(values: list[str]) -> float:
        return secrets.with_secrets(documents(spark, values), model).where(
            "size(secrets) > 0"
        ).count() / len(values)

    assert (
        compute_flag_rate(real_names) < 0.02
        and compute_flag_rate(generate_random_keys(0, 300)) > 0.95
    )


def test_log_likelihood_ratios_match_python_reference(spark, real_names):
    samples = [(name, False) for name in real_names[:80]] + [
        (key, True) for key in generate_random_keys(1, 80)
    ]
    transition_counts = Counter(
        (label, *bigram) for value, label in samples for bigram in pairwise(f" {value}")
    )
    outgoing_counts = Counter(
        transition[:2] for transition in transition_counts.elements()
    )

    def log_likelihood(value: str, label: bool) -> float:
        probabilities = (
            (transition_counts[label, *bigram] + 1)
            / (outgoing_counts[label, bigram[0]] + 67)
            for bigram in pairwise(f" {value}")
        )
        return sum(map(math.log, probabilities))

    trained_model = secrets.train_markov_model(
        table(spark, samples, "value string, is_random boolean"), smoothing=1
    )
    values = ["", *real_names[-20:], *generate_random_keys(2, 20)]
    ratios = (
        documents(spark, values)
        .select("text", trained_model.log_likelihood_ratio(F.col("text")))
        .collect()
    )
    expected = {
        value: log_likelihood(value, True) - log_likelihood(value, False)
        for value in values
    }
    assert dict(ratios) == pytest.approx(expected, abs=0.01)


def test_report_trains_and_calibrates_on_samples_table(spark, tmp_path, real_names):
    samples = [(name, False) for name in real_names[::2]] + [
        (key, True) for key in generate_random_keys(3, 2000)
    ]
    table(spark, samples, "value string, is_random boolean").write.parquet(
        f"{tmp_path}/samples"
    )
    documents(spark, generate_random_keys(4, 100) + real_names[1::2]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flagged_rows = (
        reports.secret_spans(spark, str(tmp_path), f"{tmp_path}/samples")
        .where("spans != ''")
        .collect()
    )
    true_positives = sum(row.doc_id < 100 for row in flagged_rows)
    assert true_positives >= 95 and len(flagged_rows) - true_positives < 0.02 * len(
        real_names[1::2]
    )


def test_redaction_covers_overlapping_spans(spark, model):
    docs_df = documents(
        spark, [f"😀 token={'a1' * 12}xyz and passwd: abcdef", "clean", None]
    )
    redacted_rows = (
        secrets.with_secrets(docs_df, model).select(secrets.redact_secrets()).collect()
    )
    assert redacted_rows == [
        (f"😀 token={'*' * 27} and passwd: ******",),
        ("clean",),
        (None,),
    ]


def test_model_flags_nothing_without_samples_of_both_classes(spark):
    empty_model = secrets.train_markov_model(
        secrets.bootstrap_samples(documents(spark, []))
    )
    single_class_df = table(
        spark, [("a", True), (None, False)], "value string, is_random boolean"
    )
    assert empty_model == secrets.train_markov_model(single_class_df)
    assert (
        secrets.with_secrets(documents(spark, ["Zq8xK2mP9vLw4RtY7nBc1"]), empty_model)
        .first()
        .secrets
        == []
    )
    assert secrets.with_secrets(documents(spark, []), empty_model).collect() == []
