"""Test secret scan patterns against Python's `re`, and the model on unseen tokens. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from itertools import pairwise

import pytest

from tallymill.llm import jobs, secret_scan
from tests.llm.corpus import (
    add_clashing_columns,
    create_documents_df,
    create_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def pattern_spans(text, whole_matches=False):
    spans = sorted(
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in spans]


@pytest.fixture(scope="module")
def scan(spark, small_dir):
    model = secret_scan.fit(
        secret_scan.generate_labelled_samples(
            jobs.read_table(spark, small_dir, "documents")
        )
    )

    def collect_spans(docs, **options):
        rows = (
            secret_scan.find_secrets(docs, model, **options)
            .toArrow()
            .sort_by("doc_id")
            .to_pylist()
        )
        return [[tuple(span.values()) for span in row["spans"]] for row in rows]

    return collect_spans


def test_sample_data_matches_regex_spans_without_false_positives(spark, medium_dir):
    expected = []
    for row in read_sample_rows(medium_dir, "documents"):
        spans = pattern_spans(row["text"], whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(jobs.secret_spans(spark, medium_dir)) == sorted(expected)


def test_job_includes_variable_name_in_assignment_span(spark, tmp_path):
    text = f"é token = '{'0a' * 12}' secret=short API_KEY:AKIA{'Z7' * 8}"
    create_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialized_spans = "assign:2:35,hex:11:35,assign:50:78,access:58:78"
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert collect_sorted_rows(jobs.secret_spans(spark, str(tmp_path))) == [
        (1, 2, 1, 1, digest, serialized_spans)
    ]


def test_random_fragments_match_regex_spans(spark, scan):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "paſſwd",
        "secret=",
        " = ",
        ":'",
        '"',
        "AKIA",
        "AB12CD34",
        "0123456789ab",
        "é😀",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1500)]
    texts.append("secret: token = abcdefg")
    result = scan(create_documents_df(spark, enumerate(texts)))
    assert [
        [span for span in spans if span[0] != "random"] for spans in result
    ] == list(map(pattern_spans, texts))
    assert {span[0] for spans in result for span in spans} == {*PATTERNS, "random"}


def test_flags_unseen_keys_but_not_unseen_identifiers(spark, scan):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(500)
    ]
    identifiers = """
        AbstractSingletonProxyFactoryBean getElementsByTagNameNS MAXIMUM_ALLOWED_RETRIES_PER_HOST internationalization
        org/example/billing/InvoiceRenderer x86_64-unknown-linux-gnu 4000123456789010 2024-01-15_quarterly_report_v2
        XMLHttpRequestEventTarget test_parses_utf8_with_bom -------------------- Donaudampfschifffahrtsgesellschaft
    """.split()
    result = scan(
        create_documents_df(
            spark, enumerate(f"é {token}." for token in keys + identifiers)
        )
    )
    assert sum(
        spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, result)
    ) >= 0.97 * len(keys)
    assert [
        token for token, spans in zip(identifiers, result[len(keys) :]) if spans
    ] == []


def generate_fake_keys(length):
    rng = random.Random(length)
    return [
        "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        for _ in range(300)
    ]


def test_detects_keys_embedded_in_url_paths(spark, scan):
    keys = generate_fake_keys(24)
    prefix = "é https://example.com/account/password/reset/"
    standalone_spans = scan(create_documents_df(spark, enumerate(keys)))
    path_spans = scan(
        create_documents_df(
            spark, enumerate(f"{prefix}{key}/confirm-request now" for key in keys)
        )
    )
    covered = [
        any(start <= len(prefix) <= end - 24 for _, start, end in spans)
        for spans in path_spans
    ]
    assert [
        key
        for key, spans, is_covered in zip(keys, standalone_spans, covered)
        if spans and not is_covered
    ] == []
    assert [("random", len(prefix), len(prefix) + 24)] in path_spans


def test_scores_short_keys_only_at_or_above_min_length(spark, scan):
    docs = create_documents_df(spark, enumerate(generate_fake_keys(12)))
    assert scan(docs).count([("random", 0, 12)]) >= 0.75 * 300
    assert not any(scan(docs, min_length=13))


def test_training_labels_determine_detected_secrets(spark):
    samples = [
        ("abab" * 9, True),
        ("cdcd" * 9, False),
        (None, True),
        ("", False),
        ("cdcd" * 99, None),
    ]
    model = secret_scan.fit(
        create_df(spark, "sample string, is_secret boolean", samples)
    )
    result = secret_scan.find_secrets(
        create_documents_df(spark, [(1, f"{'cd' * 10} {'ab' * 10}")]), model
    )
    assert [tuple(span) for span in result.first()["spans"]] == [("random", 21, 41)]


def test_handles_edge_case_rows(spark, scan):
    long_text = f"{generate_text(1, 200_000)} {'token=made-up ' * 30_000}"
    hex_assignment = f"token={'0a' * 12}"
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, hex_assignment),
        (3, hex_assignment),
        (4, long_text),
        (None, "passwd:made-up"),
    ]
    tied_spans = [("assign", 6, 30), ("hex", 6, 30)]
    assert scan(add_clashing_columns(create_documents_df(spark, edge_case_rows))) == [
        [],
        [],
        tied_spans,
        tied_spans,
        pattern_spans(long_text),
        [("assign", 7, 14)],
    ]


def test_empty_input_returns_no_rows_and_scan_avoids_shuffle(spark, small_dir, capsys):
    empty_df = create_documents_df(spark, [])
    model = secret_scan.fit(secret_scan.generate_labelled_samples(empty_df))
    assert secret_scan.find_secrets(empty_df, model).isEmpty()
    secret_scan.find_secrets(
        jobs.read_table(spark, small_dir, "documents"), model
    ).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)


def reference_markov_model(samples):
    """Return a character transition probability function fitted on `samples`, with '' as the start state."""
    char_classes = (
        "",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    )
    bigrams = [pair for sample in samples for pair in pairwise(["", *sample])]

    def get_char_class(char):
        return next(char_class for char_class in char_classes if char in char_class)

    def transition_probability(prev_char, char):
        next_classes = [
            get_char_class(second)
            for first, second in bigrams
            if get_char_class(first) == get_char_class(prev_char)
        ]
        backoff_prob = (
            (next_classes.count(get_char_class(char)) + 1)
            / (len(next_classes) + len(char_classes))
            / len(get_char_class(char))
        )
        next_chars = [second for first, second in bigrams if first == prev_char]
        return (
            0.7 * (next_chars.count(char) + backoff_prob) / (len(next_chars) + 1)
            + 0.3 * backoff_prob
        )

    return transition_probability


def test_scores_match_log_likelihood_ratios_of_reference_markov_models(spark):
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=20))
        for _ in range(60)
    ]
    identifiers = [
        generate_text(seed, 3).title().replace(" ", rng.choice(["", "_"]))
        for seed in range(60)
    ]
    labelled = [(key, True) for key in keys[10:]] + [
        (identifier, False) for identifier in identifiers[10:]
    ]
    model = secret_scan.fit(
        create_df(spark, "sample string, is_secret boolean", labelled)
    )
    secret_prob = reference_markov_model(keys[10:])
    non_secret_prob = reference_markov_model(identifiers[10:])

    tokens = create_df(
        spark, "token string", [(token,) for token in keys[:10] + identifiers[:10]]
    )
    for token, score in collect_sorted_rows(
        tokens.selectExpr("token", model.score("token"))
    ):
        log_ratio = sum(
            math.log(secret_prob(*pair) / non_secret_prob(*pair))
            for pair in pairwise(["", *token])
        )
        assert score == pytest.approx(log_ratio, abs=0.005 * len(token))
