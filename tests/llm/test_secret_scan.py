"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from fundwright.llm import queries, secret_scan
from fundwright.llm.secret_scan import (
    NoveltyRule,
    SecretScanner,
    redact_secrets,
    with_secrets,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    physical_plan,
    generate_text,
    records,
)

SCANNER = SecretScanner()
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "to\u212aen",
    "AKIA",
    "ABCD1234",
    "abcdef012345",
    "🙂",
    *"=: \"'\n_é",
]


def random_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_secrets_with_regex(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(text: str, scanner: SecretScanner = SCANNER) -> list:
    return [
        span
        for *_, spans in scanner.scan(pa.array([text], pa.binary()))
        for span in spans
    ]


def novel(text: str, scanner: SecretScanner = SCANNER) -> list[str]:
    return [
        text[span.start : span.end]
        for span in scan_secret_spans(text, scanner)
        if span.kind == "novel"
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=25).map("".join))
def test_pattern_findings_match_reference_regexes(text):
    assert [
        span[:3] for span in scan_secret_spans(text) if span.kind != "novel"
    ] == find_secrets_with_regex(text)


def test_assignment_starting_inside_short_value_is_not_matched():
    assert scan_secret_spans("token=token: abcdefgh") == []


@pytest.mark.parametrize(
    "line",
    [
        "Authorization: Bearer {}",
        'signing_key = "{}"',
        "the password is {}, she said",
        "postgres://app:{}@db.example.org/main",
        "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----",
    ],
)
def test_random_strings_in_sensitive_contexts_are_reported(line):
    for seed in range(30):
        key = random_key(seed, 24 + seed)
        assert novel(
            f"{generate_text(seed, 5 * seed)}\n{line.format(key)}\n{generate_text(-seed, seed)}"
        ) == [key]


def test_random_string_without_context_is_reported_only_with_known_prefix():
    assert novel(f"see ghp_{random_key(1)} and {random_key(2)}") == [
        f"ghp_{random_key(1)}"
    ]


@pytest.mark.parametrize(
    "value",
    [
        "YOUR_API_KEY_HERE",
        "getDefaultAccessToken",
        "settings.DATABASE_PASSWORD",
        "x" * 30,
        "user_session_identifier",
    ],
)
def test_identifiers_and_placeholders_are_not_reported(value):
    assert (
        novel(f"key = {value}") == novel(f"{generate_text(1, 200)} key = {value}") == []
    )


def test_identifiers_from_surrounding_code_or_dictionary_are_not_reported():
    line = "key = QzxvjwKfygbpZvwqxj"
    assert novel(line) == ["QzxvjwKfygbpZvwqxj"]
    assert novel(f"class QzxvjwKfygbp: pass\nclass KfygbpZvwqxj: pass\n{line}") == []
    assert (
        novel(
            line, SecretScanner(NoveltyRule(identifiers=["qzxvjw", "kfygbp", "zvwqxj"]))
        )
        == []
    )


def test_repeated_secret_is_reported_at_every_occurrence():
    assert novel(f"key: {random_key(3)}\n" * 40) == [random_key(3)] * 40


def test_redaction_preserves_edge_case_rows_and_changes_only_secrets(spark):
    long_text = generate_text(5, 20_000)
    text_with_secrets = f'🙂 token = "{"0a1b" * 8}" {long_text} Bearer {random_key(4)}.'
    docs = documents(spark, [*edge_case_texts(), (7, text_with_secrets)])
    scanned_df = with_secrets(docs)
    redacted_df = redact_secrets(docs)
    assert (
        scanned_df.columns == redacted_df.columns == docs.columns
        and "Exchange" not in physical_plan(scanned_df)
    )
    kinds = [[span["kind"] for span in row["secrets"]] for row in records(scanned_df)]
    assert kinds == [[]] * len(edge_case_texts()) + [["assign", "hex", "novel"]]
    redacted_text = f'🙂 token = "[REDACTED]" {long_text} Bearer [REDACTED].'
    assert [(row["doc_id"], row["text"]) for row in records(redacted_df)] == [
        *edge_case_texts(),
        (7, redacted_text),
    ]
    assert scan_secret_spans(redacted_text) == []
    assert with_secrets(redact_secrets(documents(spark, []))).collect() == []


def test_redacts_credentials_but_not_code_words_or_checksums(spark):
    digest = hashlib.sha1(b"made up").hexdigest()
    access_key = "AKIA" + "Q7" * 8
    benign_texts = [
        "token = tokenizer.next_token()",
        "password: required",
        f"commit {digest}",
    ]
    benign_texts += ["3.14159265358979323846264338327950288"]
    secret_by_template = {
        "api_key: {}": digest,
        "the signing key is {}": digest,
        "passwd={}": "qZxvKjwRfy",
        "id {}": access_key,
    }
    docs = documents(
        spark,
        enumerate(
            [
                *benign_texts,
                *(
                    template.format(secret)
                    for template, secret in secret_by_template.items()
                ),
            ]
        ),
    )
    expected = [
        *benign_texts,
        *(template.format("[REDACTED]") for template in secret_by_template),
    ]
    assert [row["text"] for row in records(redact_secrets(docs))] == expected


def test_pattern_findings_skip_novelty_scoring(monkeypatch):
    monkeypatch.delattr(SecretScanner, "novelty")
    assert (
        len(
            scan_secret_spans(
                "\n".join(hashlib.md5(bytes(n)).hexdigest() for n in range(50))
            )
        )
        == 50
    )


def test_summary_query_reports_candidates_with_high_reference_novelty(spark, tmp_path):
    words = secret_scan.IDENTIFIER_WORDS
    rng = random.Random(0)
    rows = []
    expected = []
    dictionary_text = " ".join(
        [
            "_".join(words).upper(),
            "".join(map(str.capitalize, words)),
            "-".join(words),
            "_".join(words),
        ]
    )

    def compressed_size(text: str) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_text.encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            level=15, dict_data=dictionary, write_content_size=False
        )
        return len(
            compressor.compress(secret_scan._PREAMBLE + text.encode() + b"\n" * 16)
        )

    for n in range(120):
        value = "_".join([*rng.choices(words[:150], k=3), random_key(n, n // 3 + 4)])
        before = f"{generate_text(n, 40)}\nAuthorization: Bearer "
        after = f"\n{generate_text(-n, 30)}"
        novelty = (
            compressed_size(after + before + value) - compressed_size(after + before)
        ) / len(value)
        rows.append((n, before + value + after))
        expected.append(
            (n, f"novel:{len(before)}:{len(before + value)}" * (novelty >= 0.7))
        )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert 20 < sum(bool(spans) for _, spans in expected) < 100
    assert (
        sorted(
            queries.summarize_secrets(spark, str(tmp_path))
            .select("doc_id", "spans")
            .collect()
        )
        == expected
    )


def test_summary_query_counts_and_hashes_pattern_findings(spark, data_dir):
    expected = []
    for doc in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist():
        spans = find_secrets_with_regex(doc["text"])
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert sorted(
        queries.summarize_secrets(spark, str(data_dir / "sf0.01")).collect()
    ) == sorted(expected)
