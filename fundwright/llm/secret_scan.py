"""Detect credentials using fixed patterns and a compression-based novelty score.

Three regular expressions match the common formats. In addition, any long string in a sensitive context
is a candidate. Its novelty is the number of bytes per character that it adds to the compressed size of
the surrounding text, using a compression dictionary of common identifiers. Names, placeholders and words
from the document compress well. A generated key matches neither the text nor the dictionary and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr
from pyspark.sql.pandas.types import from_arrow_type

from fundwright.llm.batches import decode_utf8
from fundwright.llm.columns import TEXT_BYTES

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

# Words commonly used in code and configuration identifiers, followed by typical placeholder values.
IDENTIFIER_WORDS = tuple("""
    access account address admin api application argument array authentication authorization backend base bearer
    bucket buffer builder cache callback certificate change changeme class client cloud cluster code column
    config configuration connection container content context controller cookie count create credential current
    custom data database decode default delete deploy description development directory document domain dummy
    element email empty enabled encode encryption endpoint entry environment error event example expiration
    factory field file filter format from function generate generator get global group handler hash header here
    host identifier index input insert instance internal item key length library list load local location login
    manager master message method model module name network number object option output parameter parser password
    path placeholder primary private process production profile project property provider public query random
    read redacted reference refresh region remote replace repository request required reset resource response
    result sample schema secret secure security server service session set settings signature signing source
    staging state storage store string system table temporary test token type undefined update user username
    validate value variable vault version write
    your api key here  your secret key goes here  insert your access token here  replace with your password
    0123456789  abcdefghijklmnopqrstuvwxyz
    """.split())

# Maps each kind to (pattern, minimum secret length). The pattern's last group captures the secret.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            re.A,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]{16,})"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Sensitive contexts, each capturing the candidate in its group: after a secret-related keyword, with a
# well-known key prefix, as the password in a URL, and as the body of a private key.
_SECRET_KEYWORDS = "key|secret|token|passw|passphrase|pwd|auth|bearer|basic|credential|signature|session|cookie|salt"
_KEYWORD_PREFIX = (
    rf"""(?i:{_SECRET_KEYWORDS})[\w-]{{0,24}}(?: is)?[\s"'`:=>(\[\],]{{1,8}}"""
)
_NAME_BEFORE = re.compile(rf"{_KEYWORD_PREFIX}\Z", re.A)
_NAME_REACH = 48
_CONTEXT_PATTERNS = tuple(
    re.compile(pattern, re.A)
    for pattern in (
        rf"{_KEYWORD_PREFIX}([\w+/~!@#$%^&*.-]{{15,}}[\w+/]=*)",
        r"\b((?:gh[opsu]_|github_pat_|glpat-|xox[abps]-|sk-|[rs]k_live_|AIza|ASIA|eyJ)[\w.-]{15,}\w)",
        r"://[\w.%-]{1,64}:([\w+~!$%^&*.=-]{12,})@",
        r"BEGIN [A-Z ]{0,12}PRIVATE KEY-----\s+([A-Za-z0-9+/=\r\n]{15,}[A-Za-z0-9+/=])",
    )
)
_COMBINED_PATTERN = "|".join(
    regex.pattern
    for regex in (*(pattern for pattern, _ in _PATTERNS.values()), *_CONTEXT_PATTERNS)
)

# Ordinary text prepended to the context, because the compressor would store a short input uncompressed.
# It also skips match finding in the last bytes of its input, so padding is appended after the candidate.
_PREAMBLE = b"""When a program starts, it reads its settings from the environment or from a file, and checks that
each of them holds a value of the expected type before any request is handled. Names are written in lower case with
underscores between their words, or in camel case; paths, addresses and other ordinary strings consist of much the
same letters as this paragraph does, which therefore teaches the coder how frequent they usually are."""
_TRAILER = b"\n" * 16

_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("value_start", pa.int64()),
            ("novelty", pa.float64()),
        ]
    )
)


class Span(NamedTuple):
    """A finding's code point offsets, end exclusive. The value begins at `value_start`; `novel` spans set `novelty`."""

    kind: str
    start: int
    end: int
    value_start: int
    novelty: float | None = None


@dataclass(frozen=True)
class NoveltyRule:
    """Reports candidates that add at least `min_novelty` bytes per character, given `context_chars` on each side."""

    min_novelty: float = 0.7
    context_chars: int = 512
    identifiers: Sequence[str] = IDENTIFIER_WORDS


class SecretScanner:
    """Scans texts for secrets, reusing one compressor."""

    def __init__(self, rule: NoveltyRule = NoveltyRule()):
        self._rule = rule
        words = rule.identifiers
        case_variants = (
            "_".join(words).upper(),
            "".join(map(str.capitalize, words)),
            "-".join(words),
            "_".join(words),
        )
        compression_dict = zstandard.ZstdCompressionDict(
            " ".join(case_variants).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=15, dict_data=compression_dict, write_content_size=False
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that `text[start:end]` adds to its context."""
        value = text[start:end]
        context_chars = self._rule.context_chars
        # Mask other occurrences first, or a repeated secret would compress well against its own copies.
        before = text[max(0, start - context_chars - len(value)) : start].replace(
            value, " " * len(value)
        )[-context_chars:]
        after = text[end : end + context_chars + len(value)].replace(
            value, " " * len(value)
        )[:context_chars]
        context = _PREAMBLE + (after + before).encode()
        compress = self._compressor.compress
        return (
            len(compress(context + value.encode() + _TRAILER))
            - len(compress(context + _TRAILER))
        ) / len(value)

    def spans(self, text: str) -> list[Span]:
        """Return all findings, sorted by start offset and then in the order of `KINDS`."""
        findings = [
            Span(kind, *match.span(), match.start(1))
            for kind, (pattern, min_length) in _PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        covered = bytearray(len(text))
        for span in findings:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for start, end in sorted(
            {
                match.span(1)
                for pattern in _CONTEXT_PATTERNS
                for match in pattern.finditer(text)
            }
        ):
            if (
                0 in covered[start:end]
                and (novelty := self.novelty(text, start, end))
                >= self._rule.min_novelty
            ):
                findings.append(Span("novel", start, end, start, novelty))
                covered[start:end] = b"\1" * (end - start)
        return sorted(findings, key=lambda span: (span.start, KINDS.index(span.kind)))

    def is_credential(self, text: str, span: Span) -> bool:
        """Return whether a finding is a likely credential rather than code, a common word or a checksum.

        A hexadecimal string must directly follow a secret-related keyword. An assigned value must not be a
        call or subscript, and must be quoted, contain a digit or meet the novelty threshold.
        """
        if span.kind == "hex":
            return bool(
                _NAME_BEFORE.search(text, max(span.start - _NAME_REACH, 0), span.start)
            )
        if span.kind != "assign":
            return True
        value = text[span.value_start : span.end]
        if text.startswith(("(", "["), span.end):
            return False
        if text[span.value_start - 1] in "'\"" or any(map(str.isdigit, value)):
            return True
        return self.novelty(text, span.value_start, span.end) >= self._rule.min_novelty

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield the index, text and findings for each of `texts` that passes a linear-time regex prefilter."""
        indices = pc.indices_nonzero(pc.match_substring_regex(texts, _COMBINED_PATTERN))
        for index, text in zip(indices.to_pylist(), decode_utf8(texts.take(indices))):
            yield index, text, self.spans(text)


def with_secrets(docs: DataFrame, rule: NoveltyRule = NoveltyRule()) -> DataFrame:
    """Add a `secrets` column with the `Span`s found in the full `text`, excluding the secret values.

    The kinds `assign` (a value assigned to a password, secret, token or API key), `access` (a cloud access
    key id) and `hex` (a long lowercase hexadecimal string) are always reported, as leftmost matches that
    don't overlap within a kind. `novel` adds incompressible candidates that these don't cover.

    Rows are scanned independently with no shuffle, so duplicate rows get the same findings. Null and empty
    texts have no findings, and scan time is linear in text length. Other columns pass through; an existing
    `secrets` column is replaced. Empty input produces empty output.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_secrets(texts: pa.Array) -> pa.Array:
        spans_by_index = {
            index: spans for index, _, spans in SecretScanner(rule).scan(texts)
        }
        return pa.array(
            [spans_by_index.get(index, []) for index in range(len(texts))], _SPANS_TYPE
        )

    return docs.withColumn("secrets", find_secrets(expr(TEXT_BYTES)))


def redact_secrets(
    docs: DataFrame,
    rule: NoveltyRule = NoveltyRule(),
    *,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each `with_secrets` finding that passes `SecretScanner.is_credential` with `placeholder`.

    Overlapping secrets are merged into one placeholder, and the name a secret was assigned to is preserved.
    All rows are kept, and texts without secrets, including null texts, are unchanged.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(rule)
        redacted_by_index = {}
        for index, text, spans in scanner.scan(texts):
            if secrets := [span for span in spans if scanner.is_credential(text, span)]:
                redacted_by_index[index] = _redact_spans(text, secrets, placeholder)
        return pa.array(map(redacted_by_index.get, range(len(texts))), pa.string())

    return docs.withColumn("text", coalesce(redact_texts(expr(TEXT_BYTES)), "text"))


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    segments, position = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= position:
            segments.append(text[position:start])
        position = max(position, end)
    return placeholder.join([*segments, text[position:]])
