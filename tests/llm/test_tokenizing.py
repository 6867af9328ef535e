from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundwright.llm import tokenizing
from fundwright.llm.tokenizing import Encoder, resolve_vocabulary_path
from tests.llm.corpus import generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,;:!?'s1aZéΣ東🙂\u0301\u00a0\u0085\u2003\u3000\x1c\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
]


@cache
def encoders(name: str) -> tuple[Encoder, Tokenizer]:
    path = resolve_vocabulary_path(name)
    return Encoder(Path(path).read_text(), end_id=7), Tokenizer.from_file(path)


def assert_same_token_ids(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.binary()))
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(name, texts):
    encoder, tokenizer = encoders(name)
    assert encoder.by_word
    assert_same_token_ids(encoder, tokenizer, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_skipping_normalization_for_plain_words_preserves_token_ids(name):
    encoder, tokenizer = encoders(name)
    assert encoder.by_model
    latin1_chars = list(map(chr, range(0x20, 0x100)))
    texts = [
        "".join(f" {first}{second}\n{second}e{first}." for second in latin1_chars)
        for first in latin1_chars
    ]
    assert_same_token_ids(
        encoder,
        tokenizer,
        [*texts, generate_text(1, 500, "de").title(), generate_text(2, 500, "es")],
    )


def test_matches_added_token_inside_plain_word():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["ngth"])
    encoder = Encoder(tokenizer.to_str(), end_id=7)
    assert not encoder.by_model
    assert_same_token_ids(encoder, tokenizer, ["the lengths of it"])


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 900)
    assert_same_token_ids(
        *encoders("byte_bpe_50k.json"), [generate_text(n, 9 * n) for n in range(30)]
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(resolve_vocabulary_path("byte_bpe_50k.json")).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(tokenizer_config)
    encoder = Encoder(tokenizer_json, end_id=7)
    assert not encoder.by_word
    assert_same_token_ids(
        encoder, Tokenizer.from_str(tokenizer_json), ["", generate_text(1, 50), "a.b"]
    )
