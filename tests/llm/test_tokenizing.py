"""Test that per-word encoding matches full-text encoding by the tokenizers library."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseflow.llm.tokenizing import Encoder, WordCache, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85  ᠎  　́aZΣé1.'漢🙂", "'s", "<|endoftext|>", "  "]


@cache
def both(definition):
    return Encoder(definition), Tokenizer.from_str(definition)


@cache
def definition_of(name):
    return Path(tokenizer_file(name)).read_text(encoding="utf-8")


def assert_same_ids(definition, texts):
    encoder, reference_tokenizer = both(definition)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        [*sequence, 7] for sequence in expected
    ]
    assert encoder.count(pa.array(texts)).tolist() == [
        len(sequence) for sequence in expected
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_reference_for_mixed_whitespace_and_unicode(name, texts):
    assert_same_ids(definition_of(name), texts)


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported():
    definition = json.loads(definition_of("byte_bpe_50k.json"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids(
        json.dumps(definition),
        [text or "" for text in EDGE_CASE_TEXTS] + ["two\nlines"],
    )


def test_full_cache_retains_most_frequent_words():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_length(words)

    word_cache = WordCache(compute_lengths, most_words=1)
    for _ in range(2):
        results, indices = word_cache.look_up(
            pa.array([b"a", b"often", b"often", b"bb"])
        )
        assert results.take(indices).to_pylist() == [1, 5, 5, 2]
    assert cache_misses == [b"a", b"often", b"bb", b"a", b"bb"]
