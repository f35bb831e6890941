import re

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridemill.llm import words
from ridemill.llm.byte_bpe import TextEncoder
from ridemill.llm.tokenizer_files import read_tokenizer_file

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 　 aZ9é語🙂.,'!_\x00",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    max_size=6,
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def to_word_lists(tokenized: words.Words) -> list[list[str]]:
    flat_words = tokenized.distinct.take(tokenized.codes).to_pylist()
    return [
        flat_words[start:stop]
        for start, stop in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


def make_sliced_array(texts: list[str]) -> pa.Array:
    return pa.array(["before", *texts], pa.string())[1:]


@hypothesis_settings
@given(TEXT_BATCHES)
def test_whitespace_words_match_reference_regex(texts):
    assert to_word_lists(words.whitespace_words(make_sliced_array(texts))) == [
        re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts
    ]


@hypothesis_settings
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6))
def test_plain_words_match_reference_regex(texts):
    assert to_word_lists(words.plain_words(make_sliced_array(texts))) == [
        regex.findall(r"[\pL\pM\pN]+", t.lower()) for t in texts
    ]


@hypothesis_settings
@given(TEXT_BATCHES)
def test_splitting_and_code_point_conversion_round_trip(texts):
    data, offsets = words.to_bytes(make_sliced_array(texts))
    assert (
        words.split_texts(data, offsets, words.starts_word(data, offsets))
        .joined()
        .to_pylist()
        == texts
    )
    assert (
        words.from_code_points(
            *words.to_code_points(make_sliced_array(texts))
        ).to_pylist()
        == texts
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer_on_full_texts(name, monkeypatch):
    monkeypatch.setattr("ridemill.llm.byte_bpe._CACHE_BYTES", 5_000)
    tokenizer_json = read_tokenizer_file(None, name).decode()
    encoder = TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @hypothesis_settings
    @given(TEXT_BATCHES)
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(make_sliced_array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    assert_encodings_match()
