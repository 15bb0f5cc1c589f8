"""Tests for byte-level BPE: parity with tiktoken and round-trip decoding."""

import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import ODD_ROWS, documents, prose, with_conflicting_columns
from wickline.llm import bpe


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.load_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks) -> bpe.Codec:
    return bpe.Codec(*bpe.build_codec_tables(ranks))


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"]))
        | st.text("ab '\n\x1c\x85sll1é"),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("category", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken_for_all_code_points(category):
    all_chars = "".join(
        chr(point) for point in range(0x110000) if not 0xD800 <= point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "class", pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
    )
    assert set(bpe.word_splitter(category)(all_chars)) == set(
        bytes(encoding.encode_ordinary(all_chars)).decode()
    )


def test_recently_added_unicode_letters_match_tiktoken(codec, expected_ids):
    texts = [
        f"a{chr(point)}'s 1{chr(point)}\n\n it's"
        for point in (0x558, 0x88F, 0xA7CE, 0x11DE0, 0x323B0)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_very_long_words_match_tiktoken(codec, expected_ids):
    rng = random.Random(0)
    alphabets = ["ab", "aeht", "-=", "01", "0", "漢字é", "abcdefghijklmnopqrstuvwxyz"]
    texts = [
        "".join(rng.choices(letters, k=size))
        for letters in alphabets
        for size in (127, 129, 1500)
    ]
    texts += ["a" * 50_001, "th" + "e" * 999 + "r", " " + "-" * 777]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_word_cache_eviction_does_not_affect_encoding(codec, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 10)
    for text in map(prose, range(3), [50] * 3):
        assert codec.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_documents_round_trip(spark, ranks, expected_ids):
    rows = [
        *ODD_ROWS,
        (1, "It's <|endoftext|> they'll   say\n\n"),
        (2, prose(0, 500_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "token_ids", "decoded", "coded", "aside_0", "a.`b"
    )
    encoded_df = bpe.round_trip(docs, ranks)
    assert encoded_df.columns == [*docs.columns, "packed_ids"]
    actual = encoded_df.collect()
    assert_same_rows([row[:2] for row in actual], rows)
    for row in actual:
        assert row.token_ids == expected_ids(row.text or "")
        assert row.packed_ids == struct.pack(f"<{len(row.token_ids)}I", *row.token_ids)
        assert row.decoded == (row.text or "").encode()
    decoded_rows = bpe.decode(
        bpe.encode(docs.filter("doc_id != 2"), ranks), ranks
    ).collect()
    assert all(row.decoded == (row.text or "").encode() for row in decoded_rows)


def test_decodes_invalid_ids_to_null_and_partial_utf8_to_raw_bytes(spark, ranks):
    id_lists = [None, [], [ranks[b"\xc3"]], [0, 10**6], [0, None]]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in bpe.decode(df, ranks).collect()] == [
        None,
        b"",
        b"\xc3",
        None,
        None,
    ]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, ranks):
    assert bpe.round_trip(documents(spark, []), ranks).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.build_codec_tables({b"a": 0})
