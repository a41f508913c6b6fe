import json
import os
import struct
import sys
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import bpe, queries
from shoplens.llm.bpe_codec import BacktrackingEncoder
from tests.comparison import collect_column, get_physical_plan, collect_sorted_rows
from tests.llm.made_up_corpus import make_documents, generate_text, read_stored_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u3000\x1c\0'sS7²é中😀!",
    "re",
    "ll",
    "<|endoftext|>",
    "<|",
    "ing",
    "aa",
]
edge_case_text = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)


@pytest.fixture(scope="module")
def description():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def codec(description):
    return bpe.BatchCodec(bpe.parse_vocabulary(description))


@pytest.fixture(scope="module")
def library(description):
    return tokenizers.Tokenizer.from_str(description)


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, max_examples=600)
@given(st.lists(edge_case_text | st.text(), min_size=1, max_size=5))
def test_encoding_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_encodes_sampled_unicode_range_and_very_long_pretokens(codec, library):
    code_points = (
        cp for cp in range(0, sys.maxunicode, 37) if not 0xD800 <= cp < 0xE000
    )
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points),
        "a" * 50_001,
        "=" * 9999,
        " " * 777,
    ]
    texts.append(generate_text(1, 9000).replace(" ", ""))
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(edge_case_text, max_size=6).map("".join), max_size=3),
    st.integers(1, 40),
)
def test_token_ids_are_independent_of_slice_size(codec, library, texts, slice_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "ENCODE_BYTES", slice_size)
        patch.setattr(bpe, "DECODE_IDS", slice_size)
        ids = codec.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == encode_with_library(library, texts)
        assert codec.decode(ids).to_pylist() == texts


def test_cache_eviction_does_not_change_token_ids(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_PIECE_BYTES", 500)
    monkeypatch.setattr(bpe, "ENCODE_BYTES", 300)
    texts = [generate_text(seed % 7, 20 + seed) for seed in range(60)]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12),
    st.text("ab"),
)
def test_backtracking_encoder_matches_naive_bpe_for_arbitrary_merges(index_pairs, text):
    tokens = {byte: bytes([byte]) for byte in range(256)}
    mergeable_ids, merges = [*b"ab"], []
    for index_pair in index_pairs:
        left, right = (
            mergeable_ids[index % len(mergeable_ids)] for index in index_pair
        )
        if tokens[left] + tokens[right] not in tokens.values():
            mergeable_ids.append(len(tokens))
            tokens[len(tokens)] = tokens[left] + tokens[right]
            merges.append((left, right))
    expected = list(text.encode())
    while applicable_merges := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(expected, expected[1:]))
        if pair in merges
    ]:
        rank, pos = min(applicable_merges)
        expected[pos : pos + 2] = [256 + rank]
    assert BacktrackingEncoder(tokens, merges).encode(text.encode()) == expected


def test_rejects_unsupported_tokenizer_config(description):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.parse_vocabulary(
            json.dumps(json.loads(description) | {"normalizer": {"type": "NFC"}})
        )


def test_handles_edge_case_documents_and_invalid_token_ids(spark, library):
    tokenizer = queries.load_default_tokenizer(spark)
    texts = [None, "", generate_text(1, 60_000, "east"), "twice", "twice"]
    encoded_df = make_documents(spark, enumerate(texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    expected_texts = [text or "" for text in texts]
    assert collect_column(encoded_df, "ids", "doc_id") == encode_with_library(
        library, expected_texts
    )
    assert (
        collect_column(
            encoded_df.withColumn("text", tokenizer.decode("ids")), "text", "doc_id"
        )
        == expected_texts
    )
    assert (
        make_documents(spark, []).select(tokenizer.round_trip("text")).collect() == []
    )

    truncated_ids = encode_with_library(library, ["a😀"])[0][:-1]
    id_lists = [None, [64, None, -1, 10**6, 65], truncated_ids]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "key int, ids array<int>")
    decoded = collect_column(
        ids_df.withColumn("text", tokenizer.decode("ids")), "text", "key"
    )
    assert decoded == ["", "ab", library.decode(truncated_ids)]


def test_query_matches_reference_tokenizer_in_single_pass_without_shuffle(
    spark, shop_dir, library
):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(shop_dir, "documents", "doc_id", "text"))
    )
    result_df = queries.token_digests(spark, shop_dir)
    assert collect_sorted_rows(result_df) == [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest(),
        )
        for doc_id, ids in zip(doc_ids, encode_with_library(library, texts))
    ]
    assert get_physical_plan(result_df).count(
        "bpe_round_trip("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
