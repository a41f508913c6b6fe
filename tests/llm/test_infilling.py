import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import infilling, queries
from shoplens.llm.arrays import flatten_bytes
from shoplens.llm.rank_index import fit_rank_index
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.made_up_corpus import run_reference_sql, make_documents, generate_text

TEXT_FRAGMENTS = [
    "word",
    "Z",
    " ",
    "\n",
    "é",
    "😀",
    "e\u0301",
    "7",
    "@[`{",
    "<",
    "P>",
    "<S",
    "\0",
]


def split_tokens(text):
    return re.findall("[A-Za-z]+|[^A-Za-z]", text)


def reference_infill(doc_id, text):
    tokens = split_tokens(text := text or "")
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    *cut_draws, fim_draw, spm_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, text, text
    low, high = sorted(draw % (len(tokens) + 1) for draw in cut_draws)
    prefix, middle, suffix = map(
        "".join, (tokens[:low], tokens[low:high], tokens[high:])
    )
    fim_format = "spm" if spm_draw % 100 < 20 else "psm"
    context = (
        f"<S>{suffix}<P>{prefix}" if fim_format == "spm" else f"<P>{prefix}<S>{suffix}"
    )
    return (
        doc_id,
        len(tokens),
        fim_format,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 10**9), min_size=1, max_size=60),
    st.sampled_from([0, 1, 5, 127]),
    st.integers(1, 4),
)
def test_rank_index_has_bounded_prediction_error_and_exact_lookups(
    gaps, max_error, n_blocks
):
    values = np.cumsum(gaps)
    ranks = np.arange(len(gaps))
    index = fit_rank_index(np.array_split(values, n_blocks), max_error)
    assert np.abs(index.predict(ranks) - values).max() <= max_error
    assert index.select(ranks).tolist() == values.tolist()
    probes = np.append(values, values + 1)
    assert index.rank(probes).tolist() == np.searchsorted(values, probes).tolist()


def test_rank_index_fits_prose_token_boundaries_with_few_segments():
    blocks = list(
        infilling.iter_token_boundaries(
            *flatten_bytes(pa.array([generate_text(1, 50_000)]))
        )
    )
    index = fit_rank_index(blocks)
    ranks = np.arange(sum(map(len, blocks)))
    assert len(blocks) < len(index.slopes) < len(ranks) / 500
    assert np.array_equal(index.select(ranks), np.concatenate(blocks))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    ),
    st.tuples(st.integers(0, 2**32), st.integers(0, 2**32)),
    st.integers(1, 9),
)
def test_cuts_are_independent_of_adjacent_rows_and_block_size(
    texts, cut_draws, block_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(infilling, "BLOCK_BYTES", block_bytes)
        result = infilling.locate_cuts(
            pa.array(texts), *(pa.repeat(n, len(texts)) for n in cut_draws)
        )
    for text, cuts in zip(texts, result.to_pylist()):
        token_sizes = [len(token.encode()) for token in split_tokens(text)]
        low, high = sorted(draw % (len(token_sizes) + 1) for draw in cut_draws)
        assert tuple(cuts.values()) == (
            len(token_sizes),
            sum(token_sizes[:low]),
            sum(token_sizes[low:high]),
        )


def test_edge_case_documents_match_reference_and_round_trip(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))))
        for doc_id in range(-9, 300)
    ]
    rows += [
        (300, None),
        (301, "a <M> b"),
        (302, generate_text(1, 200_000)),
        (303, "a" * 600_000),
    ]
    rows += [*[(2**63 - 1, "the same row")] * 2, (None, "a text without an id")]
    result_df = infilling.fill_in_middle(make_documents(spark, rows)).select(
        "*", infilling.restore_text()
    )
    assert collect_sorted_rows(result_df) == [reference_infill(*row) for row in rows]
    assert infilling.fill_in_middle(make_documents(spark, [])).collect() == []


def test_custom_rates_seed_and_sentinels(spark):
    sentinels = infilling.Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    docs = make_documents(
        spark, [(doc_id, f"<P> {generate_text(doc_id, 9)}") for doc_id in range(20)]
    )
    result_df = infilling.fill_in_middle(docs, 7, 100, 100, sentinels)
    assert all(
        text.startswith("<|suf|>") for (text,) in collect_sorted_rows(result_df, "text")
    )
    restored_df = result_df.select(
        "doc_id", infilling.restore_text(sentinels=sentinels)
    )
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        docs, "doc_id", "text"
    )


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>"), ("<P>", "P"), ("|P|", "<S>"), ("", "<S>")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="two ways"):
        infilling.Sentinels(*marks)


def test_query_matches_reference_sql_without_shuffle(spark, shop_dir):
    result_df = queries.infilling_digests(spark, shop_dir)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("locate_cuts") == 1
    )
    assert_same_rows(
        result_df.toArrow(),
        run_reference_sql("infilling_digests", f"{shop_dir}/documents.parquet"),
    )
