import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import queries
from shoplens.llm.suffix_array import compute_lcp_array, merge_runs, build_suffix_array
from shoplens.llm.suffix_dedup import remove_duplicate_substrings
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import make_documents, generate_text, read_stored_rows

fragments = st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"])
repetitive_bytes = st.lists(fragments, max_size=90).map(b"".join)


def brute_force_dedup(rows, length):
    """Return the removed ranges and retained bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        removed = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = removed, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
    return results


def assert_matches_brute_force(spark, rows, length, **options):
    expected = brute_force_dedup(rows, length)
    actual = remove_duplicate_substrings(
        make_documents(spark, rows), length, **options
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (list(map(tuple, row.removed)), row.kept) == expected[
            row.doc_id
        ], row.doc_id
        assert row.n_bytes - row.n_removed == len(row.kept)


@settings(deadline=None, max_examples=150)
@given(repetitive_bytes, st.sampled_from([3, 8, 20, 2000]))
def test_suffix_array_is_sorted_and_lcp_array_is_correct(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert compute_lcp_array(text, suffix_array, depth).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sets(st.integers(0, 5), min_size=1), max_size=7), max_size=4)
)
def test_merge_runs_keeps_first_occurrence_of_duplicates(runs_by_group):
    entries = [
        (group, 10 * group + run, byte)
        for group, runs in enumerate(runs_by_group)
        for run, members in enumerate(runs)
        for byte in sorted(members)
    ]
    groups, runs, values = np.array(entries, np.int64).reshape(-1, 3).T
    positions = np.random.default_rng(0).permutation(len(entries))
    retained, duplicates = merge_runs(
        values.astype(np.uint8)[:, None], groups, runs, positions
    )
    earliest = {}
    for row in np.argsort(positions):
        earliest.setdefault((groups[row], values[row]), row)
    assert sorted(retained, key=groups.__getitem__) == [
        earliest[key] for key in sorted(earliest)
    ]
    assert sorted([*retained, *duplicates]) == list(range(len(entries)))


@pytest.mark.parametrize(("length", "hot_count"), [(8, 2048), (13, 3), (40, 20)])
def test_deduplicates_random_repetitive_texts(shuffling_spark, length, hot_count):
    rng = random.Random(length)
    parts = ["a", "b", "é", "ab" * 12, "\0" * 9]
    texts = ("".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(305))
    rows = list(enumerate(texts, -5))
    small_batch_spark = shuffling_spark.newSession()
    small_batch_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    assert_matches_brute_force(small_batch_spark, rows, length, hot_count=hot_count)


def test_deduplicates_high_frequency_passage(shuffling_spark):
    passage = generate_text("passage", 40)
    rows = [
        (
            key,
            f"{generate_text(key, 15)} {passage if key % 3 == 1 else ''} {generate_text(-key, 15, 'east')}",
        )
        for key in range(900)
    ]
    assert_matches_brute_force(shuffling_spark, rows, 100, hot_count=50)


def test_handles_edge_case_documents(spark):
    text = generate_text(1, 60).replace("ø", "o")
    long_text = generate_text(2, 70_000)
    rows = [(0, None), (1, ""), (2, text), (2, text), (3, text[:99]), (4, text[:100])]
    rows += [
        (5, text[:60]),
        (6, text[60:120]),
        (None, f"{generate_text(3, 30)}{text}"),
        (7, "z" * 70_000),
    ]
    rows += [(8, long_text), (9, f"{long_text[300_000:]} {long_text[:300_000]}")]
    assert_matches_brute_force(spark, rows, 100)


def test_texts_with_same_doc_id_keep_shared_substring_once(spark):
    shared = generate_text(1, 30)
    result_df = remove_duplicate_substrings(
        make_documents(spark, [(1, f"<{shared}>"), (1, f"[{shared}]")])
    )
    assert collect_sorted_rows(result_df, "n_removed") == [
        (0,),
        (len(shared.encode()),),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


def test_repeated_strings_query_matches_brute_force(spark, shop_dir):
    expected = brute_force_dedup(
        read_stored_rows(shop_dir, "documents", "doc_id", "text"), 100
    )
    result_df = queries.repeated_strings(spark, shop_dir)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (
            doc_id,
            sum(stop - start for start, stop in removed),
            len(removed),
            sha256(kept).hexdigest(),
        )
        for doc_id, (removed, kept) in expected.items()
    ]
