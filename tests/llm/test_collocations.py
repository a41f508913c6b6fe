import logging
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import bit_filter, collocations, phrase_counts, queries
from shoplens.llm.phrase_counts import PhraseFilter
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.made_up_corpus import run_reference_sql, generate_text, table

LABELLED_SCHEMA = "text string, lang string"
SATURATED_FILTER = np.full(2**bit_filter.FILTER_BITS // 8, 0xFF, np.uint8)


def count_all_ngrams(rows, max_words):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            lang_counts = counts["und" if lang is None else lang]
            lang_counts[()] += len(words)
            for size in range(1, max_words + 1):
                lang_counts.update(zip(*(words[offset:] for offset in range(size))))
    return counts


def brute_force_collocations(rows, top_k, min_count, max_words=4):
    results = []
    for lang, freq in sorted(count_all_ngrams(rows, max_words).items()):
        candidates = [
            phrase for phrase in freq if len(phrase) > 1 and freq[phrase] >= min_count
        ]
        subsumed = {
            subphrase
            for phrase in candidates
            for size in range(2, len(phrase))
            for subphrase in zip(*(phrase[offset:] for offset in range(size)))
            if 100 * freq[phrase] >= 80 * freq[subphrase]
        }
        scored = []
        for phrase in set(candidates) - subsumed:
            splits = [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [2_000_000 * freq[phrase] // sum(split) for split in splits]
            weakest_split = splits[scores.index(min(scores))]
            scored.append(
                (" ".join(phrase), freq[phrase], *weakest_split, freq[()], min(scores))
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return results


def generate_phrase_texts(seed, n_texts):
    """Generate texts that mix common words with complete or truncated fixed phrases."""
    rng = random.Random(seed)
    common_words = generate_text(seed, 25).split()
    fixed_phrases = [
        generate_text((seed, index), rng.randint(2, 6)).split() for index in range(25)
    ]
    for phrase in fixed_phrases[::2]:
        phrase[rng.randrange(len(phrase))] = rng.choice(common_words)

    def sample_words():
        if rng.random() < 0.7:
            return rng.choices(common_words, [1 / rank for rank in range(1, 26)], k=3)
        return rng.choice(fixed_phrases)[
            rng.choice([0] * 5 + [1]) : rng.choice([9] * 5 + [-1])
        ]

    return [
        " ".join(word for _ in range(20) for word in sample_words())
        for _ in range(n_texts)
    ]


def test_pruning_is_lossless_and_skips_many_prefixes(shuffling_spark, caplog):
    rows = [
        (text, lang)
        for lang in ("north", "south")
        for text in generate_phrase_texts(lang, 80)
    ]
    with caplog.at_level(logging.INFO, collocations.__name__):
        result_df = collocations.mine_collocations(
            table(shuffling_spark, rows, LABELLED_SCHEMA), 12, 5
        )
    expected = brute_force_collocations(rows, 12, 5)
    assert collect_sorted_rows(result_df) == expected
    cutoff_scores = {row[0]: row[-1] for row in expected}
    can_reach_cutoff = [
        2_000_000 * count // (freq[phrase[:1]] + count) >= cutoff_scores[lang]
        for lang, freq in count_all_ngrams(rows, 3).items()
        for phrase, count in freq.items()
        if len(phrase) > 1 and count >= 5
    ]
    prefixes_per_pass = [
        record.args[0]
        for record in caplog.records
        if record.name == collocations.__name__
    ]
    assert sum(can_reach_cutoff) <= sum(prefixes_per_pass) < 0.7 * len(can_reach_cutoff)


def test_handles_ties_subsumed_phrases_and_edge_case_rows(spark):
    tied_phrases = [
        "zz top",
        "é a",
        "\uffff b",
        "😀 c",
        "a\u00a0b d",
        "É e",
        "x\ty",
        "m n",
    ]
    rows = [
        (". ".join(tied_phrases * 2), "tied"),
        ("M  N", "tied"),
        (None, None),
        ("", "empty"),
    ]
    rows += [
        ("new york city; " * 4 + "New York", None),
        ("san jose bay! " * 3 + "san jose", "und"),
    ]
    rows += [("la " * 200_000, "a:b"), *[("one two three four five\r\nsix", "")] * 2]
    actual = collect_sorted_rows(
        collocations.mine_collocations(table(spark, rows, LABELLED_SCHEMA), 7, 2)
    )
    assert actual == brute_force_collocations(rows, 7, 2)
    assert [row[2] for row in actual if row[0] == "und"] == [
        "san jose",
        "new york city",
        "san jose bay",
    ]
    assert [row[2] for row in actual if row[0] == "tied"][::6] == ["m n", "\uffff b"]


def test_longer_phrases_are_exact_with_saturated_filters(spark, monkeypatch):
    saturated_broadcast = spark.sparkContext.broadcast(SATURATED_FILTER)
    monkeypatch.setattr(
        phrase_counts, "broadcast_filter", lambda hashes: saturated_broadcast
    )
    rows = [(text, "north") for text in generate_phrase_texts(1, 60)]
    result_df = collocations.mine_collocations(
        table(spark, rows, LABELLED_SCHEMA), 9, 4, max_words=5
    )
    assert collect_sorted_rows(result_df) == brute_force_collocations(
        rows, 9, 4, max_words=5
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.text("aBé  \t.\r", max_size=40), st.sampled_from("xy")), min_size=1
    )
)
def test_counts_are_independent_of_scan_block_boundaries(rows):
    batch_data = {
        "text": [f"{text}\n" for text, _ in rows],
        "lang": [lang for _, lang in rows],
    }
    prefix_filter, part_filter = (
        PhraseFilter(SimpleNamespace(value=SATURATED_FILTER), n)
        for n in ([1, 2, 3], [1])
    )
    actual = defaultdict(Counter)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrase_counts, "SCAN_BYTES", 5)
        batches = [pa.record_batch(batch_data)]
        extension_counts = phrase_counts._count_extensions(
            batches, prefix_filter, part_filter
        )
        for columns in (*phrase_counts._count_words(batches), *extension_counts):
            for row in pa.table(columns).to_pylist():
                actual[row["lang"]][tuple(row["phrase"].split())] += row["count"]
    assert actual == {
        lang: counts for lang, counts in count_all_ngrams(rows, 4).items() if counts[()]
    }


def test_dice_score_is_exact_beyond_int64_range(spark):
    count = 2**62 - 1
    left_count = 2**63 - 1
    right_count = 2**63 - 1
    score_sql = collocations.dice_score_sql(
        f"{count}L", f"{left_count}L", f"{right_count}L"
    )
    assert spark.sql(f"SELECT {score_sql}").first()[0] == 499_999


def test_empty_input_returns_no_rows(spark):
    assert (
        collocations.mine_collocations(table(spark, [], LABELLED_SCHEMA)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, shop_dir):
    actual = queries.top_collocations(spark, shop_dir).toArrow()
    assert_same_rows(
        actual, run_reference_sql("top_collocations", f"{shop_dir}/documents.parquet")
    )
