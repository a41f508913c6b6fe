import math
import random

import pytest

from shoplens.llm import line_dedup, queries
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.made_up_corpus import run_reference_sql, make_documents, generate_text

# Near-identical lines: some normalize to the same deduplication key, others must stay distinct.
LINES = [
    "Accept all cookies",
    " \taccept ALL cookies\r",
    "\x0baccept all cookies\x0c",
    "accept  all cookies",
    "\u00a0accept all cookies",
    "accept all cookies\x1c",
    "École normale",
    "école normale",
    "ten chars!",
    " 9 chars!!  ",
    "😀" * 9,
    "😀" * 10,
    "",
    " ",
]


def brute_force_dedup(rows, within_documents=False):
    def iter_keyed_lines(doc_id, text):
        for position, line in enumerate((text or "").split("\n")):
            location = (
                math.inf if doc_id is None else doc_id,
                position * within_documents,
            )
            yield line, line.encode().strip().lower().decode(), location

    first_seen = {}
    for row in rows:
        for _, key, location in iter_keyed_lines(*row):
            first_seen[key] = min(location, first_seen.get(key, location))
    results = []
    for row in rows:
        lines = list(iter_keyed_lines(*row))
        kept_lines = [
            line
            for line, key, location in lines
            if len(key) < 10 or location == first_seen[key]
        ]
        results.append(
            (row[0], len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return sorted(results, key=lambda row: (row[0] is None, row[0] or 0, *row[1:]))


@pytest.mark.parametrize("within_documents", [False, True])
def test_edge_case_documents_match_brute_force(spark, within_documents):
    rng = random.Random(0)
    rows = [
        (doc_id, "\n".join(rng.choices(LINES, k=rng.randrange(9))))
        for doc_id in range(-5, 60)
    ]
    long_text = "\n".join(f"line number {i % 30_000}" for i in range(40_000))
    rows += [
        (70, None),
        (71, ""),
        (72, "\n"),
        (73, long_text),
        (-9, "line number 29999"),
    ]
    rows += [
        *[(80, "only in this one\nonly in this one")] * 2,
        (80, "another text\nten chars!"),
    ]
    rows += [(None, "another text\nunder a null id"), (None, "under a null id")]
    deduplicated_df = line_dedup.remove_duplicate_lines(
        make_documents(spark, rows), 10, within_documents
    )
    assert collect_sorted_rows(deduplicated_df) == brute_force_dedup(
        rows, within_documents
    )


def test_bitmaps_run_length_encode_kept_lines(spark):
    menu = "Home | About | Contact"
    footer = "All rights reserved."
    texts = [
        f"{menu}\n{footer}\n{menu}",
        f"{menu}\nok\nits own long line\n{footer}\n",
        menu,
    ]
    bitmaps_df = line_dedup.keep_bitmaps(make_documents(spark, enumerate(texts)))
    assert collect_sorted_rows(bitmaps_df.drop("doc_key")) == [
        (0, 3, 0, [(0, 3)]),
        (1, 5, 2, [(1, 2), (4, 1)]),
        (2, 1, 1, []),
    ]


def test_line_shared_by_all_documents_is_deduplicated_before_sort(
    shuffling_spark, monkeypatch
):
    sort_input_counts = []

    def spy(lines_df, original=line_dedup._thinned):
        sort_input_counts.append((remaining_df := original(lines_df)).count())
        return remaining_df

    monkeypatch.setattr(line_dedup, "_thinned", spy)
    rows = [
        (doc_id, f"Accept all cookies\n{generate_text(doc_id, 5)}")
        for doc_id in range(5000)
    ]
    rows += rows[:1] * 5000
    deduplicated_df = line_dedup.remove_duplicate_lines(
        make_documents(shuffling_spark, rows)
    )
    assert collect_sorted_rows(deduplicated_df) == brute_force_dedup(
        rows
    ) and sort_input_counts == [5001]


def test_empty_input(spark):
    assert line_dedup.remove_duplicate_lines(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, shop_dir):
    result_df = queries.shared_lines(spark, shop_dir)
    assert_same_rows(
        result_df.toArrow(),
        run_reference_sql("shared_lines", f"{shop_dir}/documents.parquet"),
    )
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )
