import re
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shoplens.llm import chunk_dedup, queries
from shoplens.llm.arrays import flatten_bytes
from shoplens.llm.chunk_dedup import (
    GEAR_TABLE,
    find_chunk_boundaries,
    remove_repeated_chunks,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import make_documents, generate_text, read_stored_rows


def split_into_chunks(*texts):
    data, offsets = flatten_bytes(pa.array(texts))
    return [
        data[start:stop].tobytes()
        for start, stop in pairwise(find_chunk_boundaries(data, offsets, 16))
    ]


def brute_force_dedup(rows):
    """Return the deduplicated text of each document, keyed by document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        duplicate_mask = bytearray()
        for chunk in split_into_chunks(text or ""):
            duplicate_mask += bytes([chunk in seen]) * len(chunk)
            seen.add(chunk)
        deduped = bytearray((text or "").encode())
        for run in reversed(list(re.finditer(b"\1{100,}", duplicate_mask))):
            del deduped[run.start() : run.end()]
        results[doc_id] = deduped.decode()
    return results


def test_chunk_boundaries_follow_local_minima_of_rolling_hash():
    data = generate_text(1, 600).replace("ø", "o").encode()
    hashes, rolling_hash = [], 0
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        hashes.append(rolling_hash)
    boundaries = [
        pos + 1
        for pos in range(31, len(data) - 16)
        if min(hashes[pos - 16 : pos]) > hashes[pos] <= min(hashes[pos + 1 : pos + 17])
    ]
    assert np.cumsum([len(chunk) for chunk in split_into_chunks(data)]).tolist() == [
        *boundaries,
        len(data),
    ]


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 2000, "east")
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:5000]}inserted{text[5000:]}")
    assert len(before) > 500
    assert 1 <= len(set(before) - set(after)) <= 4
    assert "".join(chunk.decode() for chunk in before) == text


def test_chunks_are_independent_of_adjacent_documents_and_scan_block_size(monkeypatch):
    texts = [
        generate_text(1, 300),
        "",
        "short",
        "😀" * 500,
        generate_text(2, 300, "east"),
    ]
    expected_chunks = [chunk for text in texts for chunk in split_into_chunks(text)]
    assert max(map(len, expected_chunks)) < 300
    monkeypatch.setattr(chunk_dedup, "SCAN_BYTES", 97)
    assert split_into_chunks(*texts) == expected_chunks


def test_keeps_only_first_occurrence_of_passages_repeated_at_different_offsets(
    shuffling_spark,
):
    passages = [generate_text(("passage", index), 51, "south") for index in range(10)]
    doc_passages = enumerate(passages * 20 + [""] * 100)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {passage} {generate_text(-doc_id - 1, 20)}",
        )
        for doc_id, passage in doc_passages
    ]
    actual = collect_sorted_rows(
        remove_repeated_chunks(make_documents(shuffling_spark, rows)), "doc_id", "text"
    )
    assert dict(actual) == brute_force_dedup(rows)
    assert [doc_id for doc_id, text in actual if text != rows[doc_id][1]] == list(
        range(10, 200)
    )


def test_distinguishes_duplicate_texts_from_duplicate_rows_across_batches(
    shuffling_spark,
):
    small_batch_spark = shuffling_spark.newSession()
    small_batch_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    shared_text = generate_text("common", 60)
    rows = [
        (doc_id, shared_text if doc_id % 3 == 1 else generate_text(doc_id, 30))
        for doc_id in range(90)
    ]
    rows += [(1, shared_text)] * 30
    actual = collect_sorted_rows(
        remove_repeated_chunks(make_documents(small_batch_spark, rows)),
        "doc_id",
        "text",
    )
    expected = brute_force_dedup(rows)
    assert actual == sorted((doc_id, expected[doc_id]) for doc_id, _ in rows)
    assert (expected[1], expected[4]) == (shared_text, "")


def test_handles_edge_case_documents(spark):
    text = generate_text(1, 100)
    long_text = generate_text(2, 60_000, "east")
    rows = [
        (0, None),
        (1, ""),
        (2, text),
        (2, text),
        (None, text),
        (3, "tiny"),
        (4, "tiny"),
    ]
    rows += [(5, long_text), (6, f"Foreword. {long_text}"), (7, "z" * 70_000)]
    actual = collect_sorted_rows(
        remove_repeated_chunks(make_documents(spark, rows)), "doc_id", "text"
    )
    assert len(actual) == len(rows)
    assert dict(actual) == brute_force_dedup(rows)
    assert [dict(actual)[doc_id] for doc_id in (0, 2, None, 4)] == [
        "",
        text,
        "",
        "tiny",
    ]
    assert remove_repeated_chunks(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, shop_dir):
    expected = brute_force_dedup(
        read_stored_rows(shop_dir, "documents", "doc_id", "text")
    )
    assert (
        dict(
            collect_sorted_rows(
                queries.repeated_chunks(spark, shop_dir), "doc_id", "text"
            )
        )
        == expected
    )
