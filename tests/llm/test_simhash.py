import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoplens.llm import queries, simhash
from shoplens.llm.components import component_roots
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import make_documents, generate_text, read_stored_rows


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, radius=4):
    """Map each key to the smallest key in its connected component."""
    roots = {}
    for root in sorted(fingerprints):
        frontier = [] if root in roots else [root]
        while frontier:
            key = frontier.pop()
            for candidate in fingerprints.keys() - roots.keys():
                if (
                    (fingerprints[key] ^ fingerprints[candidate]) % 2**64
                ).bit_count() <= radius:
                    roots[candidate] = root
                    frontier.append(candidate)
    return roots


def test_fingerprints_match_reference():
    short_texts = [
        "",
        " \t\n",
        "One",
        "ÉA b\u00a0c\x1cd",
        "a b c d",
        "a\vb\fc\rd  E",
        "a b " * 9,
    ]
    for text in (*short_texts, generate_text(1, 70_000)):
        assert simhash.compute_simhash(text.encode()) == reference_simhash(text)


def test_masks_cover_every_four_bit_difference_at_each_level():
    fixed_mask = 0
    for min_bits in (30, 44, 52):
        masks = simhash.covering_masks(4, fixed_mask).view(np.uint64)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        differences = np.array(
            [sum(bits) for bits in combinations(free_bits, 4)], np.uint64
        )
        assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
        assert len(masks) == 31 and np.bitwise_count(masks).min() >= min_bits
        fixed_mask = int(masks[7])


@pytest.mark.parametrize("bucket_limit", [40, 1024])
def test_dense_clusters_yield_exact_components_with_few_edges(
    shuffling_spark, bucket_limit
):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(5)]
    fingerprints = {centres[0] ^ rng.getrandbits(10) for _ in range(300)}
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        fingerprints.add(rng.choice(centres) ^ flip_mask)
    signed_values = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = shuffling_spark.createDataFrame(
        [(value,) for value in signed_values * 2], "fingerprint long"
    )
    edges_df = simhash.close_links(fingerprints_df, 4, bucket_limit)
    expected = brute_force_components({value: value for value in signed_values})
    assert dict(collect_sorted_rows(component_roots(edges_df))) == {
        k: v for k, v in expected.items() if k != v
    }
    assert edges_df.count() < 8 * len(signed_values)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(9000, leaf) for leaf in range(1000, 3000)]
    roots_df = component_roots(spark.createDataFrame(edges, "high long, low long"))
    star_nodes = [*range(1001, 3000), 9000]
    assert collect_sorted_rows(roots_df) == [(node, 0) for node in range(1, 200)] + [
        (n, 1000) for n in star_nodes
    ]


def test_edge_case_documents(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (5, None),
        (6, ""),
        (7, " \n"),
        (3, text),
        (3, text),
        (2, f"{text} more"),
        (8, other_text),
    ]
    rows += [
        (None, text.replace("k", "K")),
        (None, generate_text(3, 50)),
        (8, other_text),
        (8, generate_text(4, 50)),
    ]
    docs = make_documents(spark, rows)
    assert collect_sorted_rows(
        simhash.find_near_duplicates(docs), "doc_id", "component_id", "component_size"
    ) == [
        *[(doc_id, 2, 4) for doc_id in (2, 3, 3)],
        *[(doc_id, 5, 3) for doc_id in (5, 6, 7)],
        *[(8, 8, size) for size in (1, 2, 2)],
        (None, 2, 4),
        (None, None, 1),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (2, 5, 8, 8, None)
    ]


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, shop_dir):
    rows = read_stored_rows(shop_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = brute_force_components(fingerprints)
    result_df = queries.near_duplicate_groups(spark, shop_dir)
    assert collect_sorted_rows(result_df, "doc_id", "fingerprint", "component_id") == [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]
