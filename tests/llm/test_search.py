import math

import duckdb
import numpy as np
import pytest

from shoplens.llm import queries, search
from shoplens.llm.definitions import get_sql_definition
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.made_up_corpus import table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, is_query, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in vectors
    }
    results = []
    for query_id in filter(is_query, quantized):
        scores = [
            (-sum(x * y for x, y in zip(quantized[query_id], vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 8))
    points = centroids[rng.integers(6, size=n_rows)] + rng.normal(0, 0.05, (n_rows, 8))
    return list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )


def test_search_on_clustered_vectors_is_exact_and_prunes_most_candidates(spark):
    rows = make_clustered_vectors(1500)
    vectors = search.quantize(table(spark, rows, SCHEMA))
    index = search.build_index(vectors, sample_rows=300)
    results = collect_sorted_rows(
        search.top_k(index, vectors.where("vec_id % 50 = 0"), block_rows=20)
    )
    assert results == brute_force_knn(rows, lambda vec_id: vec_id % 50 == 0, 5)

    query = np.floor(256 * np.array(rows[0][1]))
    fifth_score = results[4][3]
    directory = index.directory.value
    is_candidate = (
        search.compute_annulus_bounds(query, fifth_score, index.sphere.value, directory)
        < np.inf
    )
    assert directory.sizes.sum() == len(rows)
    assert directory.sizes[is_candidate].sum() < len(rows) / 3


@pytest.mark.parametrize("block_rows", [1, 40])
def test_caps_duplicate_and_zero_vectors_and_breaks_ties_by_id(
    shuffling_spark, block_rows
):
    repeated_vectors = {0: [0.5] * 8, 1: [0.0] * 8}
    rows = [
        (vec_id, repeated_vectors.get(vec_id % 3, vector))
        for vec_id, vector in make_clustered_vectors(300)
    ]
    vectors = search.quantize(table(shuffling_spark, rows, SCHEMA))
    index = search.build_index(vectors, max_k=5)
    assert index.rows.count() == 100 + 6 + 6
    result_df = search.top_k(
        index, vectors.where("vec_id % 2 = 0"), block_rows=block_rows
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        rows, lambda vec_id: vec_id % 2 == 0, 5
    )
    with pytest.raises(ValueError, match="1 to 5"):
        search.top_k(index, vectors, k=6)


def test_splits_probes_of_skewed_block_into_tiles(spark):
    members_df = spark.range(100).selectExpr("id DIV 50 AS block", "id AS vec_id")
    probes_df = spark.range(5000).selectExpr("0L AS block", "id AS vec_id")
    tile_sizes = (
        search.cogroup_by_block(members_df, probes_df, 50)
        .groupBy("block", "tile")
        .count()
        .collect()
    )
    assert {row.block for row in tile_sizes} == {0} and len(tile_sizes) == 100
    assert max(row["count"] for row in tile_sizes) < 3 * 50


def test_edge_case_vectors(spark):
    valid_rows = [
        (-50, [0.0, 0.0]),
        (0, [1.0, -2.0, 0.5]),
        (1, []),
        (2, [-3.0]),
        (3, [1e9 + 0.3, 7.0]),
        (50, [3000.1, 1.0]),
    ]
    invalid_rows = [
        (4, None),
        (100, [1.0, None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [9.0]),
    ]
    vectors = search.quantize(
        table(spark, [*valid_rows, *invalid_rows, valid_rows[1]], SCHEMA)
    )
    result_df = search.top_k(
        search.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=9
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        valid_rows, lambda vec_id: vec_id % 50 == 0, 9
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors = search.quantize(table(spark, rows, SCHEMA))
    assert search.top_k(search.build_index(vectors), vectors).isEmpty()


def test_query_matches_reference_sql(spark, shop_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{shop_dir}/embeddings.parquet'"
        )
        expected = connection.sql(
            get_sql_definition("nearest_embeddings")
        ).to_arrow_table()
    assert_same_rows(queries.nearest_embeddings(spark, shop_dir).toArrow(), expected)
