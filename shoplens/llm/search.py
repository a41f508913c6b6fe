"""Exact top-k search by inner product, on a pivot-distance index.

An extra coordinate projects all vectors onto a sphere, where a larger inner product with a query
means a smaller distance from it (Bachrach et al., 2014). As in iDistance (Jagadish et al., 2005),
each vector is keyed by its nearest pivot and its distance from it, which determines its *annulus*.

The triangle inequality gives a lower bound on the distance from a query to any vector in an
annulus. A query probes annuli in ascending bound order and stops once the bound exceeds its k-th
best distance. Unclustered data prunes poorly; the search then degrades to an exact blocked scan.

Adjacent annuli are packed into equal-sized *blocks*, and the queries that probe a block are hashed
into *tiles* of the same size. A task scores one tile against one block, so its input size is
independent of both tables, and the cost of replicating a vector is amortized over a whole block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from shoplens.functions.frames import union_by_name
from shoplens.functions.joins import lookup
from shoplens.llm import arrays
from shoplens.llm.corpus import store
from shoplens.llm.workers import Batches, Columns, map_batches, columns_to_numpy
from shoplens.session import get_shuffle_partitions
from shoplens.sources.scratch import keeps_only_result

# These two limits bound the broadcast size: the pivots, plus one directory entry per annulus.
MAX_PIVOTS = 1024
ANNULI_PER_PIVOT = 64

KMEANS_ITERATIONS = 8

# Each search step covers this many times as many rows as the previous one.
SEARCH_EXPANSION_FACTOR = 16

# Rounding error in unit-sphere distances is far below this, so ties are never pruned.
ROUNDING_TOLERANCE = 1e-6

# Integer addition and multiplication in double precision are exact below this value.
MAX_EXACT_DOUBLE = 2.0**52
LONG_MAX = 2**63 - 1

# Memory limits: vector components per block, and scores or probes held by a task at a time.
MAX_BLOCK_CELLS = 1 << 22
MAX_CELLS_PER_BATCH = 1 << 20

COGROUP_SORT_COLUMNS = ("block", "tile", "is_query")
HIT_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class SphereProjection:
    """The projection of vectors onto the unit sphere, and the pivots on that sphere."""

    dimensions: int
    radius: float
    pivots: np.ndarray

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Scale indexed vectors by ``radius`` and append a coordinate that gives them unit norm."""
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each point on the sphere to each pivot."""
        return _cosine_to_chord_distance(points @ self.pivots.T)


@dataclass(frozen=True)
class AnnulusDirectory:
    """The row count and inner and outer radius of each non-empty annulus, sorted by key."""

    keys: np.ndarray
    sizes: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """The packed index vectors, each with a position (``place``) within its annulus' range."""

    rows: DataFrame
    sphere: Broadcast[SphereProjection]
    directory: Broadcast[AnnulusDirectory]
    max_k: int


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(``scale`` * x) of each ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids are resolved by keeping the greatest vector. Other columns are ignored.
    """
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    vectors = embeddings.where(f"vec_id IS NOT NULL AND {all_finite}").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )
    return store(vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def build_index(
    vectors: DataFrame, max_k: int = 100, sample_rows: int = 10_000
) -> PivotIndex:
    """Index rows of unique ``vec_id`` and integer ``vector``, as returned by ``quantize``.

    Only the ``max_k`` + 1 smallest ids of identical vectors are kept, since the rest can never be
    in a query's top ``max_k``. The pivots are fitted on at most ``sample_rows`` vectors, which
    affects performance but not results.
    """
    spark = vectors.sparkSession
    n_rows, dimensions, radius = _compute_vector_stats(vectors)
    id_hash = pmod(xxhash64("vec_id"), lit(max(n_rows, 1)))
    sample = (
        vectors.where(id_hash < sample_rows)
        .orderBy("vec_id")
        .limit(sample_rows)
        .toArrow()
    )
    base_sphere = SphereProjection(
        dimensions, radius, np.eye(1, dimensions + 1, dimensions)
    )
    points = base_sphere.lift(_to_matrix(sample["vector"].combine_chunks(), dimensions))
    pivots = _fit_pivots(
        np.vstack([points, base_sphere.pivots]), min(isqrt(n_rows) // 4 + 1, MAX_PIVOTS)
    )
    sphere = spark.sparkContext.broadcast(SphereProjection(dimensions, radius, pivots))

    schema = "vec_id long, vector binary, annulus long, distance double"
    row_num = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    assigned = map_batches(
        vectors, partial(_assign_to_pivots, sphere=sphere), schema
    ).withColumn("copy", row_num)
    assigned = store(assigned.where(col("copy") <= max_k + 1))
    annuli = assigned.groupBy("annulus").agg(
        count("*"), F.min("distance"), F.max("distance")
    )
    directory = AnnulusDirectory(
        *(column.to_numpy() for column in annuli.toArrow().sort_by("annulus"))
    )

    start_offsets = arrays.sizes_to_offsets(directory.sizes)[:-1]
    ranges = pa.table(
        {"annulus": directory.keys, "first": start_offsets, "size": directory.sizes}
    )
    rows = assigned.join(broadcast(spark.createDataFrame(ranges)), "annulus")
    rows = rows.selectExpr(
        "first + pmod(xxhash64(vec_id), size) AS place", "vec_id", "vector"
    )
    return PivotIndex(rows, sphere, spark.sparkContext.broadcast(directory), max_k)


@keeps_only_result
def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has unique ``vec_id`` and ``vector``, and may be of any size. ``skip_own`` excludes
    the row with the query's own id. Ties are broken by the smaller id. If there are fewer than
    ``k`` candidates, all are returned, so an empty table yields no rows. Shorter vectors are
    zero-padded, and scores are clamped to the range of a long.

    ``block_rows`` only affects how the work is partitioned. By default blocks are as large as
    memory allows while every shuffle partition still gets a tile.
    """
    if not 0 < k <= index.max_k:
        raise ValueError(f"This index serves k from 1 to {index.max_k}")
    spark = queries.sparkSession
    dimensions = index.sphere.value.dimensions
    n_rows, (n_queries, _, radius) = int(
        index.directory.value.sizes.sum()
    ), _compute_vector_stats(queries)
    balanced_rows = isqrt(n_rows * n_queries // get_shuffle_partitions(spark))
    block_rows = block_rows or max(
        min(balanced_rows, MAX_BLOCK_CELLS // dimensions), k + 1
    )
    block_vectors = index.rows.selectExpr(
        f"place DIV {block_rows} AS block", "vec_id", "vector"
    )
    route = partial(
        _route_queries,
        sphere=index.sphere,
        directory=index.directory,
        block_rows=block_rows,
        radius=radius,
    )
    scan = partial(_scan, dimensions=dimensions, k=k, skip_own=skip_own)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_hits = spark.createDataFrame([], f"{HIT_SCHEMA}, rank int").limit(0)
    for step in _iter_probe_slices(ceil(n_rows / block_rows)):
        thresholds = top_hits.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS to_beat"
        )
        probes = map_batches(
            queries.select("vec_id", "vector").join(thresholds, "vec_id", "left"),
            partial(route, step=step),
            "block long, vec_id long, vector binary, to_beat long",
        )
        hits = map_batches(
            cogroup_by_block(block_vectors, probes, block_rows), scan, HIT_SCHEMA
        )
        ranked = hits.union(top_hits.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_hits = store(ranked.where(col("rank") <= k))
    return top_hits.select("query_id", "rank", "vec_id", "score")


def cogroup_by_block(
    block_vectors: DataFrame, probes: DataFrame, tile_rows: int
) -> DataFrame:
    """Co-partition by ``block`` and ``tile``, sorting a block's vectors before the tile's queries.

    Blocks that no query probes are not shuffled.
    """
    tile_counts = store(
        probes.groupBy("block").agg(F.ceil(count("*") / tile_rows).alias("n_tiles"))
    )
    index_rows = block_vectors.join(tile_counts, "block").selectExpr(
        "*", "explode(sequence(0, n_tiles - 1)) AS tile", "false AS is_query"
    )
    query_rows = lookup(probes, tile_counts, "block").selectExpr(
        "*", "pmod(xxhash64(vec_id), n_tiles) AS tile", "true AS is_query"
    )
    combined = (
        union_by_name([index_rows, query_rows])
        .drop("n_tiles")
        .repartition("block", "tile")
    )
    return combined.sortWithinPartitions(*COGROUP_SORT_COLUMNS, "vec_id")


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, the maximum dimension and the maximum L2 norm."""
    return vectors.selectExpr(
        "count(*)",
        "greatest(max(size(vector)), 1)",
        "greatest(sqrt(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x))), 1D)",
    ).first()


def _iter_probe_slices(n_blocks: int) -> Iterator[slice]:
    """Yield growing slices of a query's sorted blocks; the first only seeds the score threshold."""
    ends = [n_blocks]
    while ends[-1] > isqrt(SEARCH_EXPANSION_FACTOR):
        ends.append(ceil(ends[-1] / SEARCH_EXPANSION_FACTOR))
    return (
        slice(start, stop) for start, stop in pairwise([0, *reversed(ends)]) if stop
    )


def _fit_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit pivots with spherical k-means, initialized from evenly spaced points."""
    pivots = np.unique(
        points[np.linspace(0, len(points) - 1, n_pivots).astype(int)], axis=0
    )
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (points @ pivots.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=pivots, where=norms > ROUNDING_TOLERANCE)
    return pivots


def _assign_to_pivots(
    batches: Batches, sphere: Broadcast[SphereProjection]
) -> Iterator[Columns]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"], sphere.value.dimensions)
        distances = sphere.value.distances(sphere.value.lift(vectors))
        pivot_ids = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        bins = np.minimum(
            min_distances / 2 * ANNULI_PER_PIVOT, ANNULI_PER_PIVOT - 1
        ).astype(np.int64)
        yield {
            "vec_id": batch["vec_id"],
            "vector": _pack_vectors(vectors, sphere.value.radius),
            "annulus": pivot_ids * ANNULI_PER_PIVOT + bins,
            "distance": min_distances,
        }


def _route_queries(
    batches: Batches,
    sphere: Broadcast[SphereProjection],
    directory: Broadcast[AnnulusDirectory],
    block_rows: int,
    radius: float,
    step: slice,
) -> Iterator[Columns]:
    """Route each query to the ``step`` slice of its unpruned blocks, sorted by lower bound."""
    annulus_ends = np.cumsum(directory.value.sizes)
    block_starts = np.arange(0, annulus_ends[-1], block_rows)
    first_annuli = np.searchsorted(annulus_ends, block_starts, "right")
    last_annuli = np.searchsorted(annulus_ends[:-1], block_starts + block_rows)
    batch_size = ceil(
        MAX_CELLS_PER_BATCH / len(block_starts[step]) / sphere.value.dimensions
    )
    for batch in _split_batches(batches, batch_size):
        vectors = _to_matrix(batch["vector"], sphere.value.dimensions)
        probe_blocks = []
        for query, min_score in zip(
            vectors.astype(float), batch["to_beat"].to_pylist()
        ):
            bounds = compute_annulus_bounds(
                query, min_score, sphere.value, directory.value
            )
            bounds = np.minimum(
                np.minimum.reduceat(bounds, first_annuli), bounds[last_annuli]
            )
            probe_blocks.append(
                np.argsort(bounds, kind="stable")[: np.isfinite(bounds).sum()][step]
            )
        rows = np.repeat(np.arange(batch.num_rows), list(map(len, probe_blocks)))
        yield {
            "block": np.concatenate(probe_blocks),
            "vector": _pack_vectors(vectors, radius).take(rows),
            **{name: batch[name].take(rows) for name in ("vec_id", "to_beat")},
        }


def compute_annulus_bounds(
    query: np.ndarray,
    min_score: int | None,
    sphere: SphereProjection,
    directory: AnnulusDirectory,
) -> np.ndarray:
    """Return a lower bound on the distance from the query to each annulus.

    The bound is infinite for annuli that cannot reach ``min_score``. Every search step must produce
    the same order, so this avoids matrix routines, whose rounding is machine-dependent.
    """
    norm = np.sqrt(np.square(query).sum())
    if not norm:
        return np.zeros(len(directory.keys))
    cosines = (sphere.pivots[:, :-1] * (query / norm)).sum(axis=1)
    pivot_distances = _cosine_to_chord_distance(cosines)[
        directory.keys // ANNULI_PER_PIVOT
    ]
    bounds = np.maximum(
        pivot_distances - directory.outer, directory.inner - pivot_distances
    )
    max_distance = (
        np.inf
        if min_score is None
        else _cosine_to_chord_distance(min_score / norm / sphere.radius)
    )
    return np.where(bounds <= max_distance + ROUNDING_TOLERANCE, bounds, np.inf)


def _scan(
    batches: Batches, dimensions: int, k: int, skip_own: bool
) -> Iterator[Columns]:
    """Buffer one block's vectors at a time and score the queries that follow it in the stream."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in zip(
            *arrays.find_runs(*columns_to_numpy(batch, *COGROUP_SORT_COLUMNS))
        )
    )
    current_block = None
    for (block, _, is_query), group in groupby(slices, _get_cogroup_sort_key):
        if not is_query:
            current_block = block
            block_batch = pa.concat_batches(list(group))
            ids = block_batch["vec_id"].to_numpy()
            vectors = _unpack_vectors(block_batch["vector"], dimensions)
        elif block == current_block:
            for queries in _split_batches(
                group, max(MAX_CELLS_PER_BATCH // len(ids), dimensions)
            ):
                yield _find_top_k_hits(queries, ids, vectors, k, skip_own)


def _split_batches(batches: Batches, n_rows: int) -> Batches:
    return (
        batch[i : i + n_rows] for batch in batches for i in range(0, len(batch), n_rows)
    )


def _get_cogroup_sort_key(piece: pa.RecordBatch) -> list:
    return [piece[name][0].as_py() for name in COGROUP_SORT_COLUMNS]


def _find_top_k_hits(
    queries: pa.RecordBatch,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    skip_own: bool,
) -> Columns:
    """Return each query's top ``k`` in a block; ids are sorted, so ties go to the smaller id."""
    query_ids = queries["vec_id"].to_numpy()
    scores = _compute_inner_products(
        _unpack_vectors(queries["vector"], vectors.shape[1]), vectors
    )
    masked_score = -LONG_MAX - 1
    if skip_own:
        scores[query_ids[:, None] == ids] = masked_score
    min_scores = queries["to_beat"].fill_null(-LONG_MAX).to_numpy()
    query_indices = np.arange(len(query_ids))
    hits = []
    for _ in range(min(k, len(ids))):
        top_indices = scores.argmax(axis=1)
        top_scores = scores[query_indices, top_indices]
        hits.append(
            np.stack([query_ids, ids[top_indices], top_scores])[
                :, top_scores >= min_scores
            ]
        )
        scores[query_indices, top_indices] = masked_score
    return dict(zip(("query_id", "vec_id", "score"), np.hstack(hits)))


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, falling back to Python integers if doubles could round."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < MAX_EXACT_DOUBLE:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -LONG_MAX, LONG_MAX).astype(np.int64)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dimensions``."""
    values, offsets = arrays.flatten_lists(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(vectors), sizes.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimensions]


def _pack_vectors(vectors: np.ndarray, radius: float) -> pa.Array:
    """Serialize vectors of norm at most ``radius`` using the narrowest safe integer type."""
    width = next((width for width in (1, 2, 4) if radius < 2 ** (8 * width - 1)), 8)
    offsets = np.arange(len(vectors) + 1) * vectors.shape[1] * width
    return arrays.to_binary_array(vectors.astype(f"<i{width}").ravel(), offsets)


def _unpack_vectors(packed: pa.Array, dimensions: int) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(packed)
    return data.view(f"<i{offsets[1] // dimensions}").reshape(-1, dimensions)


def _cosine_to_chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
