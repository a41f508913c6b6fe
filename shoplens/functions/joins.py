"""Join, repartition and aggregation helpers for large tables and skewed keys."""

from __future__ import annotations

import logging
from collections.abc import Hashable, Mapping, Sequence
from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from shoplens.functions.expressions import null_as_false, to_aliased_columns, quoted
from shoplens.functions.sizing import (
    can_broadcast,
    fits_in_task_memory,
    estimate_partitions,
)
from shoplens.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

# Fraction of the key column sampled to detect hot keys. Sampling only affects partitioning;
# every row is still joined.
SKEW_SAMPLE_FRACTION = 0.01

# Minimum share of rows for a key to count as hot, which caps the number of hot keys at 1,000.
# Milder skew is left to adaptive query execution (AQE).
MIN_HOT_KEY_SHARE = 0.001

# Target size of each salt bucket, as a fraction of an average shuffle partition.
SALT_BUCKET_SIZE_RATIO = 0.5

# Hot key shares per DataFrame and key column, cached for as long as the DataFrame is referenced.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, dict[Hashable, float]]] = (
    WeakKeyDictionary()
)


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
    partitions: int | None = None,
    keep_salt: bool = False,
) -> DataFrame:
    """Join a fact table to a dimension table that has one or a few rows per key.

    If either side is under the session's broadcast threshold, this is a plain join. Otherwise it
    is a shuffle join, and each hot key (including null) is salted in proportion to its share of
    rows. The dimension's size is estimated as passed, so select only the required columns.

    ``keys_from`` is the stored table that the fact keys come from. Passing it lets hot key
    detection scan a single column once instead of recomputing ``fact_df``.

    If ``partitions`` is set, the facts are always shuffled into that many partitions, which bounds
    the data per task when the result is later sorted or grouped by the key. To keep that bound
    with hot keys, set ``keep_salt`` to retain any ``_salt`` column and group with
    ``aggregate_by_key``.
    """
    key_source_df = fact_df if keys_from is None else keys_from
    if not partitions and (can_broadcast(dim_df) or can_broadcast(key_source_df)):
        return fact_df.join(dim_df, key, how)
    hot_keys = detect_hot_keys(key_source_df, key, partitions)
    return salted_join(fact_df, dim_df, key, hot_keys, how, partitions, keep_salt)


def maybe_repartition(rows: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys``, or return the input unchanged if ``partitions`` is None."""
    return rows.repartition(partitions, *keys) if partitions else rows


def prepare_join_dimension(
    dim_df: DataFrame, key: str, partitions: int | None
) -> DataFrame:
    """Hint a sort-merge join if Spark might broadcast a dimension too large for task memory.

    Spark decides to broadcast based on compressed size, which can give every task a hash table of
    millions of orders. The dimension is returned unchanged if ``partitions`` is None.
    """
    if (
        partitions
        and can_broadcast(dim_df.select(key))
        and not fits_in_task_memory(dim_df)
    ):
        return dim_df.hint("merge")
    return dim_df


def repartition_if_large(
    rows: DataFrame,
    *keys: str,
    keys_from: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Repartition large inputs by ``keys`` to fit in memory, leaving small inputs unchanged.

    Grouping by the keys and any additional columns then needs no extra shuffle. Hot values of the
    first key are salted as in ``lookup``; grouping merges their buckets after partial aggregation.
    """
    partitions = partitions or estimate_partitions(rows)
    hot_keys = partitions and detect_hot_keys(
        rows if keys_from is None else keys_from, keys[0], partitions
    )
    if not hot_keys:
        return maybe_repartition(rows, partitions, *keys)
    return (
        _add_salt(rows, keys[0], hot_keys)
        .repartition(partitions, *keys, "_salt")
        .drop("_salt")
    )


def aggregate_by_key(
    rows: DataFrame,
    key: str,
    partitions: int | None,
    by: Sequence[str] = (),
    **agg_exprs: str,
) -> DataFrame:
    """Compute sums and counts per ``key`` and ``by`` columns for rows already partitioned by key.

    Rows with a ``_salt`` column are first aggregated within their partitions, and the partial
    results are then merged in ``partitions`` partitions. Without an explicit count, Spark would
    shuffle all keys into a few large tasks.
    """
    if "_salt" not in rows.columns:
        return rows.groupBy(*by, key).agg(*to_aliased_columns(**agg_exprs))
    partial_df = rows.groupBy(*by, key, "_salt").agg(*to_aliased_columns(**agg_exprs))
    final_aggs = [
        F.sum(name).cast(partial_df.schema[name].dataType).alias(name)
        for name in agg_exprs
    ]
    return (
        maybe_repartition(partial_df, partitions, key)
        .groupBy(*by, key)
        .agg(*final_aggs)
    )


def aggregate_distinct_by_key(
    rows: DataFrame, key: str, keys_from: DataFrame | None = None, **agg_exprs: str
) -> DataFrame:
    """Deduplicate rows, then compute sums and counts per key in partitions that fit in memory.

    Both steps share one shuffle. Hot keys are salted by row hash, so duplicates share a bucket.
    """
    partitions = estimate_partitions(rows)
    hot_keys = partitions and detect_hot_keys(
        rows if keys_from is None else keys_from, key, partitions
    )
    salt_cols = (
        {"_salt": pmod(F.hash(*rows.columns), _salt_bucket_count(key, hot_keys))}
        if hot_keys
        else {}
    )
    partitioned_df = maybe_repartition(
        rows.withColumns(salt_cols), partitions, key, *salt_cols
    )
    return aggregate_by_key(partitioned_df.distinct(), key, partitions, **agg_exprs)


def detect_hot_keys(
    rows: DataFrame, key: str, partitions: int | None = None
) -> dict[Hashable, int]:
    """Map each key value too frequent for one salt bucket to the number of buckets it needs."""
    cached_shares = _hot_key_cache.setdefault(rows, {})
    if key not in cached_shares:
        cached_shares[key] = _large_shares(rows, key)
    total_buckets = (
        partitions or get_shuffle_partitions(rows.sparkSession)
    ) / SALT_BUCKET_SIZE_RATIO
    bucket_counts = {
        value: ceil(share * total_buckets)
        for value, share in cached_shares[key].items()
    }
    return {
        value: num_buckets
        for value, num_buckets in bucket_counts.items()
        if num_buckets > 1
    }


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    hot: Mapping[Hashable, int],
    how: str = "left",
    partitions: int | None = None,
    keep_salt: bool = False,
) -> DataFrame:
    """Join by salting the fact rows of each ``hot`` key and replicating its dimension rows.

    The salt hashes the source partition ID with the fact's first non-key column. This spreads even
    identical rows and, unlike a random or sequential number, assigns each row to the same bucket
    when a task is retried.
    """
    if not hot:
        dim_df = prepare_join_dimension(dim_df, key, partitions)
        return maybe_repartition(fact_df, partitions, key).join(dim_df, key, how)
    logger.info(
        "Splitting %d hot value(s) of %s into %d parts",
        len(hot),
        key,
        sum(hot.values()),
    )
    salted_df = maybe_repartition(
        _add_salt(fact_df, key, hot), partitions, key, "_salt"
    )
    replicated_df = dim_df.withColumn(
        "_salt", explode(sequence(lit(0), _salt_bucket_count(key, hot) - 1))
    )
    # Spark's size estimate ignores the replicated rows, so force a sort-merge join over a broadcast.
    joined_df = salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how)
    return joined_df if keep_salt else joined_df.drop("_salt")


def with_match_flag(
    rows: DataFrame, other_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other_df``.

    ``rows`` should be unique on the key. ``other_df`` may contain duplicate keys, since it is
    deduplicated before the join.
    """
    keys_df = repartition_if_large(
        other_df.select(key),
        key,
        keys_from=other_df,
        partitions=estimate_partitions(rows, other_df),
    )
    flags_df = keys_df.distinct().selectExpr(key, f"true AS {name}")
    return rows.join(flags_df, key, "left").selectExpr(
        *rows.columns, f"{null_as_false(name)} AS {name}"
    )


def join_group_totals(
    rows: DataFrame, totals_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's totals. ``totals_df`` must have one row per group.

    The join is null-safe. If ``by`` is empty, the single row of totals is attached as a scalar
    subquery, which avoids a join and a shuffle.
    """
    measures = ", ".join(quoted(name) for name in totals_df.columns if name not in by)
    if not by:
        with_totals_df = rows.withColumn(
            "_totals", totals_df.selectExpr(f"struct({measures})").scalar()
        )
        return with_totals_df.select("*", "_totals.*").drop("_totals")
    join_key_expr = f"struct({', '.join(by)}) AS _group"
    keyed_totals_df = totals_df.selectExpr("*", join_key_expr).drop(*by)
    return (
        rows.selectExpr("*", join_key_expr)
        .join(keyed_totals_df, "_group")
        .drop("_group")
    )


def _salt_bucket_count(key: str, hot: Mapping[Hashable, int]) -> Column:
    """Return a column with the number of salt buckets for each row's key."""
    hot_values = [value for value in hot if value is not None]
    num_buckets = when(isnull(key), hot.get(None, 1))
    if hot_values:
        index = array_position(lit(hot_values), col(key)) - 1
        num_buckets = num_buckets.when(
            col(key).isin(hot_values), lit([hot[v] for v in hot_values])[index]
        )
    return num_buckets.otherwise(1)


def _add_salt(rows: DataFrame, key: str, hot: Mapping[Hashable, int]) -> DataFrame:
    salt_hash = F.hash(spark_partition_id(), *rows.drop(key).columns[:1])
    return rows.withColumn("_salt", pmod(salt_hash, _salt_bucket_count(key, hot)))


def _large_shares(rows: DataFrame, key: str) -> dict[Hashable, float]:
    """Estimate each frequent key value's share of rows from a sample, in descending order."""
    counts_df = (
        rows.select(key)
        .sample(fraction=SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
    )
    with_total_df = join_group_totals(
        counts_df, counts_df.selectExpr("sum(count) AS probed")
    )
    frequent_df = with_total_df.where(
        f"count > 1 AND count >= {MIN_HOT_KEY_SHARE} * probed"
    )
    shares = frequent_df.selectExpr(key, "count / probed AS share").collect()
    return dict(sorted(map(tuple, shares), key=lambda pair: -pair[1]))
