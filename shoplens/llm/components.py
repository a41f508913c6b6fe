"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.joins import lookup
from shoplens.llm.corpus import store
from shoplens.sources.scratch import keeps_only_result


@keeps_only_result
def component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` holds edges with ``high`` > ``low``. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), which never increase the edge count and converge in few iterations even
    on long chains. Each step is an aggregation and a salted join, so a node's neighbours are never
    collected in a single task.
    """
    while True:
        grandparents = _get_min_parents(links).withColumnRenamed("high", "low")
        large_star = lookup(links, grandparents, "low").selectExpr(
            "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
        )
        large_star = store(large_star)
        small_star = lookup(
            large_star, _get_min_parents(large_star), "high"
        ).selectExpr(
            "if(low = parent, high, low) AS high",
            "parent AS low",
            "moved OR low > parent AS moved",
        )
        links = store(
            small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        if links.where("moved").isEmpty():
            return links.selectExpr("high AS node", "low AS root")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run a task-local union-find, updating ``roots`` in place to each component's minimum node."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("parent"))
