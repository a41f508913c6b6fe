"""Per-language collocation mining using best-first branch and bound.

Phrases form a prefix tree in which each child appends one word to its parent. A phrase is never
more frequent than its prefix, and the suffix after its first word is at least as frequent as the
phrase. So for a prefix with count a whose first word has count w, the score of the counts a, w and
a is an *upper bound* for the prefix and its entire subtree.

A prefix is *open* until its one-word extensions have been counted, which both generates its
children and determines whether a longer phrase subsumes it. Each pass over the corpus expands the
open prefixes with the highest bounds. The search ends for a language once every open bound is below
its k-th best score, so all phrases tied at that rank are resolved too.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, lit

from shoplens.functions.expressions import to_aliased_columns
from shoplens.functions.joins import lookup
from shoplens.functions.ranking import sort_rows
from shoplens.llm.corpus import store, sanitize_text
from shoplens.llm.language import UNDETERMINED
from shoplens.llm.phrase_counts import (
    count_extensions,
    count_words,
    build_phrase_filter,
)
from shoplens.sources.scratch import keeps_only_result

logger = logging.getLogger(__name__)

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000

# Dropping subsumed phrases promotes lower-ranked ones, so the first pass expands down to this
# multiple of ``top``. The limit doubles on each pass, keeping the number of passes logarithmic.
INITIAL_EXPANSION_FACTOR = 4


@keeps_only_result
def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_pct: int = 80,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``, with their ``rank``, counts and ``score``.

    Texts are lowercased (A-Z only) and tokenized on spaces and tabs; no phrase crosses a line break
    or any of ``.,;:!?``. A candidate has 2 to ``max_words`` words and a ``count`` of at least
    ``min_count``, including overlapping occurrences. Its score is the minimum Dice coefficient over
    all split points, in millionths rounded down; ``left_count`` and ``right_count`` come from the
    first split with that score. A candidate is dropped if a longer candidate containing it has at
    least ``absorbed_pct`` percent of its count. ``total_words`` is the language's total word count.

    Ties are broken by higher count, then by phrase in byte order. A null ``lang`` becomes ``und``.
    Null and empty texts have no words, long texts are not truncated, and duplicate rows are each
    counted. Ids and other columns are ignored, and a language without candidates returns no rows.
    """
    if top < 1 or min_count < 1 or max_words < 2:
        raise ValueError("top and min_count must be positive, and max_words at least 2")
    lang = coalesce(col("lang"), lit(UNDETERMINED))
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    unigrams = count_words(texts, min_count)
    roots = unigrams.where("phrase != ''").withColumn(
        "prefix_counts", array().cast("array<long>")
    )
    unigram_filter = build_phrase_filter(roots)
    bigrams = count_extensions(texts, unigram_filter, unigram_filter, min_count)
    short_ngrams = unigrams.union(bigrams)
    bigram_filter = build_phrase_filter(bigrams)

    expansion_limit = top * INITIAL_EXPANSION_FACTOR
    tree = _rank_and_prune(
        _score_child_phrases(roots, bigrams, unigrams, max_words), top, expansion_limit
    )
    while n_to_expand := (to_expand := tree.where("is_due")).count():
        logger.info("Expanding %d prefixes", n_to_expand)
        extensions = count_extensions(
            texts,
            build_phrase_filter(_get_suffixes(to_expand)),
            bigram_filter,
            min_count,
        )
        children = _score_child_phrases(
            to_expand, extensions, short_ngrams.union(extensions), max_words
        )
        retained = tree.where("NOT is_due").unionByName(
            _drop_subsumed_phrases(to_expand, extensions, absorbed_pct)
        )
        expansion_limit *= 2
        tree = _rank_and_prune(
            children.union(retained.select(children.columns)), top, expansion_limit
        )

    totals = store(
        unigrams.where("phrase = ''").selectExpr("lang", "count AS total_words")
    )
    return lookup(tree.where(col("rank") <= top), totals, "lang").select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "total_words",
        "score",
    )


def dice_score_sql(count: str, left_count: str, right_count: str) -> str:
    """Build SQL for the Dice score of one split, using decimals so 64-bit counts can't overflow."""
    count, left_count = (
        f"CAST({operand} AS decimal(20, 0))" for operand in (count, left_count)
    )
    return f"{2 * MAX_SCORE} * {count} DIV ({left_count} + {right_count})"


def _score_child_phrases(
    parents: DataFrame, extensions: DataFrame, suffixes: DataFrame, max_words: int
) -> DataFrame:
    """Score the ``extensions`` that append a word to a parent, using counts from ``suffixes``."""
    parent_counts = parents.selectExpr(
        _join_key_sql("phrase"), "array_append(prefix_counts, count) AS prefix_counts"
    )
    children = lookup(
        extensions.selectExpr("*", _join_key_sql(_subphrase_sql("1", "1"))),
        parent_counts,
        "key",
        "inner",
    )
    splits = children.drop("key").selectExpr(
        "*", "posexplode(prefix_counts) AS (cut, left_count)"
    )
    splits = store(
        splits.selectExpr("*", _join_key_sql(_subphrase_sql("cut + 2", "0")))
    )
    splits = lookup(
        splits,
        suffixes.selectExpr(_join_key_sql("phrase"), "count AS right_count"),
        "key",
        "inner",
    )
    score = dice_score_sql("count", "left_count", "right_count")
    return (
        splits.groupBy("lang", "phrase", "count", "prefix_counts")
        .agg(
            *to_aliased_columns(
                weakest=f"min(struct({score} AS score, cut, left_count, right_count))"
            )
        )
        .selectExpr(
            "*",
            "weakest.*",
            f"{dice_score_sql('count', 'prefix_counts[0]', 'count')} AS bound",
            f"size(prefix_counts) + 1 < {max_words} AS is_open",
        )
        .drop("weakest", "cut")
    )


def _get_suffixes(prefixes: DataFrame) -> DataFrame:
    """Return the prefixes and their multi-word suffixes, which extend to the child suffixes."""
    starts = prefixes.selectExpr(
        "*", "explode(sequence(1, size(prefix_counts))) AS start"
    )
    return starts.selectExpr("lang", f"{_subphrase_sql('start', '0')} AS phrase")


def _drop_subsumed_phrases(
    expanded: DataFrame, extensions: DataFrame, absorbed_pct: int
) -> DataFrame:
    """Drop expanded phrases that a longer phrase subsumes, and mark the rest as closed.

    Checking one-word extensions is sufficient, since longer extensions are never more frequent.
    """
    subphrases = extensions.selectExpr(
        "*",
        f"explode(array({_subphrase_sql('1', '1')}, {_subphrase_sql('2', '0')})) AS part",
    )
    max_counts = subphrases.groupBy("lang", *to_aliased_columns(phrase="part")).agg(
        *to_aliased_columns(around="max(count)")
    )
    not_subsumed = f"around IS NULL OR 100BD * around < {absorbed_pct}BD * count"
    retained = expanded.join(max_counts, ["lang", "phrase"], "left").where(not_subsumed)
    return retained.drop("around").withColumn("is_open", lit(False))


def _rank_and_prune(tree: DataFrame, top: int, reach: int) -> DataFrame:
    """Add ``rank``, prune phrases that cannot make the ``top``, and flag those to expand next.

    The score at rank ``top`` among closed phrases never decreases, so anything bounded below it is
    pruned permanently. While any open bound is at least the score at rank ``top`` among all
    phrases, open phrases whose bound is at least the score at rank ``reach`` are marked ``is_due``.
    """
    sorted_tree = sort_rows(tree, [desc("score"), desc("count"), "phrase"], by=["lang"])
    ranked = store(sorted_tree.running_totals(rank="1", closed="int(NOT is_open)"))
    thresholds = ranked.groupBy("lang").agg(
        *to_aliased_columns(
            floor=f"max(if(closed >= {top}, score, 0))",
            last_wanted=f"max(if(rank >= {top}, score, 0))",
            last_reached=f"max(if(rank >= {reach}, score, 0))",
            best_bound="max(if(is_open, bound, -1))",
        )
    )
    should_expand = "is_open AND best_bound >= last_wanted AND bound >= last_reached"
    candidates = lookup(ranked, store(thresholds), "lang").where(
        "if(is_open, bound, score) >= floor"
    )
    return store(
        candidates.select(
            *tree.columns, "rank", *to_aliased_columns(is_due=should_expand)
        )
    )


def _subphrase_sql(start: str, n_trailing: str) -> str:
    """Build SQL to slice ``phrase`` from word ``start`` (1-based), less ``n_trailing`` words."""
    words = "split(phrase, ' ')"
    return f"array_join(slice({words}, {start}, size({words}) - ({start}) + 1 - {n_trailing}), ' ')"


def _join_key_sql(phrase: str) -> str:
    """Build SQL for a join ``key`` of language and phrase; no phrase contains the ``:``."""
    return f"concat(lang, ':', {phrase}) AS key"
