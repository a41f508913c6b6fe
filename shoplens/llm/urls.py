"""Rule-based URL filtering, with character-level language models as a fallback.

The training data consists of rule-matched URLs and any explicitly labelled ones. One Markov model
is trained on allowed URLs and another on blocked URLs, and the remaining URLs are classified by
likelihood ratio. Implemented entirely with the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    greatest,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    struct,
    translate,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from shoplens.functions.joins import lookup, join_group_totals
from shoplens.llm.corpus import store
from shoplens.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"
VERDICTS = (ALLOW, BLOCK)

HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# URLs are padded with these markers. The models back off to a uniform distribution over the alphabet.
START_MARK, END_MARK = "\x02", "\x03"
ALPHABET_SIZE = 128

# N-grams below this count are pruned, which makes the models variable-order.
MIN_GRAM_COUNT = 2

# Log ratios are broadcast for windows with a relative frequency above 1 / N, which keeps the
# broadcast table under N rows. The rest use a shuffle join and are too rare to cause skew.
MAX_BROADCAST_WINDOWS = 250_000

# One in N hosts is held out from training and used to calibrate the scores.
CALIBRATION_FOLDS = 4

# Added to the score variance to avoid overconfidence when there are only a few identical scores.
VARIANCE_FLOOR = 1e-3


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for both models, keyed by ``gram``, and their context length in characters."""

    grams: DataFrame
    order: int


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    block_threshold: float = 0.5,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Classify each ``url`` by its longest matching rule, falling back to its label, then the models.

    Returns one row per input row: ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``,
    ``score`` (the per-character log-likelihood ratio of blocked to allowed) and the calibrated
    ``block_probability``. The models use up to ``order`` characters of context. They are stored as
    a table of every repeated n-gram in the training data, which grows with the input. Scores are
    calibrated on held-out hosts, or on held-out URLs if there are too few hosts.

    ``labelled`` provides additional ``url`` and ``verdict`` examples, which need not appear in
    ``pages``. Conflicting labels resolve to blocked, and null or unknown verdicts are ignored.

    Null URLs are treated as empty, and long URLs are not truncated. Duplicate URLs count as one
    example and get the same result. With too few examples of either verdict the probability is 0.5.
    A probability equal to ``block_threshold`` is allowed. Other columns are ignored, and empty
    input returns no rows.
    """
    distinct_urls = store(_resolve_known_verdicts(pages, rules, labelled))
    is_held_out = _build_holdout_condition(distinct_urls.where("verdict IS NOT NULL"))
    split_urls = distinct_urls.select("url", "verdict", is_held_out.alias("held_out"))
    model = train_url_model(
        split_urls.where("verdict IS NOT NULL AND NOT held_out"), order
    )
    scores = store(score_urls(split_urls, model))
    probability = block_probability(scores.where("verdict IS NOT NULL AND held_out"))
    pages_with_rules = apply_rules(
        pages.select("page_id", _url_or_empty()), rules
    ).drop("verdict")
    calibrated_scores = scores.select("url_key", "verdict", "score", probability)
    scored_pages = lookup(
        pages_with_rules.withColumn("url_key", _hash_url()),
        calibrated_scores,
        "url_key",
    )
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_pages.withColumn(
        "verdict", coalesce("verdict", model_verdict)
    ).select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        "score",
        "block_probability",
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    The host is parsed after the first ``://`` and ASCII-lowercased. If there is no ``://``, host
    and path are both empty. Ties between rules of equal length are broken by list order.
    """
    host, path = (regexp_extract(_url_or_empty(), HOST_PATH_PATTERN, n) for n in (1, 2))
    url_parts = {
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
    }
    rule_matches = [
        when(_matches_rule(rule), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return pages.withColumns(url_parts).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def train_url_model(examples: DataFrame, order: int) -> UrlModel:
    """Fit both models on distinct ``url`` and ``verdict`` rows; other columns are ignored."""
    suffixes = array(*(right("window", lit(size)) for size in range(1, order + 2)))
    gram_counts = (
        _explode_char_windows(examples.select("url", "verdict"), order)
        .groupBy("window")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
        .select(explode(suffixes).alias("gram"), *VERDICTS)
        .groupBy("gram")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
    )
    return UrlModel(
        store(gram_counts.where(col(ALLOW) + col(BLOCK) >= MIN_GRAM_COUNT)), order
    )


def block_probability(held_out: DataFrame) -> Column:
    """Map ``score`` to a block probability, calibrated on held-out ``score`` and ``verdict`` rows.

    Assumes each verdict's scores are normally distributed with a shared variance. Priors are equal,
    because the share of URLs blocked by rules says nothing about the URLs that match no rule.
    """
    moments = avg("score").alias("mean"), var_pop("score").alias("variance")
    stats_by_verdict = {
        row.verdict: row for row in held_out.groupBy("verdict").agg(*moments).collect()
    }
    log_odds = lit(0.0)
    if len(stats_by_verdict) == len(VERDICTS):
        allowed = stats_by_verdict[ALLOW]
        blocked = stats_by_verdict[BLOCK]
        variance = (allowed.variance + blocked.variance) / 2 + VARIANCE_FLOOR
        slope = max(blocked.mean - allowed.mean, 0) / variance
        log_odds = slope * (col("score") - (allowed.mean + blocked.mean) / 2)
    return (1 / (1 + exp(-log_odds))).alias("block_probability")


def score_urls(
    urls: DataFrame, model: UrlModel, max_broadcast_windows: int = MAX_BROADCAST_WINDOWS
) -> DataFrame:
    """Return distinct rows with a ``score`` column added and ``url`` replaced by ``url_key``.

    The key is a digest, which avoids copying the full URL into every exploded character row.
    ``max_broadcast_windows`` only affects the join strategy.
    """
    windows = _explode_char_windows(
        urls.withColumn("url_key", _hash_url()), model.order
    )
    window_counts = store(windows.groupBy("window").count())
    ratios = store(
        compute_window_log_ratios(window_counts.select("window"), model)
    ).hint("merge")
    counts_with_total = join_group_totals(
        window_counts, window_counts.agg(F.sum("count").alias("total"))
    )
    hot_windows = counts_with_total.where(
        col("count") / col("total") * max_broadcast_windows > 1
    )
    hot_ratios = broadcast(store(hot_windows.select("window").join(ratios, "window")))

    rare_windows = windows.join(hot_ratios, "window", "left_anti").join(
        ratios, "window"
    )
    scored_windows = windows.join(hot_ratios, "window").unionByName(rare_windows)
    return scored_windows.groupBy(windows.drop("window").columns).agg(
        avg("ratio").alias("score")
    )


def compute_window_log_ratios(windows: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the blocked-to-allowed log ``ratio`` for the last character of each distinct ``window``.

    Uses Witten-Bell smoothing: each context backs off to the next shorter one with a weight
    proportional to its number of distinct continuations, and backs off fully if unseen. Distinct
    suffixes are processed shortest first, so the rows per join key are bounded by the alphabet size.
    """
    total_counts = [F.sum(name).alias(name) for name in VERDICTS]
    distinct_counts = [count_if(col(name) > 0).alias(name) for name in VERDICTS]
    probabilities = None
    for context_length in range(model.order + 1):
        context = left("gram", lit(context_length)).alias("context")
        grams = model.grams.where(length("gram") == context_length + 1)
        context_stats = grams.groupBy(context).agg(
            struct(*total_counts).alias("total"),
            struct(*distinct_counts).alias("kinds"),
        )
        suffixes = windows.select(
            right("window", lit(context_length + 1)).alias("gram")
        ).distinct()
        gram_stats = (
            suffixes.hint("merge")
            .join(grams.select("gram", struct(*VERDICTS).alias("seen")), "gram", "left")
            .select("*", context, right("gram", lit(context_length)).alias("ending"))
            .join(context_stats.hint("merge"), "context", "left")
        )
        if probabilities is None:
            gram_stats = gram_stats.withColumns(
                dict.fromkeys(VERDICTS, lit(1 / ALPHABET_SIZE))
            )
        else:
            gram_stats = gram_stats.join(probabilities.hint("merge"), "ending")
        probabilities = gram_stats.select(
            col("gram").alias("ending"), *map(_interpolate_probability, VERDICTS)
        )
    log_ratio = log(BLOCK) - log(ALLOW)
    return probabilities.select(col("ending").alias("window"), log_ratio.alias("ratio"))


def _resolve_known_verdicts(
    pages: DataFrame, rules: Sequence[UrlRule], labelled: DataFrame | None
) -> DataFrame:
    """Return each distinct ``url`` with its ``host`` and ``verdict``, preferring rules over labels."""
    urls = pages.select(_url_or_empty(), lit(None).cast("boolean").alias("is_blocked"))
    if labelled is not None:
        valid_labels = labelled.where(col("verdict").isin(*VERDICTS))
        urls = urls.union(valid_labels.select(_url_or_empty(), col("verdict") == BLOCK))
    distinct_urls = urls.groupBy("url").agg(bool_or("is_blocked").alias("is_blocked"))
    label = when(col("is_blocked"), BLOCK).when(~col("is_blocked"), ALLOW)
    verdict = coalesce("verdict", label).alias("verdict")
    return apply_rules(distinct_urls, rules).select("url", "host", verdict)


def _build_holdout_condition(examples: DataFrame) -> Column:
    """Hold out by host if both splits then contain both verdicts; otherwise hold out by URL."""
    by_host, by_url = (
        xxhash64(name) % CALIBRATION_FOLDS == 0 for name in ("host", "url")
    )
    n_groups = examples.select(by_host, "verdict").distinct().count()
    return by_host if n_groups == 2 * len(VERDICTS) else by_url


def _interpolate_probability(verdict: str) -> Column:
    gram_count, context_count, distinct_count = (
        col(name)[verdict] for name in ("seen", "total", "kinds")
    )
    backoff = greatest(distinct_count, lit(1))
    probability = (zeroifnull(gram_count) + backoff * col(verdict)) / (
        zeroifnull(context_count) + backoff
    )
    return probability.alias(verdict)


def _explode_char_windows(urls: DataFrame, order: int) -> DataFrame:
    """Return one row per character and end marker, with ``order`` characters of preceding context."""
    padded_url = concat(lit(START_MARK * order), lower("url"), lit(END_MARK))
    windows = regexp_extract_all(padded_url, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    # Small inputs explode into many rows, so use an explicit partition count that AQE won't coalesce.
    repartitioned = urls.repartition(get_shuffle_partitions(urls.sparkSession), "url")
    return repartitioned.withColumn("window", explode_outer(windows)).drop("url")


def _url_or_empty() -> Column:
    return coalesce("url", lit("")).alias("url")


def _hash_url() -> Column:
    return sha2("url", 224)


def _matches_rule(rule: UrlRule) -> Column:
    matches_host = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    return matches_host & col("path").startswith(rule.path)
