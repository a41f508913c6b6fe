"""Language identification with span-level labels for mixed-language text.

Each word's script narrows down the candidate languages, which are scored with naive Bayes on the
word's character n-grams. Viterbi decoding then finds the best label sequence, applying a fixed
penalty for each language switch.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, pmod, struct

from shoplens.functions.expressions import quoted
from shoplens.llm import arrays
from shoplens.llm.corpus import doc_key, sanitize_text
from shoplens.llm.words import (
    IDEOGRAPH_RANGES,
    WordBlock,
    major_categories,
    split_words,
)
from shoplens.llm.workers import (
    Batches,
    Columns,
    map_batches,
    prepare_workers,
    release_memory,
    iter_slices_by_size,
)

UNDETERMINED = "und"

# Unicode ranges of the major writing systems. All other letters map to one catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": IDEOGRAPH_RANGES,
}
N_SCRIPTS = len(SCRIPT_RANGES) + 1

# Minimum fraction of a language's training words a script needs to count as one of its scripts.
MIN_SCRIPT_SHARE = 0.01

# Features are hashed into a fixed number of buckets, so the model takes 1 MB per language.
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
MAX_LANGUAGES = 256

# Interpolation weight of the background distribution, which is pooled over all languages.
SMOOTHING = 0.1

# Each letter appears in three overlapping, highly correlated n-grams, so their scores are averaged.
GRAM_OVERLAP = 3

# Per-word scores in nats: the floor for languages that use the word's script, and the fixed score
# for those that don't.
WORST_WORD_SCORE = -8.0
WRONG_SCRIPT_SCORE = -1000.0
SWITCH_PENALTY = 12.0

# Limit on (text bytes x number of languages) that a task labels at once.
TRELLIS_SIZE_LIMIT = 6 << 20

# Maximum words per lane, the chunk of a text that Viterbi decoding processes sequentially.
LANE_WORDS = 256

RESULT_TYPE = (
    "struct<lang: string, score: double, n_words: long, "
    "spans: array<struct<lang: string, start: long, stop: long>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Trained language identification model. Both matrices have one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray  # one row per feature
    written_in: np.ndarray  # one row per script


def train_language_model(
    docs: DataFrame, docs_per_language: int = 5000
) -> LanguageModel:
    """Train a model on the ``text`` of rows with a non-null ``lang``.

    Languages with more than ``docs_per_language`` rows are downsampled to about that many by
    document hash. If no rows are labelled, the model has no languages.
    """
    labelled_df = docs.where("lang IS NOT NULL")
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = tuple(sorted(doc_counts))
    counts = np.zeros((N_FEATURES + N_SCRIPTS, len(languages)))
    if languages:
        label = array_position(lit(list(languages)), col("lang")) - 1
        bucket = pmod(
            doc_key(docs), lit([doc_counts[lang] for lang in languages])[label]
        )
        sample_df = labelled_df.where(bucket < docs_per_language)
        train_df = sample_df.select(label.alias("label"), sanitize_text().alias("text"))
        count_fn = partial(_count_features, n_languages=len(languages))
        counts_df = map_batches(train_df, count_fn, "cell long, count long")
        totals = counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    feature_probs, script_probs = (
        table / np.maximum(table.sum(axis=0), 1)
        for table in np.split(counts, [N_FEATURES])
    )
    background = (feature_probs.sum(axis=1, keepdims=True) + 1 / N_FEATURES) / (
        len(languages) + 1
    )
    smoothed = (1 - SMOOTHING) * feature_probs + SMOOTHING * background
    written_in = script_probs >= MIN_SCRIPT_SHARE
    return LanguageModel(languages, np.log(smoothed).astype(np.float32), written_in)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``n_words`` and ``spans`` for each input row.

    Each span is a character range in a single language. ``lang`` is the language with the most
    letters, with ties broken by name. ``score`` (0 to 1) is that language's fraction of the
    letters, weighted by each span's probability. Letters in a script that no known language uses
    lower the score.

    Predictions use only the text, which is never truncated. Null texts, texts with no letters and
    a model with no languages give ``und``, score 0 and no spans. Empty input returns no rows.
    """
    prediction = _make_language_udf(docs.sparkSession, model, switch_penalty)(
        sanitize_text()
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Sequence[str] = (),
) -> DataFrame:
    """Keep rows that contain a letter, reach ``min_score`` and match ``languages``, if given.

    The input columns are preserved, but ``lang``, if present, is overwritten with the prediction.
    The default threshold accepts an even mix of up to three known languages. It is not applied if
    the model has no languages, since such a model cannot score any text.
    """
    # Mark the UDF nondeterministic so Spark doesn't evaluate it a second time for the filter.
    predict = _make_language_udf(
        docs.sparkSession, model, SWITCH_PENALTY
    ).asNondeterministic()
    df = docs.select(struct("*").alias("row"), predict(sanitize_text()).alias("found"))
    df = df.where(
        f"found.n_words > 0 AND found.score >= {min_score if model.languages else 0}"
    )
    filtered_df = df.where(col("found.lang").isin(list(languages))) if languages else df
    columns = (
        f"{'found' if name == 'lang' else 'row'}.{quoted(name)}"
        for name in docs.columns
    )
    return filtered_df.select(*columns)


def label_texts(
    texts: Sequence[str], model: LanguageModel, switch_penalty: float
) -> pa.Array:
    """Compute the ``identify_languages`` results for a batch of texts as an Arrow struct array."""
    lang_codes = pa.array([*model.languages, UNDETERMINED], pa.string())
    if not model.languages:
        zero_params = np.zeros((N_FEATURES, 1), np.float32), np.zeros(
            (N_SCRIPTS, 1), bool
        )
        model = LanguageModel((UNDETERMINED,), *zero_params)
    blocks = [
        _score_words(words, model) for words in split_words(texts, with_digits=False)
    ]
    rows, starts, lengths, is_known_script, scores = map(np.concatenate, zip(*blocks))
    n_words = np.bincount(rows, minlength=len(texts))
    labels = viterbi(scores, n_words, switch_penalty)

    run_starts, run_stops = arrays.find_runs(rows, labels)
    span_rows = rows[run_starts]
    span_labels = labels[run_starts]
    span_scores = np.add.reduceat(scores, run_starts).astype(float)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    span_probs = likelihoods[np.arange(len(run_starts)), span_labels] / likelihoods.sum(
        axis=1
    )
    known_letters = np.add.reduceat(lengths * is_known_script, run_starts)
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letter_counts, (span_rows, span_labels), known_letters)
    np.add.at(weighted_counts, (span_rows, span_labels), known_letters * span_probs)
    best_labels = letter_counts.argmax(axis=1)
    total_letters = np.maximum(np.bincount(rows, lengths, len(texts)), 1)

    stops = starts[run_stops - 1] + lengths[run_stops - 1]
    spans = pa.StructArray.from_arrays(
        [
            lang_codes.take(span_labels),
            starts[run_starts].astype(np.int64),
            stops.astype(np.int64),
        ],
        ["lang", "start", "stop"],
    )
    fields = {
        "lang": lang_codes.take(
            np.where(n_words > 0, best_labels, len(lang_codes) - 1)
        ),
        "score": weighted_counts[np.arange(len(texts)), best_labels] / total_letters,
        "n_words": n_words,
        "spans": arrays.to_list_array(spans, span_rows, len(texts)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def viterbi(
    scores: np.ndarray, n_words: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximize total score minus switch penalties, for concatenated texts.

    Ties go to the next word's language, then to the lowest language index.
    """

    def forward_step(cost: np.ndarray, words: np.ndarray) -> np.ndarray:
        cost = np.minimum(cost, switch_penalty) - scores.take(words, axis=0)
        return cost - np.minimum.reduce(cost, axis=1, keepdims=True)

    # Cost of the best path ending in each language, relative to the overall best path.
    # Stored in reverse word order for backtracking.
    costs = _vectorized_scan(
        forward_step, np.zeros(scores.shape[1], scores.dtype), n_words
    )[::-1]
    best_labels = costs.argmin(axis=1)
    within_penalty = costs <= switch_penalty

    def backtrack_step(next_labels: np.ndarray, words: np.ndarray) -> np.ndarray:
        keep_label = (next_labels >= 0) & within_penalty[words, next_labels]
        return np.where(keep_label, next_labels, best_labels[words])

    return _vectorized_scan(backtrack_step, np.array(-1), n_words[::-1])[::-1]


def _vectorized_scan(
    step: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    """Return the state at each word, where ``step`` maps (previous states, word indices) to states.

    Texts are split into lanes that advance in lockstep, one word at a time. Each lane begins from
    ``start`` and is recomputed until its initial state equals the previous lane's final state.
    This usually converges immediately, because best paths depend little on distant history.
    """
    n_lanes = -(-n_words // LANE_WORDS)
    lane_offsets = LANE_WORDS * arrays.concat_ranges(np.zeros_like(n_lanes), n_lanes)
    lane_starts = (
        np.repeat(arrays.sizes_to_offsets(n_words)[:-1], n_lanes) + lane_offsets
    )
    lane_sizes = np.minimum(np.repeat(n_words, n_lanes) - lane_offsets, LANE_WORDS)
    states = np.empty((n_words.sum(), *start.shape), start.dtype)
    initial_states = np.repeat(start[None], len(lane_starts), axis=0)
    pending = np.arange(len(lane_starts))
    dependent_lanes = np.flatnonzero(lane_offsets)
    while len(pending):
        # Sort lanes by descending length so that the active ones always form a prefix.
        pending = pending[np.argsort(-lane_sizes[pending], kind="stable")]
        state = initial_states[pending]
        word_indices = lane_starts[pending]
        for n_active in np.searchsorted(
            -lane_sizes[pending], -np.arange(lane_sizes[pending[0]])
        ).tolist():
            word_indices = word_indices[:n_active]
            states[word_indices] = state = step(state[:n_active], word_indices)
            word_indices += 1
        prev_states = states[lane_starts[dependent_lanes] - 1]
        pending = np.unique(
            dependent_lanes[
                np.nonzero(prev_states != initial_states[dependent_lanes])[0]
            ]
        )
        initial_states[dependent_lanes] = prev_states
    return states


def _make_language_udf(
    spark: SparkSession, model: LanguageModel, switch_penalty: float
) -> Callable:
    prepare_workers(spark)
    model_bc = spark.sparkContext.broadcast(model)
    max_bytes = TRELLIS_SIZE_LIMIT // max(len(model.languages), 1)

    @arrow_udf(RESULT_TYPE)
    def predict_language(texts: pa.Array) -> pa.Array:
        release_memory()
        chunks = (
            texts[text_slice].to_pylist()
            for text_slice in iter_slices_by_size(texts, max_bytes)
        )
        return pa.concat_arrays(
            [label_texts(chunk, model_bc.value, switch_penalty) for chunk in chunks]
        )

    return predict_language


def _count_features(batches: Batches, n_languages: int) -> Iterator[Columns]:
    """Yield per-batch counts keyed by flat index into the (features + scripts) x labels matrix."""
    for batch in batches:
        block_counts = []
        for words in split_words(batch["text"].to_pylist(), with_digits=False):
            labels = batch["label"].to_numpy()[words.rows]
            ngram_features, word_features = _extract_ngram_features(
                words, np.arange(len(labels))
            )
            script_features = N_FEATURES + _build_script_table()[
                words.symbols[words.starts]
            ].astype(np.int64)
            letter_cells = ngram_features * n_languages + np.repeat(
                labels, words.stops - words.starts
            )
            word_cells = (
                np.stack([word_features, script_features]) * n_languages + labels
            )
            block_counts.append(
                np.unique(np.append(letter_cells, word_cells), return_counts=True)
            )
        cells, counts = map(np.concatenate, zip(*block_counts))
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        yield {
            "cell": unique_cells,
            "count": np.bincount(inverse, counts).astype(np.int64),
        }


def _score_words(words: WordBlock, model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Return the row, position, length, known-script flag and scores of each word with a letter."""
    codes, unique_hashes = pd.factorize(words.hashes)
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    starts = words.starts[unique_indices]
    stops = words.stops[unique_indices]
    offsets = arrays.sizes_to_offsets(stops - starts)[:-1]

    ngram_features, word_features = _extract_ngram_features(words, unique_indices)
    letter_scores = sum(
        model.log_probabilities.take(features, axis=0) for features in ngram_features
    )
    scores = np.add.reduceat(letter_scores, offsets) / GRAM_OVERLAP
    scores += model.log_probabilities.take(word_features, axis=0)

    candidates = model.written_in[_build_script_table()[words.symbols[starts]]]
    is_known_script = candidates.any(axis=1)
    candidates[~is_known_script] = True
    scores -= np.where(candidates, scores, -np.inf).max(axis=1, keepdims=True)
    scores = np.where(
        candidates, np.maximum(scores, WORST_WORD_SCORE), WRONG_SCRIPT_SCORE
    )
    scores[~is_known_script] = 0

    is_letter = (
        major_categories()[words.symbols[arrays.concat_ranges(starts, stops)]] == b"L"
    )
    has_letter = np.logical_or.reduceat(is_letter, offsets)[codes]
    codes = codes[has_letter]
    location_cols = (words.rows, words.positions, words.stops - words.starts)
    filtered_cols = (column[has_letter].astype(np.int32) for column in location_cols)
    return *filtered_cols, is_known_script[codes], scores.take(codes, axis=0)


def _extract_ngram_features(
    words: WordBlock, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed per-letter 1- to 3-gram features and whole-word features of ``chosen`` words."""
    letter_indices = arrays.concat_ranges(words.starts[chosen], words.stops[chosen])
    context = [words.symbols[letter_indices + shift] for shift in (0, -1, 1)]
    ngram_hashes = np.stack(
        [arrays.combine_hashes(*context[:size]) for size in (1, 2, 3)]
    )
    shift = np.uint64(64 - FEATURE_BITS)
    return (ngram_hashes >> shift).view(np.int64), (words.hashes[chosen] >> shift).view(
        np.int64
    )


@cache
def _build_script_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table
