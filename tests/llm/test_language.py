import math
import re
import time
import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from shoplens.llm import language, queries, words
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import (
    SYLLABLES,
    make_documents,
    generate_text,
    read_stored_rows,
    table,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    langs = list(SYLLABLES)
    rows = [
        (doc_id, generate_text(doc_id, 80, langs[doc_id % 3]), langs[doc_id % 3])
        for doc_id in range(90)
    ]
    edge_cases = [
        (None, None, "north"),
        (100, "", "south"),
        (101, generate_text("unlabelled", 50), None),
    ]
    return language.train_language_model(
        table(spark, rows + edge_cases, LABELLED_SCHEMA), docs_per_language=20
    )


def label(model, *texts):
    return language.label_texts(texts, model, language.SWITCH_PENALTY).to_pylist()


@pytest.mark.parametrize("lane_words", [1, 2, language.LANE_WORDS])
def test_viterbi_finds_optimal_path(monkeypatch, lane_words):
    monkeypatch.setattr(language, "LANE_WORDS", lane_words)
    rng = np.random.default_rng(0)
    n_words = rng.integers(0, 7, size=60)
    scores = rng.normal(0, 2, (n_words.sum(), 3)).astype(np.float32)
    labels = language.viterbi(scores, n_words, 1.5)

    def score_path(doc_scores, path):
        return doc_scores[np.arange(len(doc_scores)), list(path)].sum() - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    offsets = np.cumsum(n_words)[:-1]
    for doc_scores, path in zip(np.split(scores, offsets), np.split(labels, offsets)):
        best_score = max(
            score_path(doc_scores, candidate)
            for candidate in product(range(3), repeat=len(doc_scores))
        )
        assert score_path(doc_scores, path) == pytest.approx(best_score, abs=1e-4)


def test_viterbi_runtime_is_similar_for_one_long_text_and_many_short_texts():
    scores = (
        -np.random.default_rng(0)
        .exponential([1, 3, 3, 3], (600_000, 4))
        .astype(np.float32)
    )

    def measure_seconds(n_texts):
        start_time = time.process_time()
        language.viterbi(scores, np.full(n_texts, len(scores) // n_texts), 12.0)
        return time.process_time() - start_time

    assert min(measure_seconds(1), measure_seconds(1)) < 3 * measure_seconds(1000)


def test_breaks_ties_by_language_name(model):
    north = "kalsko vintor " * 5
    east = "домари кожила " * 5
    assert [result["lang"] for result in label(model, north + east, east + north)] == [
        "east"
    ] * 2
    assert language.viterbi(np.zeros((3, 2)), np.array([3]), 1.0).tolist() == [0, 0, 0]


def test_query_matches_reference_naive_bayes_and_viterbi(spark, tmp_path):
    langs = ["north", "south"]
    rows = [
        (doc_id, generate_text(doc_id, 30, langs[doc_id % 2]), langs[doc_id % 2])
        for doc_id in range(12)
    ]
    rows += [
        (20 + n, f"{generate_text(n, n, 'south')} {generate_text(-n, 9 - n)} Xy", None)
        for n in range(9)
    ]
    rows += [(40, "rima dal", None), (41, "ka", None)]
    table(spark, rows, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def extract_features(word):
        """Return the unigram, left bigram and centred trigram of each letter, plus the whole word."""
        padded = f" {word} "
        windows = [
            (padded[i], padded[i - 1], padded[i + 1]) for i in range(1, len(word) + 1)
        ]
        return [window[:size] for window in windows for size in (1, 2, 3)] + [word]

    feature_counts = {lang: Counter() for lang in langs}
    for doc_id, text, lang in rows:
        if lang and zlib.crc32(str(doc_id).encode()) % 4 != 2:
            feature_counts[lang].update(
                feature for word in text.split() for feature in extract_features(word)
            )

    def score_word(word):
        log_likelihoods = np.zeros(2)
        for feature in extract_features(word):
            frequencies = np.array(
                [
                    feature_counts[lang][feature] / feature_counts[lang].total()
                    for lang in langs
                ]
            )
            smoothed = 0.9 * frequencies + 0.1 * (frequencies.sum() + 2**-18) / 3
            log_likelihoods += np.log(smoothed) / (1 if feature == word else 3)
        return np.maximum(log_likelihoods - log_likelihoods.max(), -8)

    def predict(text):
        scored_words = [
            (len(word), score_word(word)) for word in re.findall(r"\w+", text.lower())
        ]
        paths = [(0, []), (0, [])]
        for _, scores in scored_words:
            transitions = [
                [paths[state], (paths[1 - state][0] - 12, paths[1 - state][1])]
                for state in (0, 1)
            ]
            best_paths = map(max, transitions)
            paths = [
                (total + scores[state], [*path, state])
                for state, (total, path) in enumerate(best_paths)
            ]
        letter_counts = [0, 0]
        weighted_counts = [0, 0]
        n_spans = 0
        for state, span in groupby(
            zip(max(paths)[1], scored_words), key=lambda pair: pair[0]
        ):
            n_letters, span_scores = map(sum, zip(*(word for _, word in span)))
            letter_counts[state] += n_letters
            weighted_counts[state] += n_letters / (
                1 + math.exp(span_scores[1 - state] - span_scores[state])
            )
            n_spans += 1
        best_state = letter_counts.index(max(letter_counts))
        return (
            langs[best_state],
            pytest.approx(weighted_counts[best_state] / sum(letter_counts), abs=1e-4),
            n_spans,
        )

    result_df = queries.document_languages(spark, str(tmp_path)).drop("held_out")
    assert collect_sorted_rows(result_df) == [
        (doc_id, *predict(text)) for doc_id, text, _ in rows
    ]


def test_splits_mixed_language_text_into_spans(model):
    parts = [
        generate_text(1, 30, "south"),
        generate_text(2, 90, "north"),
        generate_text(3, 20, "east"),
    ]
    text = ". ".join(parts)
    [result] = label(model, text)
    spans = [
        (span["lang"], text[span["start"] : span["stop"]]) for span in result["spans"]
    ]
    assert spans == list(zip(["south", "north", "east"], parts))
    letter_counts = [len(part.replace(" ", "")) for part in parts]
    assert (result["lang"], result["score"]) == (
        "north",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_single_loanword_switches_language_only_if_script_differs(model):
    latin, cyrillic = label(
        model,
        *(
            f"{generate_text(1, 20)} {word} {generate_text(2, 20)}"
            for word in ("quemaña", "дома")
        ),
    )
    assert [span["lang"] for span in latin["spans"]] == ["north"]
    assert [span["lang"] for span in cyrillic["spans"]] == ["north", "east", "north"]


def test_word_splitting_is_independent_of_block_size(monkeypatch):
    texts = ["Ünï-code 42x 中文!", "", generate_text(1, 40), "x" * 90]

    def collect_words():
        return [
            (row, texts[row][position : position + stop - start], digest)
            for block in words.split_words(texts, with_digits=True)
            for row, position, start, stop, digest in zip(
                block.rows, block.positions, block.starts, block.stops, block.hashes
            )
        ]

    baseline = collect_words()
    assert [word for row, word, _ in baseline if row == 0] == [
        "Ünï",
        "code",
        "42x",
        "中",
        "文",
    ]
    monkeypatch.setattr(words, "BLOCK_CHARS", 7)
    assert collect_words() == baseline


def test_edge_case_documents(spark, model):
    long_mixed_text = (
        f"{generate_text(1, 20_000, 'south')} {generate_text(2, 30_000, 'north')}"
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 \u0301 !?"),
        (3, "αβγ δεζ"),
        (4, long_mixed_text),
    ]
    docs = make_documents(
        spark, [*rows, *[(None, generate_text(3, 30, "east").upper())] * 2]
    )
    result_df = language.identify_languages(docs, model)
    assert collect_sorted_rows(
        result_df.selectExpr("doc_id", "lang", "round(score, 1)")
    ) == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "east", 0),
        (4, "north", 0.7),
        (None, "east", 1),
        (None, "east", 1),
    ]
    filtered_df = language.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(4,), (None,), (None,)]


def test_empty_model_predicts_undetermined_and_keeps_documents_with_words(spark):
    empty_model = language.train_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = make_documents(spark, [(1, "some words"), (2, "123")])
    result_df = language.identify_languages(docs, empty_model)
    assert collect_sorted_rows(result_df, "lang", "score") == [("und", 0), ("und", 0)]
    assert collect_sorted_rows(
        language.filter_by_language(docs, empty_model), "doc_id"
    ) == [(1,)]
    assert (
        language.identify_languages(make_documents(spark, []), empty_model).collect()
        == []
    )


def test_accuracy_on_held_out_documents(spark, shop_dir):
    true_labels = dict(read_stored_rows(shop_dir, "documents", "doc_id", "lang"))
    results = queries.document_languages(spark, shop_dir).collect()
    assert {row.doc_id: row.held_out for row in results} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in results
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in results)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    labels = {
        doc_id: "south" if doc_id in held_out_ids else "north" for doc_id in range(40)
    }
    rows = [
        (doc_id, generate_text(doc_id, 30, lang), lang)
        for doc_id, lang in labels.items()
    ]
    table(spark, rows, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.document_languages(spark, str(tmp_path))
    assert set(collect_sorted_rows(result_df, "lang_pred")) == {("north",)}
