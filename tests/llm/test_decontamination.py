import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import decontamination, queries
from shoplens.llm.tiling import Tiler
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import (
    make_documents,
    generate_text,
    read_stored_rows,
    table,
)

ITEM_SCHEMA = "item_id long, text string"

token_lists = st.lists(st.integers(0, 2), max_size=30)


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, "pattern's end"], [*text, "text's end"], []

    def match_length(i, j):
        return next(
            offset
            for offset in range(len(text))
            if pattern[i + offset] != text[j + offset]
        )

    while True:
        starts = ((i, j) for i in range(len(pattern)) for j in range(len(text)))
        i, j = max(starts, key=lambda start: match_length(*start))
        if (length := match_length(i, j)) < min_match:
            return sorted(tiles)
        tiles.append((i, j, length))
        pattern[i : i + length], text[j : j + length] = [()] * length, [None] * length


def split_words(text):
    return re.findall(r"[^\W_]+", text.casefold())


@settings(deadline=None, max_examples=400)
@given(token_lists, token_lists, st.integers(1, 4))
def test_tiles_match_brute_force(pattern, text, min_match):
    assert Tiler(text).tiles(pattern, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_coverage_is_exact_for_reordered_and_partial_items(spark):
    sentences = [generate_text(("sentence", i), 8, "south") for i in range(4)]
    texts = [
        f"{generate_text(0, 20)} {' '.join(sentences).upper()}",
        f", {generate_text(1, 9)}; ".join(reversed(sentences)),
        f"{sentences[3]}\n{generate_text(2, 9)}\n{sentences[1]}",
        " ".join([sentences[0]] * 5),
        " ".join(reversed(" ".join(sentences).split())),
    ]
    benchmark = table(spark, [(7, ". ".join(sentences))], ITEM_SCHEMA)
    matches_df = decontamination.benchmark_matches(
        make_documents(spark, enumerate(texts)), benchmark
    )
    item_words = split_words(" ".join(sentences))
    assert collect_sorted_rows(
        matches_df, "doc_id", "item_id", "coverage", "tiles"
    ) == [
        (
            doc_id,
            7,
            coverage,
            brute_force_tiles(item_words, split_words(texts[doc_id]), 4),
        )
        for doc_id, coverage in enumerate([1, 1, 0.5])
    ]


def test_shared_boilerplate_does_not_cause_missed_matches(shuffling_spark):
    boilerplate = generate_text("boilerplate", 9)
    questions = [generate_text(item_id, 11, "south").split() for item_id in range(40)]
    items = [
        (item_id, " ".join([boilerplate, *words]))
        for item_id, words in enumerate(questions)
    ]
    items.append((99, f"{boilerplate} yes no"))
    texts = [boilerplate, " ".join([*questions[5][3:7], "and", boilerplate])]
    matches_df = decontamination.benchmark_matches(
        make_documents(shuffling_spark, enumerate(texts)),
        table(shuffling_spark, items, ITEM_SCHEMA),
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "coverage") == [
        (0, 99, 9 / 11),
        (1, 5, 13 / 20),
        (1, 99, 9 / 11),
    ]


def test_edge_case_documents_and_items(spark):
    item = f"Straße {generate_text('item', 3)}"
    null_id_item = generate_text("nameless", 10)
    short_text = "too few words"
    long_text = f"{generate_text(1, 150_000, 'east')} {item.upper()}"
    items = [
        (2, item),
        (1, item),
        (1, item),
        (3, None),
        (4, ""),
        (5, short_text),
        (None, null_id_item),
    ]
    rows = [(0, None), (1, ""), (2, short_text), (3, long_text)]
    rows += [
        (4, null_id_item),
        (4, null_id_item),
        (4, "clean"),
        (None, item),
        (None, "clean"),
    ]
    docs = make_documents(spark, rows)
    benchmark = table(spark, items, ITEM_SCHEMA)
    no_match = (False, 0, None, 0)
    assert collect_sorted_rows(decontamination.flag_contaminated(docs, benchmark)) == [
        *[(doc_id, *no_match) for doc_id in range(2)],
        (2, True, 1, 5, 1),
        (3, True, 2, 1, 1),
        (4, *no_match),
        *[(4, True, 1, None, 1)] * 2,
        (None, *no_match),
        (None, True, 2, 1, 1),
    ]
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        *rows[:2],
        (4, "clean"),
        (None, "clean"),
    ]


def test_short_items_and_scripts_without_spaces(spark):
    thai = "เมืองหลวงของประเทศไทยคืออะไร"
    kana = "にほんでいちばんたかいやまはなんですか"
    items = [
        thai,
        kana,
        "中国的首都是哪里",
        "Who wrote Hamlet?",
        "Define entropy",
        "ねこがすき",
    ]
    contaminated_texts = [
        f"คำถาม{thai}ตอบ",
        f"さて{kana}と",
        "请问中国的首都是哪里呢",
        "So, who wrote Hamlet, then?",
    ]
    clean_texts = [
        "ประเทศของเราคืออะไรเมืองนี้หลวงพ่อ",
        "we define entropy so",
        "who wrote it, Hamlet?",
    ]
    docs = make_documents(spark, enumerate(items + contaminated_texts + clean_texts))
    matches_df = decontamination.benchmark_matches(
        docs, table(spark, enumerate(items), ITEM_SCHEMA)
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "coverage") == [
        (n, n % 6, 1) for n in range(10)
    ]


def test_tiling_time_per_item_does_not_scale_with_document_length():
    def measure_seconds_per_item(n_items):
        rng = random.Random(0)
        boilerplate = list(range(1, 9))
        questions = [rng.choices(range(10, 10**6), k=32) for _ in range(n_items)]
        start_time = time.process_time()
        tiler = Tiler(
            [word for question in questions for word in (*boilerplate, 9, *question)]
        )
        for i, question in enumerate(questions):
            assert tiler.tiles(boilerplate + question, 4) == [
                (0, 0, 8),
                (8, 41 * i + 9, 32),
            ]
        return (time.process_time() - start_time) / n_items

    assert measure_seconds_per_item(5000) < 5 * measure_seconds_per_item(200)


def test_matches_all_items_when_document_contains_entire_benchmark(spark):
    items = [
        (item_id, f"Choose the best answer. {generate_text(item_id, 36)}")
        for item_id in range(5000)
    ]
    items += [(item_id, items[0][1]) for item_id in range(5000, 7000)]
    docs = make_documents(
        spark, [(1, "\n".join(text for _, text in items[:5000])), (2, items[0][1])]
    )
    flagged_df = decontamination.flag_contaminated(
        docs, table(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_rows(flagged_df) == [
        (1, True, 7000, 0, 1),
        (2, True, 2001, 0, 1),
    ]


def test_query_matches_brute_force_tiling_of_all_pairs(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = generate_text("few", 5).split()
    items = [rng.choices(vocabulary, k=rng.randint(3, 22)) for _ in range(20)]
    texts = []
    for item in rng.choices(items, k=50):
        cuts = sorted(rng.choices(range(len(item)), k=2))
        parts = [item[start:stop] for start, stop in zip([0, *cuts], [*cuts, None])]
        parts = rng.sample([*parts, rng.choices(vocabulary, k=12), ["other"]], 4)
        texts.append([word for part in parts for word in part])
    for table_name, word_lists in (("documents", texts), ("benchmark", items)):
        rows = [
            (row_id, row_id, " ".join(words)) for row_id, words in enumerate(word_lists)
        ]
        df = table(spark, rows, f"doc_id long, {ITEM_SCHEMA}")
        df.write.parquet(str(tmp_path / f"{table_name}.parquet"))

    expected = []
    for doc_id, text in enumerate(texts):
        tilings = (brute_force_tiles(item, text, min(4, len(item))) for item in items)
        coverages = [
            sum(tile[2] for tile in tiles) / len(item)
            for item, tiles in zip(items, tilings)
        ]
        n_items = sum(coverage >= 0.5 for coverage in coverages)
        max_coverage = max(coverages)
        summary = (
            (True, n_items, coverages.index(max_coverage), max_coverage)
            if n_items
            else (False, 0, None, 0)
        )
        expected.append((doc_id, *summary))
    assert (
        collect_sorted_rows(queries.benchmark_contamination(spark, str(tmp_path)))
        == expected
    )
    assert len({row[-1] for row in expected}) > 8


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, generate_text(1, 9))])
    items = table(spark, [(1, generate_text(1, 9))], ITEM_SCHEMA)
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 1
    assert decontamination.flag_contaminated(docs.limit(0), items).collect() == []


def test_query_flags_exact_matches_and_requires_ngram_overlap(spark, shop_dir):
    items = [
        split_words(text) for (text,) in read_stored_rows(shop_dir, "benchmark", "text")
    ]
    texts = dict(read_stored_rows(shop_dir, "documents", "doc_id", "text"))
    results = queries.benchmark_contamination(spark, shop_dir).collect()
    assert len(results) == len(texts) and any(row.contaminated for row in results)
    for row in results:
        text = f" {' '.join(split_words(texts[row.doc_id]))} "
        if any(f" {' '.join(item)} " in text for item in items):
            assert row.coverage == 1
        elif row.contaminated:
            ngrams = (item[i : i + 4] for item in items for i in range(len(item) - 3))
            assert sum(f" {' '.join(ngram)} " in text for ngram in ngrams) > 1
