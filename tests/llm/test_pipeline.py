import pytest

import corpus_pipeline
from shoplens.llm.__main__ import pseudonymized_documents
from shoplens.llm.queries import load_default_tokenizer
from shoplens.sources import filesystem
from shoplens.sources.scratch import materialize, shared_folder
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.made_up_corpus import generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 25)
MISLABELLED = {8: "north", 9: None}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {
        doc_id: generate_text(doc_id, 200, ("north", "south")[doc_id % 2])
        for doc_id in range(10)
    }
    texts |= {
        10: None,
        11: "1234 !!",
        12: "αβγ δεζ",
        13: texts[0].upper().replace("Ø", "ø"),
    }
    # The email address is synthetic test data.
    texts |= {
        14: f"{generate_text(14, 99)} {QUESTION}",
        16: f"{generate_text(16, 99)} kim@mail.example.com",
    }
    labels = {
        doc_id: None if doc_id == 12 else ("north", "south")[doc_id % 2]
        for doc_id in texts
    }
    rows = [
        (doc_id, text, labels[doc_id], "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, [*rows, rows[3]], SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark = table(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_tables(
    spark, corpus_dir
):
    def list_scratch_tables():
        names = filesystem.list_entry_names(spark, shared_folder(spark))
        return {name for name in names if name.startswith("shoplens-rows")}

    tables_before = list_scratch_tables()
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert len(list_scratch_tables() - tables_before) == 1
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids)
        for row in result_df.collect()
    )
    *clean_rows, (last_id, last_text) = collect_sorted_rows(
        result_df.select("doc_id", load_default_tokenizer(spark).decode("token_ids"))
    )
    assert clean_rows == [
        (doc_id, generate_text(doc_id, 200, ("north", "south")[doc_id % 2]))
        for doc_id in range(10)
    ]
    assert last_id == 16 and last_text.startswith(generate_text(16, 99))
    assert "@" in last_text and "kim@mail" not in last_text


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_nulls_and_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = table(spark, [(None,) * 5, (None,) * 5, (1, "", None, None, None)], SCHEMA)
    result_df = stage(spark, docs, corpus_dir)
    assert len(result_df.collect()) == {"language_id": 0, "simhash_near_dedup": 1}.get(
        name, 3
    )
    assert name == "bpe" or result_df.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []


def test_language_stage_overwrites_labels_and_filters_to_configured_languages(
    spark, corpus_dir
):
    langs = ("north", "south")
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60, langs[doc_id % 2]),
            langs[doc_id % 2],
            None,
            0,
        )
        for doc_id in range(8)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 30, "south"), lang, None, 0)
        for doc_id, lang in MISLABELLED.items()
    ]
    session = spark.newSession()
    session.conf.set(corpus_pipeline.LANGUAGES_CONF_KEY, "south, east")
    filtered_df = corpus_pipeline.keep_known_languages(
        session, table(session, rows, SCHEMA), corpus_dir
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(filtered_df, "doc_id", "lang") == [
        (doc_id, "south") for doc_id in (1, 3, 5, 7, 8, 9)
    ]


def test_each_stage_processes_long_texts_without_truncation(spark, corpus_dir):
    body = generate_text("long", 150_000)
    other_body = generate_text("other", 150_000)
    # The email address is synthetic test data.
    texts = [f"{body} kim@mail.example.com", f"{body} more", f"{other_body} {QUESTION}"]
    texts.append(f"{generate_text(1, 2000)} {'αβγ δεζ ' * 150_000}")
    rows = [
        (doc_id, text, "north" if doc_id < 3 else None, "web", 0)
        for doc_id, text in enumerate(texts)
    ]
    docs, ids_per_stage = table(spark, rows, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_per_stage == [[0, 1, 2], [0, 2], [0], [0], [0]]
    [(lang, text)] = docs.select(
        "lang", load_default_tokenizer(spark).decode("token_ids")
    ).collect()
    assert lang == "north" and text.startswith(body) and "kim@" not in text
    assert len(text) == len(texts[0])


def test_commands_reject_public_default_secret(spark, corpus_dir):
    for command in (corpus_pipeline.prepare_corpus, pseudonymized_documents):
        with pytest.raises(ValueError, match="pseudonym.secret"):
            command(spark, corpus_dir)
