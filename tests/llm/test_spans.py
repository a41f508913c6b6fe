import pytest

from shoplens.llm import spans
from shoplens.llm.corpus import doc_order, select_with_doc_key, text_bytes
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import make_documents


@pytest.mark.parametrize("max_filtered", [0, spans.MAX_FILTERED_TEXTS])
def test_removes_long_spans_with_and_without_filter(spark, monkeypatch, max_filtered):
    monkeypatch.setattr(spans, "MAX_FILTERED_TEXTS", max_filtered)
    rows = [
        (1, "abcdefghij"),
        (2, "abcdefghij"),
        (3, "café"),
        (4, None),
        (None, "abcd"),
    ]
    texts_df = select_with_doc_key(
        make_documents(spark, rows), text_bytes().alias("text")
    )
    ranges = [
        (1, 1, 3),
        (1, 1, 3),
        (1, 2, 4),
        (1, 4, 5),
        (1, 7, 9),
        (2, 0, 2),
        (None, 0, 4),
    ]
    ranges_df = spark.createDataFrame(ranges, "doc_id long, start int, stop int")
    keys_df = texts_df.select(doc_order(), "doc_key")
    spans_df = ranges_df.select(doc_order(), "start", "stop").join(keys_df, "doc_order")
    assert collect_sorted_rows(spans.remove_spans(texts_df, spans_df, min_bytes=3)) == [
        (1, 10, 4, [(1, 5)], b"afghij"),
        (2, 10, 0, [], b"abcdefghij"),
        (3, 5, 0, [], "café".encode()),
        (4, 0, 0, [], b""),
        (None, 4, 4, [(0, 4)], b""),
    ]
