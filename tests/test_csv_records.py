"""Tests for splitting large CSV files across tasks, using synthetic data with parser edge cases."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from shoplens import load_dataset
from shoplens.plans.ingest import import_flat_export
from shoplens.sources.csv_records import UnclosedQuoteError, is_splittable
from shoplens.sources.files import read_csv
from shoplens.sources.flat_export import GENERATED_COLUMNS, EXPORT_FILE_NAMES
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.scratch import scratch_scope
from tests.comparison import collect_sorted_rows

SPLIT_BYTES = 256

NOTES_SCHEMA = StructType().add("id", "long").add("note", "string").add("tag", "string")


@pytest.fixture(scope="module")
def cutting_spark(spark):
    """Return a session that splits files larger than SPLIT_BYTES."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    return session


def to_csv_text(rows, ending="\n"):
    """Serialize rows as CSV with the given line ending.

    Rows are first written with CRLF because csv.writer only quotes a line break
    if that character is part of its own line terminator.
    """
    lines = []
    for row in rows:
        csv.writer(buffer := io.StringIO()).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + ending)
    return "".join(lines)


def write_csv_file(directory, text, filename="notes.csv"):
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


def read_in_file_order(spark, path, schema=NOTES_SCHEMA):
    rows = read_csv(spark, path, schema, position="place").collect()
    return [row[:-1] for row in sorted(rows, key=lambda row: row.place)]


def count_nonempty_partitions(df):
    return df.selectExpr("spark_partition_id()").distinct().count()


def test_quoted_newlines_before_on_and_after_split_boundary(cutting_spark, tmp_path):
    text, rows = "id,note,tag\n", []
    for key, offset in enumerate((-2, -1, 0, 1), start=1):
        padding = "x" * (key * SPLIT_BYTES + offset - len(text) - len(f'{key},"'))
        rows.append((key, f"{padding}\n9,looks like,a record", "t"))
        text += to_csv_text(rows[-1:])
        assert text[key * SPLIT_BYTES + offset] == "\n"
    rows.append((5, "8,fills,whole splits\n\n" * 50, None))
    assert (
        read_in_file_order(
            cutting_spark, write_csv_file(tmp_path, text + to_csv_text(rows[-1:], ""))
        )
        == rows
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_read_matches_unsplit_read_on_random_text(
    spark, cutting_spark, tmp_path, ending
):
    rng = random.Random(ending)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "a",
        "é😀",
        '",',
        ',"',
        "#",
        "\uffff",
    ]
    values = [
        "".join(rng.choices(tokens, k=rng.randrange(7))) or None for _ in range(300)
    ]
    rows = list(zip(range(150), values, values[150:]))
    path = write_csv_file(
        tmp_path, "\ufeff" + to_csv_text([NOTES_SCHEMA.names, *rows], ending)
    )
    actual = read_in_file_order(cutting_spark, path)
    assert actual == read_in_file_order(spark, path)
    assert ending == "\r\n" or actual == rows


def test_quotes_inside_unquoted_fields_are_literal(spark, tmp_path):
    records = '1,5" heel,a\n2,"two\nlines",3" strap\n\n3,9" boot,"x\n""y"""\n'
    rows = [
        (1, '5" heel', "a"),
        (2, "two\nlines", '3" strap'),
        (3, '9" boot', 'x\n"y"'),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    path = write_csv_file(tmp_path, "id,note,tag\n" + records * 15)
    assert (
        read_in_file_order(session, path)
        == read_in_file_order(spark, path)
        == rows * 15
    )


def test_random_files_with_unescaped_quotes_match_python_csv_reader(
    cutting_spark, tmp_path
):
    """These lines parse differently inside quotes, so each split's initial quote state matters."""
    rng = random.Random(0)
    tokens = ['""', ",", "\n", "\n\n", 'a,""b', '\n7,""x"",""y""\n', "z" * 90]

    def generate_field():
        content = "".join(rng.choices(tokens, k=rng.choice([1, 2, 3, 25])))
        return rng.choice([f'"{content}"', f'"{content}"', '5" heel', 'a""b"', "plain"])

    expected = []
    for file_index in range(6):
        records = "".join(
            f"{key},{generate_field()},{generate_field()}\n" for key in range(12)
        )
        write_csv_file(tmp_path, f"id,note,tag\n{records}", f"part-{file_index}.csv")
        expected += [
            (int(key), *values) for key, *values in csv.reader(io.StringIO(records))
        ]
    assert read_in_file_order(cutting_spark, str(tmp_path)) == expected


def test_small_file_is_split_only_without_multiline_fields(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", SPLIT_BYTES)
    for filename, note in (("flat.csv", "one line"), ("broken.csv", "two\nlines")):
        rows = [(key, note, "t") for key in range(300)]
        path = write_csv_file(
            tmp_path, to_csv_text([NOTES_SCHEMA.names, *rows]), filename
        )
        df = read_csv(session, path, NOTES_SCHEMA)
        assert [file.rpartition("/")[2] for file in df.inputFiles()] == [filename]
        assert (count_nonempty_partitions(df) == 1) == ("\n" in note)
        assert collect_sorted_rows(df) == rows


def test_part_files_are_ordered_by_name_and_require_matching_headers(
    cutting_spark, tmp_path
):
    rows = [(key, f"part of\nrow {key}", "t") for key in range(40)]
    write_csv_file(
        tmp_path, "\n" + to_csv_text([("ID", "note", "tag"), *rows[25:]]), "b.csv"
    )
    write_csv_file(tmp_path, to_csv_text([NOTES_SCHEMA.names, *rows[:25]]), "a.csv")
    write_csv_file(tmp_path, "", "c.csv")
    assert read_in_file_order(cutting_spark, str(tmp_path)) == rows
    write_csv_file(tmp_path, "id,tag,note\n1,t,n\n", "d.csv")
    with pytest.raises(Exception, match="header differs.*d.csv"):
        read_in_file_order(cutting_spark, str(tmp_path))


def test_schema_is_inferred_from_complete_records(cutting_spark, tmp_path):
    rows = [(date(2022, 1, day), "one\ntwo", day / 2) for day in range(1, 29)]
    path = write_csv_file(tmp_path, to_csv_text([("day", "a.note", "n"), *rows]))
    assert read_in_file_order(cutting_spark, path, None) == rows


def test_malformed_files_raise_errors(cutting_spark, tmp_path):
    valid_csv = "id,note,tag\n" + '1,"a\nb",t\n' * 40
    with pytest.raises(UnclosedQuoteError, match="cut.csv"):
        read_csv(
            cutting_spark,
            write_csv_file(tmp_path, valid_csv + '2,t,"never closed\n', "cut.csv"),
            NOTES_SCHEMA,
        )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_in_file_order(
            cutting_spark, write_csv_file(tmp_path, valid_csv + 'two,"a\nb",t\n')
        )


def test_unclosed_quote_does_not_carry_over_to_next_file(cutting_spark, tmp_path):
    valid_csv = "id,note,tag\n" + '1,"a\nb",t\n' * 40
    write_csv_file(
        tmp_path, valid_csv + '2,t,"never closed\n' + "3,no,quotes\n" * 60, "a.csv"
    )
    write_csv_file(tmp_path, valid_csv + '4,t,5" heel\n', "b.csv")
    with pytest.raises(UnclosedQuoteError, match="a.csv"):
        read_csv(cutting_spark, str(tmp_path), NOTES_SCHEMA)


def test_only_large_uncompressed_files_are_split(spark, cutting_spark, tmp_path):
    rows = [(key, "a\nb", "t") for key in range(300)]
    text = to_csv_text([NOTES_SCHEMA.names, *rows])
    assert is_splittable(cutting_spark, write_csv_file(tmp_path, text))
    assert not is_splittable(spark, write_csv_file(tmp_path, text))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    cr_terminated_path = write_csv_file(
        tmp_path, to_csv_text([NOTES_SCHEMA.names, *rows], "\r"), "old.csv"
    )
    for path in (str(tmp_path / "packed.csv.gz"), cr_terminated_path):
        assert read_in_file_order(cutting_spark, path) == rows


def test_table_loaded_in_scratch_scope_is_readable_after_exit(cutting_spark, tmp_path):
    rows = [(key, "Two\nlines", "West", "D1") for key in range(30)]
    write_csv_file(
        tmp_path,
        to_csv_text([RAW_SCHEMAS["postal_areas"].names, *rows]),
        "postal_areas.csv",
    )
    dataset = load_dataset(cutting_spark, str(tmp_path), file_format="csv")
    with scratch_scope():
        assert dataset.postal_areas.columns == RAW_SCHEMAS["postal_areas"].names
    assert collect_sorted_rows(dataset.postal_areas) == rows


def test_large_flat_export_files_are_read_in_parallel(spark, tmp_path):
    order_lines = [
        (key % 7, key, 1, 9.5, 0, "P" if key % 5 else "P\nQ", None)
        for key in range(900)
    ]
    titles = ["Fine", '"Good",\nI say', "So, so"] * 300
    reviews = [
        (f"V{key}", 1, 2, 3, "2022-01-01", 5, title) for key, title in enumerate(titles)
    ]
    (export_dir := tmp_path / "export").mkdir()
    for name, schema in RAW_SCHEMAS.items():
        header = [column.replace("traffic_date", "date") for column in schema.names]
        header = [column for column in header if column not in GENERATED_COLUMNS]
        rows = {"order_items": order_lines, "reviews": reviews}.get(name, [])
        write_csv_file(
            export_dir,
            to_csv_text([header, *rows]),
            f"{EXPORT_FILE_NAMES.get(name, name)}.csv",
        )
    write_csv_file(export_dir, "Date,Revenue,COGS\n", "sales.csv")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")

    assert (
        count_nonempty_partitions(
            read_csv(session, f"{export_dir}/reviews.csv", RAW_SCHEMAS["reviews"])
        )
        >= 4
    )
    import_flat_export(session, str(export_dir), str(tmp_path / "raw"))
    raw_dataset = load_dataset(spark, str(tmp_path / "raw"))
    actual_lines = collect_sorted_rows(
        raw_dataset.order_items, "product_id", "order_id", "line_no", "promo_id"
    )
    assert actual_lines == [
        (key, key % 7, key // 7 + 1, line[5]) for key, line in enumerate(order_lines)
    ]
    actual_reviews = collect_sorted_rows(
        raw_dataset.reviews, "review_id", "review_title"
    )
    assert actual_reviews == sorted((review[0], review[-1]) for review in reviews)
