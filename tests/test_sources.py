"""Readers and writers: exact round trips of awkward text."""

import glob

from cohort_stats.session import fresh_path
from cohort_stats.sources import readers, writers

# Made-up people text with padding, empty text, nulls, quotes, separators and long values.
AWKWARD = [
    (" 101", "1980-1-1"),
    ("\t102", " 1980-1-1 "),
    ("", "1980-1-1"),
    (None, None),
    ("103", ""),
    ('10"4', 'say "hi", then'),
    ("105,5", "a,b"),
    ("ключ", "１９８０-1-1"),
    ("106", "x" * 700),
    ("107", "line one\nline two"),
    ("107", "line one\nline two"),
]


def test_csv_round_trip_is_exact(spark):
    df = spark.createDataFrame(AWKWARD, "passport string, birth_date string")
    path = fresh_path(spark, "test-csv")
    writers.write_people_csv(df, path)
    back = readers.read_people_text(spark, path)
    assert back.columns == ["passport", "birth_date"]
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_json_round_trip_is_exact(spark):
    rows = [(int(i), b) for i, (_, b) in enumerate(AWKWARD)] + [(None, "1990-1-1"), (7, None)]
    df = spark.createDataFrame(rows, "passport bigint, birth_date string")
    path = fresh_path(spark, "test-json")
    writers.write_people_json(df, path)
    back = readers.read_people(spark, path, "json")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_lines_are_written_in_order_without_header(spark):
    df = spark.createDataFrame([(2, "b,2.0"), (1, "a,1.0"), (3, "c,0.0")], "line_no int, line string")
    path = fresh_path(spark, "test-lines")
    writers.write_lines(df.orderBy("line_no"), path)
    files = sorted(glob.glob(path.removeprefix("file:") + "/part-*"))
    text = "".join(open(p).read() for p in files)
    assert text == "a,1.0\nb,2.0\nc,0.0\n"
