"""CSV input and output in the export dialect, on small files written by the tests."""

import os
import tempfile

from tableprep.sources import csv_files

# A made-up file: doubled quotes inside a quoted field, an empty quoted
# field, a row missing its last field and a row with an extra field.
QUOTES_CSV = 'id,s,r\n1,"say ""hi"", ok",4.0\n2,"",3.0\n3,x\n4,y,1.0,extra\n'


def test_scan_reads_doubled_quotes(spark):
    folder = tempfile.mkdtemp(prefix="tableprep-csv-")
    path = os.path.join(folder, "quotes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(QUOTES_CSV)
    rows = csv_files.csv_scan(spark, path, schema="id bigint, s string, r string").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 'say "hi", ok', "4.0"), (2, "", "3.0"), (3, "x", None), (4, "y", "1.0")]


def test_parallel_sink_refuses_existing_folder(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tableprep-csv-"), "out")
    df = spark.createDataFrame([(1, "a")], "id bigint, s string")
    csv_files.csv_sink_parallel(df, folder)
    try:
        csv_files.csv_sink_parallel(df, folder)
    except Exception as exc:
        assert "already exists" in str(exc) or "PATH_ALREADY_EXISTS" in str(exc)
    else:
        raise AssertionError("writing into an existing folder must fail")


def test_single_sink_writes_one_file(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tableprep-csv-"), "out")
    df = spark.range(100).selectExpr("id", "cast(id as string) as s").repartition(7)
    csv_files.csv_sink_single(df, folder)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
    assert csv_files.csv_scan(spark, folder, schema="id bigint, s string").count() == 100


def test_lines_written_per_file_in_order(spark):
    from tableprep.plans import jobs

    rows = [(f"f{f}.csv", n, f"line {n} of {f}") for f in range(3) for n in range(1, 400)]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, value string").repartition(5)
    folder = os.path.join(tempfile.mkdtemp(prefix="tableprep-lines-"), "out")
    jobs.write_lines_per_file(lines, folder)
    for f in range(3):
        part_dir = os.path.join(folder, f"file=f{f}.csv")
        parts = sorted(p for p in os.listdir(part_dir) if p.startswith("part-"))
        text = []
        for p in parts:
            with open(os.path.join(part_dir, p), encoding="utf-8") as handle:
                text += handle.read().splitlines()
        assert text == [f"line {n} of {f}" for n in range(1, 400)]


def test_quoted_export_on_disk(spark, tmp_path):
    rows = [(1, " a "), (2, None), (3, ""), (4, 'b"c,\nd\t'), (5, "plain text")]
    df = spark.createDataFrame(rows, "id bigint, `text, raw` string").coalesce(1)
    csv_files.csv_sink_quoted(df, str(tmp_path / "out"))
    (part,) = (tmp_path / "out").glob("part-*")
    assert part.read_text() == 'id,"text, raw"\n1," a "\n2,\n3,""\n4,"b""c,\nd\t"\n5,plain text\n'
    assert sorted(csv_files.csv_scan(spark, str(tmp_path / "out"), schema=df.schema).collect()) == rows


def test_quoted_export_of_many_parts(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "concat(' ', id) as text")
    for name, table in (("many", df.repartition(7)), ("none", df.limit(0))):
        csv_files.csv_sink_quoted(table, str(tmp_path / name))
        back = csv_files.csv_scan(spark, str(tmp_path / name), schema=df.schema)
        assert sorted(back.collect()) == sorted(table.collect())
