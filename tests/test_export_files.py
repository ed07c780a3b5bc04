"""The distributed export reader agrees with a sequential character-level reader."""

import datetime as dt
import os

import duckdb
import pytest
from tableprep.plans import review_queries
from tableprep.sources import tables
from tests import sequential_reader as ref
from tests.compare import normalise

LINE_SCHEMA = "file string, exported_at timestamp, line_no bigint, value string"
H = ref.HEADER
TAIL = "p,c,a,5.0,4.0,3.0,2.0,1.0,none,0,http://x"


def edge_case_lines():
    """Export lines written for this test; every record is made up."""
    t1, t2 = dt.datetime(2019, 1, 7, 2), dt.datetime(2019, 2, 4, 2)
    a = [
        "\ufeff" + H,
        '1,acme,"City, XX"," Dec 14, 2010",t,"multi',
        'line ""quoted"" text",' + TAIL,
        "",
        '2,acme,,"",t,s,' + TAIL,
        '3,acme,x,"d",t,"s \\"bad\\" here",' + TAIL,
        "x4,acme,l,d,t,s," + TAIL,
        "5,acme,loc",
        "6,a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p,extra",
        '7,ab"c,l,d,t,s,' + TAIL,
        '9,acme,"one\r',
        "",
        'two",d,t,s,' + TAIL,
        '10,acme,"x"y,d,t,s,' + TAIL,
        "11,acme, spaced ,d,t,s," + TAIL,
        "11,acme, spaced ,d,t,s," + TAIL,
        '8,acme,"open',
        "still open",
    ]
    b = ["id,company,wrong header", "1,acme,l,d,t,s," + TAIL]
    c = [
        H,
        '20,acme,"a',
        "b",
        "c,",
        'd",d,t,s,' + TAIL,
        '21,acme,"""quoted""",d,t,"x,y",' + TAIL,
        "",
        "",
    ]
    rows = []
    for name, ts, ls in (("a.csv", t1, a), ("b.csv", t1, b), ("c.csv", t2, c)):
        rows += [(name, ts, i + 1, v) for i, v in enumerate(ls)]
    return rows


def expected_records(rows):
    out = []
    for f, recs in ref.parse_all(rows).items():
        for start, reason, fields in recs:
            out.append((f, start, reason, fields))
    return out


def spark_lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def table_rows(data_dir):
    return duckdb.connect().execute(
        f"SELECT file, exported_at, line_no, value FROM '{os.path.join(data_dir, 'review_lines.parquet')}'"
    ).fetchall()


def test_edge_cases_have_every_reason(spark):
    reasons = {r for _, _, r, _ in expected_records(edge_case_lines())}
    assert reasons == {None, "malformed", "bad_id", "too_few_fields", "too_many_fields"}


def _latest(rows):
    exported = {f: ts for f, ts, _, _ in rows}
    best = {}
    for f, start, reason, fields in expected_records(rows):
        if reason not in (None, "too_few_fields", "too_many_fields"):
            continue
        k = (exported[f], start)
        if fields[0] not in best or k > best[fields[0]][0]:
            best[fields[0]] = (k, tuple(fields))
    return {i: v for i, (_, v) in best.items()}


def test_upsert_and_merge(spark, sf001):
    rows = table_rows(sf001)
    latest = _latest(rows)
    got = review_queries.upsert_review_exports(spark, sf001)
    assert normalise(got.collect()) == normalise(latest.values())
    target = duckdb.connect().execute(
        f"SELECT DISTINCT * FROM '{os.path.join(sf001, 'employee_reviews.parquet')}'"
    ).fetchall()
    merged = dict(latest)
    for r in target:
        merged.setdefault(r[0], tuple(r))
    got = review_queries.merge_exports_into_reviews(spark, sf001)
    assert normalise(got.collect()) == normalise(merged.values())


def test_merge_after_a_run_without_news(spark, sf001):
    import tempfile

    from tableprep.plans import jobs

    lines = tables.export_lines(spark, sf001)
    first, second = sorted(r["file"] for r in lines.select("file").distinct().collect())[:2]
    both = lines.where(lines.file.isin(first, second))
    root = tempfile.mkdtemp(prefix="tableprep-merge-")
    for part in (lines.where(lines.file == first), lines.where(lines.file == first), both):
        merged = jobs.merge_exports(part, f"{root}/steps")
    assert normalise(merged.collect()) == normalise(jobs.merge_exports(both, f"{root}/once").collect())
