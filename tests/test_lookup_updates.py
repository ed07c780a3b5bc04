"""A stored lookup is extended by appending; number texts end where the text ends."""

import os
import tempfile

from tableprep.functions.expr import rating
from tableprep.operators import encoding


def test_codes_are_appended(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tableprep-lookup-"), "lookup")
    spark.createDataFrame([("b", 0), ("a", 1)], "company string, id bigint").write.parquet(path)
    rows = spark.createDataFrame([("c",), ("a",), (None,)], "company string")
    for _ in range(2):  # the second time there is nothing new
        encoding.new_codes(spark.read.parquet(path), rows, "company").write.mode("append").parquet(path)
        current = sorted((r["company"] or "", r["id"]) for r in spark.read.parquet(path).collect())
        assert current == [("", 3), ("a", 1), ("b", 0), ("c", 2)]


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("4.0\u2028",), ("4.0\u0085",), (" 4.0\t",)], "value string")
    assert [r[0] for r in rows.select(rating("value")).collect()] == [None, None, 4.0]
