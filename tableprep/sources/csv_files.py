"""CSV input and output in the export dialect.

Fields are comma separated; fields holding a comma, quote or line break are
double-quoted with inner quotes doubled; NULL is written as nothing and the
empty string as ``""``. Leading and trailing spaces are written and read
as they are. Reading back keeps NULL and the empty string apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark reads an unquoted empty field as the reader's null marker and a quoted
# empty field as the empty string; this marker, which no export holds, keeps
# the two apart.
_READ_NULL_MARKER = "\u0000\u0001null\u0001\u0000"

# Empty text, white space at either end, or a character that has a meaning in CSV.
_NEEDS_QUOTES = r'^\z|^\s|\s\z|[,"\r\n]'

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# For outputs as large as the table or larger. Repeated rows stand side by side and take up next to nothing.
COMPRESSED = {"compression": "gzip"}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _READ_NULL_MARKER,
    "mode": "PERMISSIVE",
}


def csv_scan(
    spark: SparkSession, path: str, header: bool = True, schema: StructType | str | None = None, **options: str
) -> DataFrame:
    """Read CSV files in the export dialect; without a schema every column is a string.

    ``multiLine`` is on so quoted line breaks stay inside their field; that
    makes Spark read each file in one task, which is why exports are written
    as many moderate part files.
    """
    reader = spark.read.options(**{**READ_OPTIONS, "header": str(header).lower(), **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_sink_parallel(df: DataFrame, path: str, partition_by: list[str] | None = None, **options: str) -> None:
    """Write one CSV part file per partition; fails if ``path`` exists."""
    writer = df.write.mode("errorifexists").options(**{**WRITE_OPTIONS, **options})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def csv_sink_quoted(df: DataFrame, path: str) -> None:
    """As :func:`csv_sink_parallel`, with fields that begin or end in white space quoted too.

    Readers that trim unquoted fields then keep such spaces. Spark's own CSV
    writer has no option for this, so the lines are put together here and
    written as text. The first row of each part brings the header.
    """

    def quoted(text: Column) -> Column:
        return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))

    def field(text: Column) -> Column:
        plain = F.when(text.rlike(_NEEDS_QUOTES), quoted(text)).otherwise(text)
        return F.coalesce(plain, F.lit(""))

    header = F.concat_ws(",", *[field(F.lit(c)) for c in df.columns])
    line = F.concat_ws(",", *[field(F.col(f"`{c}`").cast("string")) for c in df.columns])
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # the lower bits number a part's rows
    lines = df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("line"))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", "0").text(path)


def csv_sink_single(df: DataFrame, path: str, **options: str) -> None:
    """Write a small result as one CSV file with a header; fails if ``path`` exists.

    The upstream plan still runs in parallel; only the final rows are moved
    into one task. Meant for lookups, reports and other bounded results.
    """
    csv_sink_parallel(df.repartition(1), path, **options)


def reviews_from_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """An export CSV (source header spellings) as the review table: ``id`` a bigint, the rest strings."""
    from tableprep.sources.export_files import REVIEW_COLUMNS

    raw = csv_scan(spark, path)
    if len(raw.columns) < len(REVIEW_COLUMNS):
        raise ValueError(f"{path} has {len(raw.columns)} columns, expected {len(REVIEW_COLUMNS)}")
    named = raw.select(*[F.col(f"`{c}`").alias(name) for c, name in zip(raw.columns, REVIEW_COLUMNS)])
    return named.withColumn("id", F.col("id").try_cast("bigint"))
