"""Column expressions shared by every review job.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six rating columns of the review table, in table order.
RATING_COLUMNS = (
    "overall_ratings",
    "work_balance_stars",
    "culture_values_stars",
    "career_opportunities_stars",
    "comp_benefit_stars",
    "senior_management_stars",
)

# The four free-text columns of the review table.
TEXT_COLUMNS = ("summary", "pros", "cons", "advice_to_mgmt")

# Patterns end in \z: $ also matches before a line terminator that ends the text.
EDGE_WHITESPACE = r"^\s+|\s+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A review date: three-letter month, day of one or two digits, comma, four-digit year.
REVIEW_DATE_SHAPE = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}\z"
REVIEW_DATE_FORMAT = "MMM d, yyyy"

_TWO_POW_53 = float(2**53)


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edge_trimmed(c: str | Column) -> Column:
    """Text without leading and trailing white space (tabs included, unlike ``trim``)."""
    return F.regexp_replace(as_column(c), EDGE_WHITESPACE, "")


def rating(c: str | Column) -> Column:
    """A rating text read as a decimal number; NULL when missing or not a number.

    ``none``, empty text, ``NaN``, ``n/a``, ``4,5`` and the like all give NULL,
    so averages skip them instead of failing under ANSI casts.
    """
    t = edge_trimmed(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def review_date(c: str | Column) -> Column:
    """The review date as a DATE, or NULL when the text is not a real date.

    The text is trimmed of white space and must read ``Mon d, yyyy`` with an
    English month abbreviation in any case; impossible dates such as
    ``Feb 30`` give NULL.
    """
    t = edge_trimmed(c)
    return F.when(t.rlike(REVIEW_DATE_SHAPE), F.try_to_date(t, REVIEW_DATE_FORMAT))


def whole_number(c: str | Column) -> Column:
    """A count text as a 64-bit integer when it is only digits after trimming."""
    t = edge_trimmed(c)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def tokens(c: str | Column) -> Column:
    """Pieces of the text split at every single space.

    NULL counts as empty text, empty pieces are kept and only the space
    character splits (tabs and newlines stay inside tokens).
    """
    return F.split(F.coalesce(as_column(c), F.lit("")), " ", -1)


def seeded_draw(seed: int, *key: str | Column) -> Column:
    """A repeatable draw in [0, 1) from a hash of the seed and the key columns.

    The draw depends only on the row's key, never on partitioning or task
    order, so reruns and retried tasks keep the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[as_column(k) for k in key])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
