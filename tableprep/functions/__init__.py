"""Column expressions: ratings, review dates, tokens and seeded draws."""

from tableprep.functions.expr import (
    RATING_COLUMNS,
    TEXT_COLUMNS,
    edge_trimmed,
    rating,
    review_date,
    seeded_draw,
    tokens,
    whole_number,
)

__all__ = [
    "RATING_COLUMNS",
    "TEXT_COLUMNS",
    "edge_trimmed",
    "rating",
    "review_date",
    "seeded_draw",
    "tokens",
    "whole_number",
]
