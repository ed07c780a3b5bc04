"""Jobs over the review tables, each a function of (spark, data folder)."""
