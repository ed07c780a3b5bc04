"""Review-data preparation and text analytics on Spark DataFrames.

Operators live in :mod:`tableprep.operators`, column expressions in
:mod:`tableprep.functions`, readers and writers in :mod:`tableprep.sources`,
ready-made jobs over the review tables in :mod:`tableprep.plans`, and
incremental (streaming) versions in :mod:`tableprep.streaming`.
"""
