"""Search an index that a task builds from some rows with the rows that follow them.

A table to be searched is cut into parts, each small enough to index in one
task. Queries are dealt to the parts they concern. Only the part is held in
memory; its queries, however many, pass by in batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_parts(
    indexed: DataFrame,
    queries: DataFrame,
    build: Callable[[pa.Table], Any],
    search: Callable[[Any, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``search`` with the index of each part and batches of the part's queries.

    Both tables name the part in the integer column ``part``; columns that
    only one of them has are null in the other. Parts without queries are not
    indexed, and queries without a part find nothing.
    """
    both = indexed.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True
    )
    return both.repartition("part").sortWithinPartitions("part", "is_query").mapInArrow(_search(build, search), schema)


def _search(build: Callable, search: Callable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, index = None, [], None
        for batch in batches:
            for run in _runs(batch):
                if run.column("part")[0].as_py() != part:
                    part, rows, index = run.column("part")[0].as_py(), [], None
                if not run.column("is_query")[0].as_py():
                    rows.append(run)
                    continue
                if rows:
                    index, rows = build(pa.Table.from_batches(rows)), []
                if index is not None:
                    yield from search(index, run)

    return run


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one part and kind."""
    if not batch.num_rows:
        return
    part = batch.column("part").to_numpy()
    kind = batch.column("is_query").to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero((part[1:] != part[:-1]) | (kind[1:] != kind[:-1])) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)
