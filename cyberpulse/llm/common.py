"""Helpers shared by the corpus operators: lineage cuts and connected
components."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from cyberpulse.operators.graphs import connected_components
from cyberpulse.session import cut_lineage

__all__ = ["connected_components", "cut_lineage", "keep_where"]


def keep_where(docs: DataFrame, keep) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns.

    ``keep`` is called once per task and returns the function that takes a list
    of texts and gives a list of booleans.
    """
    def convert(batches):
        decide = keep()
        for batch in batches:
            yield batch.filter(pa.array(decide(batch.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(convert, docs.schema)
