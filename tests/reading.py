"""Helpers for counting the table scans and file listings a job performs."""

from collections import Counter
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

_ACTIONS = {
    DataFrame: ("checkpoint", "collect", "count"),
    DataFrameWriter: ("parquet", "save", "saveAsTable"),
}


class TableReadCounts(NamedTuple):
    """Number of Spark actions per table directory that scanned its rows or only listed its files."""

    scans: Counter
    listings: Counter


@contextmanager
def track_table_reads(root: object):
    """Yield ``TableReadCounts`` for the tables under ``root``. The counts are populated when the block exits."""
    read_counts = TableReadCounts(Counter(), Counter())
    recorded_reads = []

    def instrument_action(action):
        def wrapper(instance, *args, **kwargs):
            df = instance if isinstance(instance, DataFrame) else instance._df
            recorded_reads.append(
                (
                    df.inputFiles(),
                    "binaryFile" in df._jdf.queryExecution().analyzed().toString(),
                )
            )
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in _ACTIONS.items():
            for method_name in method_names:
                patch.setattr(
                    cls, method_name, instrument_action(getattr(cls, method_name))
                )
        yield read_counts

    for uris, is_listing in recorded_reads:
        table_dirs = {
            uri.partition(f"{root}/")[2].rpartition("/")[0].partition("/month=")[0]
            for uri in uris
        }
        (read_counts.listings if is_listing else read_counts.scans).update(table_dirs)
