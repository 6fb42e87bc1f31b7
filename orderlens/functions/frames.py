"""DataFrame helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sort_bounded(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a result whose size is bounded by a small dimension (months, states, labels).

    The rows are gathered into one partition and sorted there. A global
    ``orderBy`` would first run a sampling job to range-partition them, which
    costs more than sorting a few hundred rows. Do not use it for results
    that grow with the data; ``orderBy`` is right for those.
    """
    return df.repartition(1).sortWithinPartitions(*order)
