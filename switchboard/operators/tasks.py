"""How many tasks share the work on tables whose size is not known beforehand."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

RECORDS_PER_TASK = 1_000_000


def tasks_for(*tables: DataFrame, per_task: int | None = None) -> int:
    """Tasks that each take about ``per_task`` records of ``tables``, and no fewer than run at once.

    Shuffles sized by bytes can put millions of narrow records in one task, as ids and times compress well;
    sorting or hashing them takes many times those bytes in memory. The tables are counted, so give source tables.
    """
    records = sum(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, math.ceil(records / (per_task or RECORDS_PER_TASK)))
