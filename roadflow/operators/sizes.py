"""How many tasks to deal rows to, so that none needs much memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Readings that a task sorts or groups, at up to 700 bytes of memory each.
ROWS_PER_TASK = 500_000
#: Fewer rows than these aren't worth a task of their own.
LEAST_ROWS = 10_000


def tasks_for(rows: DataFrame) -> int:
    """A number of tasks that grows with the rows; all cores get some unless there are few.

    ``rows`` should be stored ones, which are counted without reading their columns.
    """
    count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(min(cores, 1 + count // LEAST_ROWS), -(-count // ROWS_PER_TASK))
