"""Giving rows the facts of their group when a few groups may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many groups are sent to every task.
HOT_GROUPS = 5000
#: Groups up to this size meet their rows in one task in any case.
SMALL_GROUP = 1000


def with_group(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int, how: str = "left") -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row for each key and the number of its rows in ``size``.

    ``total`` is the number of rows.  Fewer than ``HOT_GROUPS`` groups can hold more than ``total / HOT_GROUPS``
    rows each.  These are sent to the rows, which stay where they are; the others are shuffled.
    """
    limit = max(SMALL_GROUP, total // HOT_GROUPS)
    hot = F.broadcast(groups.filter(F.col(size) > limit))
    shuffled = rows.join(hot, keys, "left_anti").join(groups.filter(F.col(size) <= limit), keys, how)
    return rows.join(hot, keys).unionByName(shuffled)
