"""Removing copies that retried loads or re-deliveries left in a table.

Rows that agree on a table's natural key are identical copies, so de-duplicating on the
key gives the same rows as a whole-row distinct while hashing far fewer bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.schemas import TABLE_KEYS

# Most ids (8 bytes each) that a join broadcasts to pick rows of a stored table: at most a few
# tens of MB. Beyond it the rows are picked by a shuffle join.
BROADCAST_KEY_ROWS = 2_000_000


def to_pick_rows(ids: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """``ids`` (staged, as they are counted) with the hint for a join that picks the rows of a
    large table: up to ``broadcast_rows`` of them leave that table unshuffled."""
    limit = BROADCAST_KEY_ROWS if broadcast_rows is None else broadcast_rows
    return F.broadcast(ids) if ids.count() <= limit else ids.hint("merge")


def distinct_on(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key value (the rows of a key are copies)."""
    return df.dropDuplicates(list(key))


def distinct_activities(activities: DataFrame, *columns: str) -> DataFrame:
    """Stored activities with copies removed, optionally projected first so the shuffle
    carries only the columns a report needs."""
    if columns:
        cols = list(dict.fromkeys(["id", *columns]))
        activities = activities.select(*cols)
    return activities.dropDuplicates(TABLE_KEYS["activities"])


def distinct_children(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """Child rows (splits or zones) with copies removed.

    The distinct runs as a partial aggregation in every map task before its shuffle, so
    copies collapse where they are read: a retried load that wrote one activity's rows
    many times sends one row per key from each task, not all the copies to one task.
    """
    key = TABLE_KEYS[table]
    if columns:
        df = df.select(*list(dict.fromkeys([*key, *columns])))
    return df.dropDuplicates(key)
