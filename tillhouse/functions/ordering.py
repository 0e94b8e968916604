"""Aggregate expressions for selecting the first or last row of a group.

Unlike ranking windows, these benefit from partial aggregation before the shuffle, so a skewed key
costs no more than any other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName


def chronological(time_col: str, id_col: str) -> list[Column]:
    """Return ascending sort keys: by time with nulls last, then by ID as a tiebreaker."""
    return [F.isnull(time_col), F.col(time_col), F.col(id_col)]


def earliest(
    column: ColumnOrName, sort_keys: list[Column], among: Column | None = None
) -> Column:
    """Return `column` from a group's first row by `sort_keys`, optionally filtering rows by `among`."""
    return F.min_by(column, _position(sort_keys, among))


def latest(
    column: ColumnOrName, sort_keys: list[Column], among: Column | None = None
) -> Column:
    """Return `column` from a group's last row by `sort_keys`, optionally filtering rows by `among`."""
    return F.max_by(column, _position(sort_keys, among))


def _position(sort_keys: list[Column], among: Column | None) -> Column:
    return (
        F.struct(*sort_keys) if among is None else F.when(among, F.struct(*sort_keys))
    )
