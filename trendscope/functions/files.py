"""Expressions over raw snapshot file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATED_NAME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.json$"


def file_name(path: Column) -> Column:
    """The last segment of a ``/``-separated path."""
    return F.substring_index(path, "/", -1)


def day_from_path(path: Column) -> Column:
    """The day a snapshot file is named by (``yyyy-MM-dd.json``), else NULL.

    Only the exact zero-padded form of a real calendar date counts; the day
    never comes from the content or the modification time.
    """
    name = file_name(path)
    return F.when(
        name.rlike(_DATED_NAME), F.try_to_date(F.substring(name, 1, 10), "yyyy-MM-dd")
    )


def is_json_path(path: Column) -> Column:
    return path.endswith(".json")
