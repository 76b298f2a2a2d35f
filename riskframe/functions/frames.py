"""Small helpers over whole DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames) -> DataFrame:
    """Stack frames with the same columns, matched by name."""
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b), frames[1:], frames[0])
