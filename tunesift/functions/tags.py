"""Splitting the free tag lists of songs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tags are separated by commas of either width, slashes, bars or white space.
TAG_DELIMITERS = r"[,，/|\s]"


def tag_pieces(tags: Column) -> Column:
    """The tags of a list in order, repeats kept; none for a null list."""
    return F.filter(F.split(F.coalesce(tags, F.lit("")), TAG_DELIMITERS, -1), lambda p: p != "")
