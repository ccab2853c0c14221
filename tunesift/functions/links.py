"""Song links and chart display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunesift.config import SONG_LINK_PREFIX


def song_url(song_mid: Column, prefix: str = SONG_LINK_PREFIX) -> Column:
    """Link to a song page: the prefix followed by the id, nothing escaped."""
    return F.concat(F.lit(prefix), song_mid)


def song_mid_from_url(url: Column, prefix: str = SONG_LINK_PREFIX) -> Column:
    """The id read back from a link: the url with the first occurrence of the prefix removed."""
    pos = F.instr(url, prefix)
    return F.when(pos == 0, url).otherwise(
        F.concat(url.substr(F.lit(1), pos - 1),
                 url.substr(pos + F.lit(len(prefix)), F.lit(2 ** 31 - 1))))


def chart_line(rank: Column, song: Column, singer: Column) -> Column:
    """'3. Title - Singer'; a missing title or singer is written as the empty string."""
    return F.concat(rank.cast("string"), F.lit(". "), F.coalesce(song, F.lit("")),
                    F.lit(" - "), F.coalesce(singer, F.lit("")))
