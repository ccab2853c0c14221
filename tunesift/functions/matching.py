"""Column functions for literal, case-insensitive keyword matching in tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII signs, each escaped with a backslash so a keyword matches only itself.
_SIGNS = r"([\x21-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e])"


def escape_literal(word: Column) -> Column:
    """A keyword column escaped for use inside a regular expression."""
    return F.regexp_replace(word, _SIGNS, r"\\$1")


def clean_keywords(keywords: Column) -> Column:
    """Keywords without empty or null entries, in their order."""
    return F.filter(keywords, lambda k: k.isNotNull() & (k != ""))


def list_pattern(keywords: Column) -> Column:
    """The ordered keywords as one case-insensitive alternation of literals.

    At each position the first listed keyword that matches there wins, and the scan resumes
    after it, which is what the occurrence count is defined by.
    """
    return F.concat(F.lit("(?iu)"), F.array_join(F.transform(keywords, escape_literal), "|"))


def word_pattern(word: Column) -> Column:
    """One keyword as a case-insensitive literal pattern."""
    return F.concat(F.lit("(?iu)"), escape_literal(word))


def match_count(tags: Column, keywords: Column) -> Column:
    """Non-overlapping occurrences of the keywords in the tags; null tags count as empty, and
    an empty keyword list gives 0 (an empty pattern would match at every position)."""
    cleaned = clean_keywords(keywords)
    return F.when(F.size(cleaned) == 0, F.lit(0)).otherwise(
        F.regexp_count(F.coalesce(tags, F.lit("")), list_pattern(cleaned))).cast("long")


def fold(text: Column) -> Column:
    """Case folding used only to find candidate songs; the regular expression decides."""
    return F.lower(F.coalesce(text, F.lit("")))
