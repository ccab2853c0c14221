"""Column functions over request and answer text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunesift.config import GRATITUDE_WORDS, GREETING_WORDS, SEARCH_WORDS
from tunesift.functions.patterns import CJK_CLASS


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """True when any word is a case-sensitive substring of the text; null for null text.

    An OR of ``contains`` calls stays inside whole-stage codegen, unlike a lambda.
    """
    return reduce(lambda a, b: a | b, [text.contains(F.lit(w)) for w in words])


def is_short(text: Column, limit: int = 3) -> Column:
    """Fewer than ``limit`` code points."""
    return F.char_length(text) < limit


def classify_intent(text: Column, greeting: Sequence[str] = GREETING_WORDS,
                    gratitude: Sequence[str] = GRATITUDE_WORDS,
                    search: Sequence[str] = SEARCH_WORDS) -> Column:
    """greeting, thanks, search or confide: the first rule that holds; null for null or empty text."""
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast("string"))
            .when(contains_any(text, greeting), "greeting")
            .when(contains_any(text, gratitude) | is_short(text), "thanks")
            .when(contains_any(text, search), "search")
            .otherwise("confide"))


def clean_text(text: Column) -> Column:
    """Keep only Chinese characters U+4E00-U+9FA5 and ASCII letters, in order."""
    return F.regexp_replace(text, "[^" + CJK_CLASS[1:-1] + "a-zA-Z]", "")


def drop_terms(terms: Column, stop: Sequence[str]) -> Column:
    """The array without elements equal to a stop term; order and repeats kept."""
    stop_arr = F.array(*[F.lit(s) for s in stop])
    return F.filter(terms, lambda t: ~F.array_contains(stop_arr, t))


def merge_distinct(first: Column, second: Column) -> Column:
    """first followed by second, repeats removed keeping first occurrences, empty strings dropped."""
    return F.filter(F.array_distinct(F.concat(first, second)), lambda t: t != "")
