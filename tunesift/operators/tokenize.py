"""Segmentation of Chinese and Latin text against a dictionary of extra words.

Rule, scanning from the start of the text: when dictionary words start at a position, emit
the longest (exact, case-sensitive) and move past it; else emit a maximal run of ASCII
letters and digits; else emit one character of U+4E00-U+9FA5; else skip the character.

Two routes give the same tokens:

* pattern route: the words, when their number is under a checked bound, become one
  trie-shaped regular expression evaluated inside the JVM by ``regexp_extract_all``;
* join route, for dictionaries beyond that bound: every text is exploded into the substrings
  that could be words (only lengths the dictionary has), equi-joined with the dictionary,
  and a small Arrow-batched helper walks each text once with the longest word per position.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunesift.functions.patterns import CJK_CLASS, LATIN_RUN, longest_word_pattern

# The pattern route is taken only while the dictionary is this small; the words then travel
# to the executors inside one compiled expression.
MAX_PATTERN_WORDS = 50_000
MAX_PATTERN_CHARS = 1_000_000
# The join route looks for words in pieces of this many characters.
PIECE_CHARS = 256


def dictionary_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct words of raw dictionary lines: trimmed, blank lines skipped, first field kept."""
    trimmed = F.regexp_replace(F.col(column), r"^\s+|\s+$", "")
    return (lines.select(trimmed.alias("_l")).where(F.col("_l") != "")
            .select(F.split(F.col("_l"), r"\s+").getItem(0).alias("word"))
            .distinct())


class Tokenizer:
    """Tokenizes text columns with one dictionary, choosing the route from its checked size."""

    def __init__(self, words: DataFrame, force_join: bool = False,
                 max_words: int = MAX_PATTERN_WORDS):
        self.words = words
        stats = words.agg(F.count(F.lit(1)).alias("n"),
                          F.coalesce(F.sum(F.char_length("word")), F.lit(0)).alias("chars")).first()
        self.n_words = stats["n"]
        self.use_pattern = (not force_join and stats["n"] <= max_words
                            and stats["chars"] <= MAX_PATTERN_CHARS)
        self.pattern = None
        if self.use_pattern:
            found = [r["word"] for r in words.collect()]
            trie = longest_word_pattern(found)
            self.pattern = "|".join(p for p in [trie, LATIN_RUN, CJK_CLASS] if p)
        else:
            self.lengths = sorted(r["l"] for r in
                                  words.select(F.char_length("word").alias("l")).distinct().collect())

    def column(self, text: Column) -> Column:
        """Token array of a text column (pattern route only); null or empty text gives []."""
        return F.coalesce(F.regexp_extract_all(text, F.lit(self.pattern), 0),
                          F.array().cast("array<string>"))

    def tokenize(self, df: DataFrame, key: str, text: str, out: str = "tokens") -> DataFrame:
        """``df`` with a token array column; ``key`` must identify rows."""
        if self.use_pattern:
            return df.withColumn(out, self.column(F.col(text)))
        return self._join_route(df, key, text, out)

    def _join_route(self, df: DataFrame, key: str, text: str, out: str) -> DataFrame:
        chars = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit("(?s)."), 0)
        # Texts are cut into pieces first, each with the characters that a word begun in it may reach
        # into, so that rows stay small however long a text is.
        reach = max(self.lengths, default=1) - 1
        starts = F.sequence(F.lit(0), F.greatest(F.size("_c") - 1, F.lit(0)), F.lit(PIECE_CHARS))
        pieces = (df.select(key, chars.alias("_c"))
                  .select(key, F.explode(F.transform(starts, lambda s: F.struct(
                      s.alias("at"), F.slice("_c", s + 1, F.lit(PIECE_CHARS + reach)).alias("chars")))).alias("_s")))
        lengths = F.array(*[F.lit(n) for n in self.lengths]).cast("array<int>")
        begins = F.sequence(F.lit(0), F.least(F.size("_s.chars"), F.lit(PIECE_CHARS)) - 1)
        words = F.flatten(F.transform(begins, lambda p: F.transform(
            F.filter(lengths, lambda n: p + n <= F.size("_s.chars")),
            lambda n: F.struct((F.col("_s.at") + p).alias("_p"), n.alias("_n"),
                               F.array_join(F.slice("_s.chars", p + 1, n), "").alias("word")))))
        spans = pieces.where(F.size("_s.chars") > 0).select(key, F.inline(words))
        longest = (spans.join(self.words, "word")
                   .groupBy(key, "_p").agg(F.max("_n").alias("_n"))
                   .groupBy(key).agg(F.collect_list(F.struct("_p", "_n")).alias("_w")))
        joined = df.join(longest, key, "left")
        walked = _make_walk()(F.col(text), F.transform("_w", lambda s: s["_p"]),
                       F.transform("_w", lambda s: s["_n"]))
        return joined.withColumn(out, walked).drop("_w")


def _make_walk():
    """The Arrow-batched walk over each text, built as a closure so it ships by value."""

    def is_latin(ch: str) -> bool:
        return ch.isascii() and ch.isalnum()

    def walk_one(text, starts, lens) -> list[str]:
        if text is None:
            return []
        chars = list(text)
        longest = {}
        if starts is not None:
            for p, n in zip(starts, lens):
                longest[int(p)] = int(n)
        out, i, n = [], 0, len(chars)
        while i < n:
            w = longest.get(i)
            if w:
                out.append("".join(chars[i:i + w]))
                i += w
            elif is_latin(chars[i]):
                j = i
                while j < n and is_latin(chars[j]):
                    j += 1
                out.append("".join(chars[i:j]))
                i = j
            elif "一" <= chars[i] <= "龥":
                out.append(chars[i])
                i += 1
            else:
                i += 1
        return out

    def walk(text: pd.Series, starts: pd.Series, lens: pd.Series) -> pd.Series:
        return pd.Series([walk_one(t, s, n) for t, s, n in zip(text, starts, lens)])

    return F.pandas_udf(walk, T.ArrayType(T.StringType()))
