"""Recurring strings of Chinese text that may be words a dictionary lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesift.functions.patterns import CJK_CLASS


def find_new_words(texts: DataFrame, known: DataFrame, column: str = "text", longest: int = 4,
                   at_least: int = 5) -> DataFrame:
    """(word, occurrences, cohesion, freedom) of strings of 2 to ``longest`` characters.

    ``known``: column ``word``, left out of the result. ``cohesion`` is the least log ratio between a
    string's frequency and that of two parts put together by chance; ``freedom`` the smaller entropy
    of the characters before and after it, where the start or end of a run counts as one more
    character. Equal runs are counted before they are cut into strings, so a common greeting is cut once.
    """
    run = F.explode(F.regexp_extract_all(F.col(column), F.lit(f"{CJK_CLASS}+"), F.lit(0)))
    runs = texts.select(run.alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("c"))
    length = F.char_length("run")
    sized = runs.select("run", "c", F.explode(F.array(*[F.lit(n) for n in range(1, longest + 1)])).alias("n"))
    placed = (sized.where(F.col("n") <= length)
              .select("run", "c", "n", F.explode(F.sequence(F.lit(1), length - F.col("n") + 1)).alias("at")))
    # The character at place 0 and the one past the end are both the empty string.
    before = F.when(F.col("at") > 1, F.substring("run", F.col("at") - 1, F.lit(1))).otherwise("")
    after = F.substring("run", F.col("at") + F.col("n"), F.lit(1))
    sides = F.array(F.struct(F.lit(0).alias("side"), before.alias("next")),
                    F.struct(F.lit(1).alias("side"), after.alias("next")))
    beside = (placed.select(F.substring("run", F.col("at"), F.col("n")).alias("word"), "n", "c",
                            F.explode(sides).alias("s"))
              .groupBy("word", "n", "s.side", "s.next").agg(F.sum("c").alias("c")))

    def entropy(side: int):
        own = F.when(F.col("side") == side, F.col("c"))
        return F.greatest(F.lit(0.0), F.log(F.sum(own)) - F.sum(own * F.log(own)) / F.sum(own))

    words = beside.groupBy("word", "n").agg(
        F.sum(F.when(F.col("side") == 0, F.col("c"))).alias("occurrences"),
        F.least(entropy(0), entropy(1)).alias("freedom")).checkpoint()
    totals = {r["n"]: r["t"] for r in words.groupBy("n").agg(F.sum("occurrences").alias("t")).collect()}
    if not totals:
        return words.select("word", "occurrences", F.lit(0.0).alias("cohesion"), "freedom")
    total = F.create_map(*[F.lit(v) for pair in totals.items() for v in pair])
    # Parts of a frequent string are at least as frequent, so rare strings are not needed below.
    often = words.where(F.col("occurrences") >= at_least).withColumn(
        "log_p", F.log(F.col("occurrences") / total[F.col("n")]))
    part = often.select(F.col("word").alias("part"), F.col("log_p").alias("part_p"))
    cuts = (often.where("n > 1").join(known, "word", "left_anti")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n") - 1))))
    parts = F.array(F.substring("word", F.lit(1), F.col("cut")),
                    F.substring("word", F.col("cut") + 1, F.col("n") - F.col("cut")))
    by_cut = (cuts.withColumn("part", F.explode(parts)).join(part, "part")
              .groupBy("word", "occurrences", "freedom", "log_p", "cut").agg(F.sum("part_p").alias("chance")))
    return (by_cut.groupBy("word", "occurrences", "freedom")
            .agg(F.min(F.col("log_p") - F.col("chance")).alias("cohesion"))
            .select("word", "occurrences", "cohesion", "freedom"))
