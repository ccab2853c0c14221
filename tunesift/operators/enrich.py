"""Batch language-model enrichment of text rows with a caller-supplied completion function.

Prompts are the fixed prefix followed by the text. Each distinct prompt is completed once:
prompts are deduplicated by Spark, sent to ``complete`` in Arrow batches from
``mapInPandas``, and the answers are written to a table before they are joined back, since
Spark may recompute a partition and a remote model need not answer the same way twice.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesift.sources.snapshot import VersionedTable

Completer = Callable[[list[str]], list[str | None]]


def complete_prompts(prompts: DataFrame, complete: Completer) -> DataFrame:
    """(prompt, answer) for each row of a one-column ``prompt`` DataFrame."""

    def run(batches):
        for pdf in batches:
            answers = complete(list(pdf["prompt"]))
            yield pd.DataFrame({"prompt": pdf["prompt"], "answer": answers})

    return prompts.mapInPandas(run, "prompt string, answer string")


def enrich_text(rows: DataFrame, key: str, text: str, prefix: str, complete: Completer,
                store: str) -> DataFrame:
    """``rows`` with ``prompt`` and ``answer``; answers are stored under ``store`` first."""
    with_prompt = rows.withColumn("prompt", F.concat(F.lit(prefix), F.col(text)))
    prompts = with_prompt.where(F.col(text).isNotNull()).select("prompt").distinct()
    table = VersionedTable(rows.sparkSession, store)
    table.write(complete_prompts(prompts, complete))
    return with_prompt.join(table.read(), "prompt", "left").select(key, text, "prompt", "answer")
