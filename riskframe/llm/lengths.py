"""Token counts of a corpus as an exact length histogram.

Documents are counted by encoded length. Suffix sums over the histogram then give, for
each length taken as a context limit, how many documents reach it, how many tokens
remain after truncation and which quantile it is, without touching the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.tokens import WordIds
from riskframe.sources.storage import checkpoint


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text; 0 for null and blank texts."""
    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordIds(tokenizer_file)
        for texts in batches:
            yield pd.Series([len(words.encode(t)) // 4 for t in texts], dtype="int64")

    return run(text)


def length_histogram(lengths: DataFrame, length: str = "length", block: int = 1024) -> DataFrame:
    """One row per length that occurs, to be read as a context limit.

    ``documents`` have exactly this length; ``documents_from`` and ``tokens_from`` count
    the documents of at least this length and their tokens; ``truncated_tokens`` is what the
    corpus keeps if every document is cut to this length; ``quantile`` is the share of
    documents no longer than it. For a limit between two rows, the suffix sums of the next
    longer row hold. Null lengths are left out; an empty table gives no rows.
    """
    # The table of counts is used twice below; checkpointed, it is computed once, and so are the lengths.
    counts = checkpoint(lengths.groupBy(F.col(f"`{length}`").alias("length")).agg(F.count("*").alias("documents")))
    counts = counts.where("length is not null").select("*", (F.col("length") * F.col("documents")).alias("tokens"),
                                                       F.floor(F.col("length") / block).alias("block"))
    # Two levels, so that no task sees more than one block of lengths or one row per block.
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    longer = W.partitionBy(F.lit(0)).orderBy(F.desc("block")).rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy(F.lit(0))
    blocks = blocks.select("block", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("d_after"),
                           F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("t_after"),
                           F.sum("d").over(whole).alias("d_all"), F.sum("t").over(whole).alias("t_all"))
    inside = W.partitionBy("block").orderBy(F.desc("length")).rowsBetween(W.unboundedPreceding, 0)
    out = counts.join(blocks, "block").select(
        "*", (F.sum("documents").over(inside) + F.col("d_after")).alias("documents_from"),
        (F.sum("tokens").over(inside) + F.col("t_after")).alias("tokens_from"))
    return out.select("length", "documents", "documents_from", "tokens_from",
                      (F.col("t_all") - F.col("tokens_from") + F.col("length") * F.col("documents_from")).alias("truncated_tokens"),
                      (1 - (F.col("documents_from") - F.col("documents")) / F.col("d_all")).alias("quantile"))
