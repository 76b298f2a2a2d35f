"""Mixing document sources to target weights, in equal blocks of words.

Each source gets a target number of words from its weight. The mix consists of equal
blocks of words; Sainte-Lague apportionment, which gives the next block to the highest
quotient ``votes / (2 * seats + 1)``, hands integer quotas of blocks to the sources and,
within a source, to its shards. A shard's documents lie in a seeded random order, and
its quota takes blocks from the start of that order, again from the start when it wraps.

No block is ever a row: quotas are numbers per shard, and a document's share follows
from its position. Shards keep the largest source from meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.words import WHITE, WORD
from riskframe.sources.storage import checkpoint

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``place`` and ``target`` to ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, take the weights in turn and share all words.
    A target stops at ``repeats`` times its source's size; what is over goes to the others
    by weight. With sources ordered by the level at which they fill up, the common level
    is the first one that the next source no longer reaches.
    """
    everything = W.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    df = sources.select("*", place.alias("place"))
    df = df.select("*", F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1).alias("weight"),
                   (F.col("source_size") * repeats).cast("double").alias("full"))
    by_level = everything.orderBy(F.col("full") / F.col("weight"), "place")
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, W.unboundedFollowing)
    df = df.select("*", ((F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
                         / F.sum("weight").over(after)).alias("level"))
    reached = F.when(F.col("full") >= F.col("level") * F.col("weight"), F.col("level"))
    common = F.min_by(reached, F.when(reached.isNotNull(), F.col("full") / F.col("weight"))).over(everything)
    return df.select(*sources.columns, "place", F.least("full", F.col("weight") * common).alias("target"))


def apportion(parties: DataFrame, group: str, party: str, votes: str, seats: str) -> DataFrame:
    """``(group, party, blocks)``: each group's ``seats`` given to its parties by Sainte-Lague.

    A slightly larger divisor first gives every party the quotients it is sure to win, which leaves
    at most one open seat per party; only the quotients that may win those are ranked.
    """
    every = W.partitionBy(group)
    n, total, want = F.count("*").over(every), F.sum(votes).over(every), F.col(seats).cast("double")
    sure = F.floor(F.col(votes) * F.greatest(want - n / 2, F.lit(0.0)) / total + 0.5)
    most = F.floor(F.col(votes) * (want + n / 2) / total + 0.5) + 1
    df = parties.where(F.col(votes) > 0).select(group, party, votes, seats, sure.alias("sure"), most.alias("most"))
    df = df.select("*", (F.col(seats) - F.sum("sure").over(every)).alias("open"))
    df = df.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
    rank = F.row_number().over(every.orderBy((F.col(votes) / (2 * F.col("seat") - 1)).desc(), party, "seat"))
    df = df.select(group, party, "sure", (rank <= F.col("open")).cast("long").alias("won"))
    return df.groupBy(group, party).agg((F.first("sure") + F.sum("won")).alias("blocks"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", block_words: int = 16,
                shards: int = 256, shard_docs: int = 64, seed: int = 0) -> DataFrame:
    """``(key, source, size, source_size, target, taken)`` per document.

    ``size`` is the document's word count and ``taken`` the words the mix takes from it,
    repeats counted, at most three times ``size``. Null texts have size 0, a null source is
    a source of its own, and repeated keys are documents of their own. Reruns agree.
    ``shards`` is the largest number of shards per source, ``shard_docs`` their least size.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"),
                       F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = checkpoint(rows)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = source_targets(sources).withColumn("group", F.lit(0))
    sources = sources.withColumn("seats", F.round(F.sum("source_size").over(W.partitionBy("group")) / block_words))
    quotas = apportion(sources, "group", "place", "target", "seats").select("place", "blocks")
    sources = checkpoint(sources.join(quotas, "place", "left").select(
        F.col("source").alias("name"), "place", "source_size", "target", F.coalesce("blocks", F.lit(0)).alias("seats"),
        F.least(F.ceil(F.col("docs") / shard_docs), F.lit(shards)).alias("parts")))

    shard = F.pmod(F.xxhash64(F.lit(seed), "key"), F.col("parts"))
    placed = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", shard).drop("name", "parts")
    totals = placed.groupBy("place", "shard").agg(F.sum("size").alias("words"), F.first("seats").alias("seats"))
    blocks = apportion(totals, "place", "shard", "words", "seats")
    stream = W.partitionBy("place", "shard")
    order = stream.orderBy(F.xxhash64(F.lit(seed + 1), "key"), "key", "size").rowsBetween(W.unboundedPreceding, 0)
    placed = placed.select("*", F.sum("size").over(order).alias("end"), F.sum("size").over(stream).alias("words"))
    placed = placed.join(blocks, ["place", "shard"], "left")
    take = F.least(F.coalesce("blocks", F.lit(0)) * block_words, MAX_REPEATS * F.col("words"))
    rest = F.least("end", take % F.col("words")) - (F.col("end") - F.col("size"))
    taken = F.when(F.col("words") > 0, F.floor(take / F.col("words")) * F.col("size") + F.greatest(rest, F.lit(0)))
    return placed.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                         F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space as it is."""
    return F.array_join(F.slice(F.split(text, f"(?<=[^{WHITE}])(?=[{WHITE}])"), F.lit(1), n.cast("int")), "")


def write_out_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document appears once per full pass over it and once more, cut after the words that
    are left, where its share ends inside it. Repeated rows share what they take.
    """
    same = F.xxhash64("text").alias("__same")
    mixed = mix_sources(docs.select(F.struct(F.col("doc_id"), same).alias("id"), "text", "source"), key="id", **options)
    mixed = mixed.where("taken > 0").groupBy(F.col("id.doc_id").alias("__id"), F.col("id.__same").alias("__hash")).agg(
        F.first("size").alias("__size"), F.floor(F.sum("taken") / F.count("*")).alias("__taken"))
    out = docs.join(mixed, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")))
    rest = F.col("__taken") % F.col("__size")
    passes = F.concat(F.array_repeat(F.col("__size"), F.floor(F.col("__taken") / F.col("__size")).cast("int")),
                      F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    out = out.withColumn("__words", F.explode(passes))
    text = F.when(F.col("__words") < F.col("__size"), first_words(F.col("text"), F.col("__words"))).otherwise(F.col("text"))
    return out.withColumn("text", text).select(*docs.columns)
