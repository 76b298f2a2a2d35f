"""The operators applied to the standard tables, each over all of its rows.

A data folder holds ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id,
quality, toxic)`` and ``embeddings(vec_id, embedding, label)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (balltree, language, lattice, lengths, licenses, mixing, negatives, packing, ppm, secret_scan, simhash,
                           toxicity, whitening)
from riskframe.llm.words import unit_hash


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level tokenizer among the public vocabulary files in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the chained probabilities of low quality and toxicity, and the verdict."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = ["low_quality", "toxic"]
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"), chain)
    found = docs.select("doc_id", toxicity.classify(F.col("text"), model, chain).alias("c"))
    return found.select("doc_id", F.col("c.probability")[0].alias("p_low_quality"), F.col("c.probability")[1].alias("p_toxic"),
                        F.col("c.present")[1].alias("toxic"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by token count, with what every context limit keeps of the corpus."""
    docs = _table(spark, data_dir, "documents")
    return lengths.length_histogram(docs.select(lengths.token_count(F.col("text"), tokenizer_file()).alias("length")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).drop("source")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, learned from four fifths of them."""
    return ppm.score_documents(_table(spark, data_dir, "documents"), unit_hash(F.col("doc_id")) % 5 == 1)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file())


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector, on a grid of 1/64."""
    vectors = _table(spark, data_dir, "embeddings").where(lattice.usable("embedding"))
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("v"))
    return balltree.top_products(vectors.where("vec_id % 20 = 0"), vectors)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates by cosine and the smallest vector of its group."""
    return lattice.near_duplicates(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = unit_hash(F.col("doc_id")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a secret in the documents, its probability and the verdict; values are hashed."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "nth", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"), "probability", "secret")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the first eight whitened principal components, one row per component."""
    vectors = _table(spark, data_dir, "embeddings").where(lattice.usable("embedding"))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows, model = whitening.whiten(vectors.select("vec_id", grid.alias("x")))
    shares = [float(v / model.trace) for v in model.values] if model else [0.0]
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)), "place").alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names, and where the plainest names stand."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    starts, base, own = F.col("places")["start"], F.col("places")["label"], F.col("findings")["label"]
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, own)), ",").alias("labels"),
        F.coalesce(F.array_max(F.col("findings")["confidence"]), F.lit(0.0)).alias("score"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, on a grid of 1/256.

    Every seventh vector first moves on to the next of the ten labels, so that near vectors differ in label.
    """
    vectors = _table(spark, data_dir, "embeddings").where(lattice.usable("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("double"))
    return negatives.hard_negatives(vectors.select("vec_id", label.alias("label"), grid.alias("x")), F.col("vec_id") % 100 == 0)
