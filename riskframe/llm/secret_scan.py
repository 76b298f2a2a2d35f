"""Finding secrets in texts: patterns for candidates and a random forest against false alarms.

Candidates are long strings with digits (access tokens and keys, but also card numbers,
checksums, paths and identifiers) and whatever is assigned to a credential's name
(``password = "..."``), which may be short. A random forest tells them apart by length, changes of
character class, how much of the candidate is made of the corpus's own frequent words, whether
it is part of a path, and the words next to it. It is trained on labelled findings; where a
table has none, those assigned to a credential's name count as confirmed. That name is not
among the features, so the forest learns what such values look like: it finds keys that stand
alone and lets off placeholders. Only well-known key formats are secrets without asking it.

Everything here is DataFrame functions and ``pyspark.ml``; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import uniform
from riskframe.sources.storage import checkpoint

_CHARS = "A-Za-z0-9_+/=-"
CREDENTIAL = r"(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer)s?"
#: A value behind a credential's name: any in quotes, else one with a digit.
ASSIGNMENT = rf"(?i:{CREDENTIAL})[\"']?\s{{0,3}}[=:]{{1,2}}\s{{0,3}}(?:[\"'][^\s\"']{{6,}}|(?=[^\s\"']*[0-9])[^\s\"'=:]{{6,}})"
CANDIDATE = rf"{ASSIGNMENT}|(?<![{_CHARS}])(?=[A-Za-z_+/=-]*[0-9])[{_CHARS}]{{16,}}"
ASSIGNED = rf"(?i){CREDENTIAL}[\"']?\s*[=:]+\s*[\"']?$"
#: The name and signs that a match puts in front of the value.
NAMED = rf"^((?i:{CREDENTIAL})[\"']?\s*[=:]+\s*[\"']?|(?:-*[A-Za-z_][A-Za-z0-9_-]*=+)+(?=[^=].{{7,}}))(.+)$"
#: Keys that services mark by a prefix and a fixed form.
KNOWN_FORMAT = (r"^(?:A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[abeoprs]-[A-Za-z0-9-]{10,}"
                r"|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|AIza[\w-]{35}|npm_[A-Za-z0-9]{36})$")
LOOKALIKE = r"(?i)\b(?:sha\d*|md5|commit|checksum|digest|uuid|hash|card|phone|order|invoice|version|id)\b"
DICTIONARY_WORDS = 1000
FEATURES = ("length", "class_changes", "digits", "distinct", "hexadecimal", "dictionary", "path", "lookalike")
MASK = "[SECRET]"


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, nth, value, before, after)`` per candidate, with up to 48 characters on each side.

    In ``name=value`` the name belongs to ``before``.
    """
    col = F.col(f"`{text}`")
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.regexp_extract_all(col, F.lit(CANDIDATE), F.lit(0)).alias("values"),
                       F.split(col, CANDIDATE).alias("between"))
    found = F.transform("values", lambda v, i: F.struct(
        i.alias("nth"), F.regexp_replace(v, NAMED, "$2").alias("value"),
        F.right(F.concat(F.get("between", i), F.regexp_extract(v, NAMED, 1)), F.lit(48)).alias("before"),
        F.left(F.get("between", i + 1), F.lit(48)).alias("after")))
    return rows.select("key", F.explode(found).alias("f")).select("key", "f.*")


def frequent_words(docs: DataFrame, text: str = "text", words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four to twelve letters, counted over all texts."""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col(f"`{text}`")), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))).alias("word"))
    return [r["word"] for r in found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features, all of them numbers."""
    value, before = F.col("value"), F.col("before")
    size = F.length(value).cast("double")
    classes = value
    for pattern, letter in (("[0-9]", "0"), ("[a-z]", "a"), ("[A-Z]", "A"), ("[^0aA]", "-")):
        classes = F.regexp_replace(classes, pattern, letter)
    # Longer words first, so that a word does not hide a longer one that begins with it.
    unworded = F.regexp_replace(F.lower(value), "|".join(sorted(dictionary, key=len, reverse=True)) or "^$", "")
    return found.withColumns({
        "length": size,
        "class_changes": (F.length(F.regexp_replace(classes, r"(.)\1+", "$1")) - 1) / size,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(64.0)),
        "hexadecimal": value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "dictionary": 1 - F.length(unworded) / size,
        "path": (value.contains("/") | before.rlike(r"[/\\.]$") | F.col("after").rlike(r"^(?:[/\\]|\.\w)")).cast("double"),
        "lookalike": before.rlike(LOOKALIKE).cast("double"),
    })


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", confirmed: Column | None = None,
                 sample: int = 20_000, threshold: float = 0.5, confirmed_threshold: float = 0.1, seed: int = 0) -> DataFrame:
    """``(key, nth, value, probability, secret)`` per candidate, in order of appearance in its text.

    ``confirmed`` labels a finding by its columns (``value``, ``before``, ``after`` and the
    features). The forest is fitted on about ``sample`` of them. A confirmed finding is let off
    only if its probability is below ``confirmed_threshold``, others below ``threshold``. If all labels agree, there
    is nothing to learn and the label itself decides. Null and empty texts have no candidates.
    """
    label = F.col("before").rlike(ASSIGNED) | F.col("value").rlike(KNOWN_FORMAT) if confirmed is None else confirmed
    found = with_features(candidates(docs, key, text), frequent_words(docs, text))
    found = checkpoint(found.withColumn("label", F.coalesce(label, F.lit(False)).cast("double")))
    n, positive = found.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < positive < n:
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(found)
        picked = rows.where(uniform(f"findings-{seed}", F.concat_ws(":", "key", "nth")) < min(1.0, sample / n))
        model = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=20, maxDepth=5,
                                       minInstancesPerNode=10, seed=seed).fit(picked)
        scored = model.transform(rows)
        probability = vector_to_array("probability")[1] if model.numClasses > 1 else F.col("label")
    else:
        scored, probability = found, F.col("label")
    probability = F.when(F.col("value").rlike(KNOWN_FORMAT), 1.0).otherwise(probability)
    scored = scored.select(F.col("key").alias(key), "nth", "value", probability.alias("probability"), "label")
    least = F.when(F.col("label") == 1, confirmed_threshold).otherwise(threshold)
    return scored.withColumn("secret", F.col("probability") >= least).drop("label")


def mask_secrets(docs: DataFrame, **options) -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``[SECRET]``; no document is dropped."""
    # Told apart by id and text, so documents without an id don't meet in one group.
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    found = find_secrets(keyed, key="__row", **options).where("secret")
    quoted = F.concat(F.lit(r"\Q"), "value", F.lit(r"\E"))
    patterns = found.groupBy("__row").agg(F.array_join(F.sort_array(F.collect_set(quoted), False), "|").alias("__secrets"))
    text = F.when(F.col("__secrets").isNull(), F.col("text")).otherwise(F.regexp_replace("text", F.col("__secrets"), F.lit(MASK)))
    return keyed.join(patterns, "__row", "left").withColumn("text", text).select(*docs.columns)
