"""License detection with ordered signature rules.

A text is read as lower-case words. Words that begin a rule's pattern are its keywords;
only behind a keyword are that keyword's rules tried, in order, and the first that fits
makes a finding. Where one finding lies within another, the later rule's is dropped: a license's
version beats its bare name inside it, and a name beats the loose notice around it. Findings that only
overlap both stay.

All steps are array functions on a document's own row, so nothing is shuffled and a
document with very many findings costs no more than its length.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.license_rules import RULES

#: What lies between words: all of ASCII but digits and small letters (capitals are lower-cased first).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
REACH = 32  # words read from a keyword on; no rule is longer
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@cache
def signature_rules(rules: str = RULES) -> tuple[tuple[int, str, float, str, str], ...]:
    """``(rank, label, confidence, keyword, pattern)`` per rule of a rule table."""
    found, confidence = [], 1.0
    for line in filter(None, map(str.strip, rules.splitlines())):
        if section := re.match(r"\[([\d.]+)\]", line):
            confidence = float(section[1])
            continue
        label, pattern = line.split(": ", 1)
        found.append((len(found), label, confidence, pattern.split()[0], f"^(?:{pattern})(?= |$)"))
    return tuple(found)


def words(text: Column) -> Column:
    """The lower-case words of a text in order; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL), SEPARATORS), "")


def _rules_by_keyword(rules: str) -> Column:
    by_keyword: dict[str, list[Column]] = {}
    for rank, label, confidence, keyword, pattern in signature_rules(rules):
        rule = F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.lit(confidence).alias("confidence"),
                        F.lit(pattern).alias("pattern"))
        by_keyword.setdefault(keyword, []).append(rule)
    return F.create_map(*(part for keyword, group in by_keyword.items() for part in (F.lit(keyword), F.array(*group))))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None,
                  rules: str = RULES) -> DataFrame:
    """``(key, n_words, places, findings)``, one row per row of ``docs``.

    ``places`` lists where a phrase's words stand one after the other, as ``(start, label)``;
    ``findings`` has the rules' findings, as ``(start, size, label, confidence)``. Starts count words
    from 0. Null and empty texts have no words and empty lists; repeated rows are kept.
    """
    phrases = PHRASES if phrases is None else phrases
    keywords = sorted({r[3] for r in signature_rules(rules)} | {p.split()[0] for p in phrases})
    known = F.array(*map(F.lit, keywords))
    read = docs.select(F.col(f"`{key}`").alias("key"), words(F.col(f"`{text}`")).alias("words"))

    def behind(word: Column, i: Column) -> Column:
        return F.when(F.array_contains(known, word), F.struct(
            i.alias("start"), word.alias("keyword"), F.array_join(F.slice("words", i + 1, REACH), " ").alias("run")))

    # A hashed look at the whole text first: few texts hold any keyword.
    hits = F.when(F.arrays_overlap("words", known), F.array_compact(F.transform("words", behind)))
    read = read.select("key", F.size("words").alias("n_words"), hits.alias("hits"))

    starts = [F.struct(F.lit(f"{p} ").alias("words"), F.lit(label).alias("label")) for p, label in phrases.items()]
    begun = F.array(*starts) if starts else F.expr("cast(array() as array<struct<words: string, label: string>>)")
    places = F.flatten(F.transform("hits", lambda h: F.transform(
        F.filter(begun, lambda p: F.startswith(F.concat(h["run"], F.lit(" ")), p["words"])),
        lambda p: F.struct(h["start"].alias("start"), p["label"].alias("label")))))
    table = _rules_by_keyword(rules)
    first = F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["run"].alias("run"), F.get(F.filter(
        F.try_element_at(table, h["keyword"]), lambda r: F.regexp_like(h["run"], r["pattern"])), F.lit(0)).alias("rule")))
    read = read.select("key", "n_words", places.alias("places"), F.filter(first, lambda f: f["rule"].isNotNull()).alias("first"))

    found = F.transform("first", lambda f: F.struct(
        f["start"].alias("start"), F.size(F.split(F.regexp_substr(f["run"], f["rule"]["pattern"]), " ")).alias("size"),
        f["rule"]["label"].alias("label"), f["rule"]["confidence"].alias("confidence"), f["rule"]["rank"].alias("rank")))
    read = read.select("key", "n_words", "places", found.alias("found"))

    def beaten(x: Column, i: Column) -> Column:
        """Findings have starts of their own, so those that overlap ``x`` are at most REACH places away."""
        near = F.slice("found", F.greatest(i + 1 - REACH, F.lit(1)), 2 * REACH)
        x_end = x["start"] + x["size"]
        return F.exists(near, lambda y: (y["rank"] < x["rank"]) & (
            ((y["start"] <= x["start"]) & (y["start"] + y["size"] >= x_end))
            | ((y["start"] >= x["start"]) & (y["start"] + y["size"] <= x_end))))

    kept = F.transform(F.filter("found", lambda x, i: ~beaten(x, i)), lambda x: x.dropFields("rank"))
    none = F.array()
    return read.select(F.col("key").alias(key), "n_words", F.coalesce("places", none.cast("array<struct<start: int, label: string>>")).alias("places"),
                       F.coalesce(kept, none.cast("array<struct<start: int, size: int, label: string, confidence: double>>")).alias("findings"))
