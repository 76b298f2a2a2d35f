"""License detection against a word-by-word search, and its rules for overlaps. The texts are made up."""

import os
import re

import pytest

from riskframe.llm import licenses, queries


@pytest.fixture(scope="module")
def scan(spark):
    def run(*texts, **options):
        rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
        found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, words int, found string"), **options)
        return [r for r in sorted(found.collect(), key=lambda r: r["doc_id"])]

    return run


def _labels(row):
    return [(f["start"], f["label"]) for f in row["findings"]]


def test_every_rule_begins_with_a_plain_keyword_and_fits_the_reach():
    rules = licenses.signature_rules()
    assert len(rules) > 200 and len({(r[1], r[4]) for r in rules}) == len(rules)
    for _, label, confidence, keyword, pattern in rules:
        assert re.fullmatch(r"[a-z0-9]+", keyword) and re.fullmatch(r"[a-z0-9.-]+", label) and 0 < confidence <= 1
        assert len(pattern.split()) <= licenses.REACH and re.compile(pattern)


def test_forms_of_a_name(scan):
    got = scan("GPL-3.0-or-later", "under GPLv2.", "the GNU Lesser General Public License, v2.1 or later", "CC BY-NC-SA 4.0!", "BSD 3-Clause",
               "Mozilla Public License Version 2.0", "gplish apaches licensemit", "creative commons attribution-ShareAlike 4.0")
    assert [_labels(r) for r in got] == [[(0, "gpl-3.0-or-later")], [(1, "gpl-2.0")], [(1, "lgpl-2.1-or-later")], [(0, "cc-by-nc-sa-4.0")],
                                         [(0, "bsd-3-clause")], [(0, "mpl-2.0")], [], [(0, "cc-by-sa-4.0")]]


def test_the_earlier_rule_wins_inside_another_finding(scan):
    rules = "[0.9] a\nsmall: beta gamma\n[0.5] b\nlarge: alpha beta gamma delta\ninner: delta epsilon\nlone: gamma"
    got = scan("alpha beta gamma delta epsilon", "x alpha beta gamma delta", "beta gamma gamma", phrases={}, rules=rules)
    # "small" lies within "large" and comes first; "inner" only overlaps "large", so they don't compete.
    assert _labels(got[0]) == [(1, "small"), (3, "inner")] and _labels(got[1]) == [(2, "small")]
    assert _labels(got[2]) == [(0, "small"), (2, "lone")] and got[0]["places"] == []


def test_odd_texts(scan):
    many = "mit license " * 5000
    got = scan(None, "", " \n;", "ΜIT LICENSE mit\x00license", many, "© mit-license é")
    assert [r["n_words"] for r in got] == [0, 0, 0, 4, 10_000, 4]
    assert [len(r["places"]) for r in got] == [0, 0, 0, 1, 5000, 1] and len(got[4]["findings"]) == 5000
    assert got[4]["places"][-1]["start"] == 9998 and got[5]["places"][0]["start"] == 1
    assert scan("x", phrases={"mit license": "mit"})[0]["findings"] == []


def test_license_query_matches_a_search_word_by_word(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = queries.license_labels(spark, folder).collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()

    def slow(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for i in range(len(words)) for p, label in licenses.PHRASES.items() if words[i:i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))

    want = sorted((r["doc_id"], *slow(r["text"])) for r in docs)
    assert sorted((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in got) == want
    for r in got:
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
        assert r["labels"].split(",") == sorted(set(r["labels"].split(",")))
    assert any(r["labels"] != r["base_labels"] for r in got)
