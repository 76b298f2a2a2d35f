"""The corpus operators against brute force, exact round trips and odd rows. All texts are made up."""

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm import balltree, language, lattice, lengths, mixing, packing, ppm, queries, secret_scan, simhash, toxicity
from riskframe.llm.queries import tokenizer_file
from riskframe.llm.tokens import WordIds

RNG = np.random.default_rng(3)
WORDS = ["river", "stone", "light", "garden", "winter", "paper", "Cloud", "metal", "seven", "quiet", "naïve", "straße"]
SCHEMA = "doc_id long, text string, lang string, source string, size int, taken string, rank int"


def _text(n):
    return " ".join(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary documents with columns whose names the operators use themselves, and odd ones."""
    texts = [_text(int(n)) for n in RNG.integers(1, 60, 60)]
    texts += [texts[0], texts[0] + " end", None, "", "   \n ", "12345 !!", _text(6000), "x" * 5000, "a\tb\n c "]
    rows = [(i, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 4}", i, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_groups_match_all_pairs(docs, empty):
    def slow(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_duplicates(docs).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {i: slow(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert len(got) == docs.count()
    assert all(r["fp"] % (1 << 64) == prints[r["doc_id"]] and r["component_id"] == group[r["doc_id"]] for r in got)
    assert simhash.keep_first_of_groups(docs).count() == len(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_texts_without_an_id_of_their_own_stay(spark):
    texts = ["river stone light garden", "winter paper cloud metal", "seven quiet lamps burn"]
    rows = [(i, t) for i in (None, 7) for t in ([f"{t} {i}" for t in texts] + [f"{texts[0]} {i}"])]
    kept = simhash.keep_first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == sorted({t for _, t in rows})


def test_close_fingerprints_always_link(spark):
    """Random fingerprints and copies with one or two flipped bits, against union by brute force."""
    base = RNG.integers(0, 1 << 63, 40).tolist()
    flipped = [b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in RNG.integers(0, 63, (5, 2))]
    prints = sorted({*base, *flipped})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 2 for r in links)
    near = {p: {q for q in prints if (p ^ q).bit_count() <= 2} for p in prints}
    linked = {p: {p} for p in prints}
    for r in links:
        joined = linked[r["a"]] | linked[r["b"]]
        for p in joined:
            linked[p] = joined
    assert all(near[p] <= linked[p] for p in prints)


def test_mix_reaches_its_targets(docs, empty):
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == docs.count() and (got["taken"] <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by["target"].sum() - by["size"].sum()) < 1e-6 * by["size"].sum()
    assert (by["target"] <= 3 * by["size"] + 1e-6).all() and (abs(by["taken"] - by["target"]) <= 40).all()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert sorted(got.dropna()[["doc_id", "taken"]].values.tolist()) == sorted(again.dropna()[["doc_id", "taken"]].values.tolist())
    written = mixing.write_out_mix(docs)
    assert written.columns == docs.columns
    assert abs(written.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] - got["taken"].sum()) <= 2
    assert mixing.mix_sources(empty).count() == 0 and mixing.write_out_mix(empty).count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    votes = [int(v) for v in RNG.integers(1, 1000, 9)]
    df = spark.createDataFrame([(0, i, v, 37) for i, v in enumerate(votes)], "g int, p int, v long, s long")
    got = {r["p"]: r["blocks"] for r in mixing.apportion(df, "g", "p", "v", "s").collect()}
    quotients = sorted(((-v / (2 * n + 1), i) for i, v in enumerate(votes) for n in range(37)))[:37]
    assert got == {i: Counter(i for _, i in quotients)[i] for i in range(9)}


def test_packed_pieces_restore_every_document(docs, empty):
    pieces = packing.pack(docs, tokenizer_file(), capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for doc, rows in pieces[pieces["doc_id"] != 5].groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 0], "<u4")
        assert rows["length"].sum() == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in rows.itertuples())
    packed = pieces.sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id")["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 64
    assert packing.pack(empty, tokenizer_file()).count() == 0


def test_packing_equals_best_fit_one_by_one():
    for capacity in (8, 30, 50):
        sizes = sorted(RNG.integers(1, capacity + 1, 150).tolist(), reverse=True)
        gaps = []
        for size in sizes:
            fits = [g for g in gaps if g >= size]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else capacity) - size)
        plan = packing.best_fit(dict(Counter(sizes)), capacity)
        assert max(sequence + n for _, _, n, sequence, _ in plan) == len(gaps)


def test_word_ids_equal_the_tokenizer():
    texts = ["Élan, 'tis naïve|| STRASSE ß²½ 12,5", "a\xa0b\x1cc Σ İx <|endoftext|>y", "漢字 é ''s", "", " "]
    words, tokenizer = WordIds(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_length_histogram_answers_every_limit(spark):
    sizes = [0, 0, 3, 3, 3, 1500, 1500, 9000, None]
    got = lengths.length_histogram(spark.createDataFrame([(s,) for s in sizes], "length long")).collect()
    known = np.array(sizes[:-1])
    assert sorted(r["length"] for r in got) == [0, 3, 1500, 9000]
    for r in got:
        assert r["truncated_tokens"] == np.minimum(known, r["length"]).sum() and r["tokens_from"] == known[known >= r["length"]].sum()
        assert r["documents_from"] == (known >= r["length"]).sum() and np.isclose(r["quantile"], (known <= r["length"]).mean())


def test_secrets_are_told_from_lookalikes(spark, empty):
    keys = [f"{RNG.integers(1 << 60):015x}{i:025x}" for i in range(40)]
    rows = [(i, f'text with token = "{k}" inside and card 4485{i:012d} after', None, None, 0, "", 0) for i, k in enumerate(keys)]
    docs = spark.createDataFrame([*rows, (99, None, None, None, 0, "", 0), (None, "", None, None, 0, "", 0)], SCHEMA)
    found = secret_scan.find_secrets(docs).collect()
    assert len(found) == 80 and all(r["secret"] == (r["value"] in keys) for r in found)
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where(F.col("text").contains("[SECRET]") & F.col("text").contains("4485")).count() == 40
    assert secret_scan.find_secrets(empty).count() == 0


def test_secrets_without_spaces_or_names(spark):
    """All keys here are made up."""
    keys = [f"{RNG.integers(1 << 60):015x}{i:09x}" for i in range(30)]
    rows = [(i, f"set API_KEY={k} for card 4485{i:012d} now") for i, k in enumerate(keys)]
    alone = ["AKIA" + "Z7Q2" * 4, "ghp_" + "a1B2c3" * 6]
    rows += [(100 + i, f"please use {k} there") for i, k in enumerate(alone)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.find_secrets(docs).collect()
    assert {r["value"] for r in found if r["secret"]} == {*keys, *alone}
    texts = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs).collect()}
    assert texts[3] == "set API_KEY=[SECRET] for card 4485000000000003 now" and texts[100] == "please use [SECRET] there"


@pytest.mark.parametrize("seed", [0, 1])
def test_unnamed_keys_are_told_from_lookalikes(spark, seed):
    """All keys here are made up. Labels only say which ones have a credential's name."""
    rng = np.random.default_rng(seed)
    named, lone = [[f"{rng.integers(1 << 60):015x}{i:03x}K{rng.integers(1 << 60):015X}" for i in range(n)] for n in (200, 8)]
    rows = [(i, f'here is token = "{k}" and card 4485{i:012d} of river/stone/garden{i}{"/winter" * (i % 4 + 1)}') for i, k in enumerate(named)]
    rows += [(300 + i, f"river stone then {k} garden winter") for i, k in enumerate(lone)]
    rows += [(400, 'password = "Tr0ub4dor&3" then secret: gardenriver and api_key: winter')]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    verdict = {r["value"]: r["secret"] for r in found}
    assert sum(verdict[k] for k in named) >= 0.98 * len(named)
    assert sum(verdict[k] for k in lone) >= 0.75 * len(lone)
    assert not any(v for k, v in verdict.items() if k.startswith(("4485", "river/")))
    assert "Tr0ub4dor&3" in verdict and "gardenriver" not in verdict


def test_expected_transitions_equal_full_enumeration():
    sizes, k = np.array([3, 1, 4]), 3
    emission, transition = RNG.normal(size=(8, k)), RNG.normal(size=(k, k))
    pairs, want, marginals = np.zeros((k, k)), np.zeros((k, k)), np.zeros((8, k))
    got = language._marginals(emission, sizes, transition, pairs)
    for start, size in zip(np.cumsum(sizes) - sizes, sizes):
        paths = list(itertools.product(range(k), repeat=int(size)))
        weights = np.exp([sum(emission[start + i, y] for i, y in enumerate(p)) + sum(transition[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for path, share in zip(paths, weights / weights.sum()):
            for i, y in enumerate(path):
                marginals[start + i, y] += share
            for a, b in zip(path, path[1:]):
                want[a, b] += share
    assert np.allclose(pairs, want) and np.allclose(got, marginals)


def test_many_languages_are_scored_alike(spark):
    """Ten languages, each with words of its own, predict their own texts better than each other's."""
    words = {f"l{i}": ["".join(RNG.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(4)] for i in range(10)}
    rows = [(i, " ".join(RNG.choice(words[lang], 20)), lang) for i, lang in enumerate(list(words) * (6))]
    mixed = " ".join(w[0] for w in words.values())
    docs = spark.createDataFrame([*rows, (500, mixed, None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["score"] / r["n_tokens"] for r in ppm.score_documents(docs, F.col("doc_id") >= 50).collect()}
    assert min(got[i] for i in range(50, 60)) > got[500] + 0.3


def test_language_of_held_out_and_mixed_texts(spark, docs, empty):
    texts = {"one": ["babo", "bibu", "obab"], "two": ["zeki", "kizz", "ekez"]}
    rows = [(i, " ".join(RNG.choice(texts[k], 30)), k) for i, k in enumerate(["one", "two"] * 30)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([("babobab bibu.",), ("kizzeki, zeki",), (None,), ("½ ² 12 ?!",), ("babo bibu obab babo zeki kizz ekez zeki",)], "t string")
    assert [r[0]["lang"] for r in tests.select(language.identify(F.col("t"), model)).collect()[:4]] == ["one", "two", "und", "und"]
    assert tests.select(language.label_words(F.col("t"), model)).collect()[4][0] == ["one"] * 4 + ["two"] * 4
    assert language.train(empty) is None and docs.select(language.identify(F.col("text"), None)["lang"]).distinct().count() == 1


def test_only_texts_with_a_main_language_stay(spark):
    texts = {"one": ["babo", "bibu", "obab"], "two": ["zeki", "kizz", "ekez"], "three": ["mulu", "lumm", "ulmu"]}
    rows = [(i, " ".join(RNG.choice(texts[k], 30)), k) for i, k in enumerate(list(texts) * 30)]
    mixed = " ".join(" ".join(words * 5) for words in texts.values())
    docs = spark.createDataFrame([*rows, (100, mixed, None), (101, "12 ?!", None), (102, None, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in language.keep_identified(docs, language.train(docs)).collect()} == set(range(90))
    assert {r["doc_id"] for r in language.keep_identified(docs, None).collect()} == {*range(90), 100}


def test_predictions_of_a_context_sum_to_one():
    words = [b"the", b"then", b"that", b"a", ppm.END]
    codes, word = ppm._positions(words)
    trie = ppm.Trie(codes, np.array([5, 2, 3, 7, 4])[word])
    for context in (b" th", b"the", b" ", b"zzz"):
        start = int.from_bytes(context.rjust(ppm.ORDER, b"\0"), "big") << 8
        assert np.isclose((10 ** trie.log10(np.arange(start, start + 256).astype(np.uint64))).sum(), 1)


def test_document_scores_follow_word_counts(docs, empty):
    held_out = F.col("doc_id") % 5 == 1
    got = {r["doc_id"]: r for r in ppm.score_documents(docs, held_out).collect()}
    words = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b"\n"] for r in docs.collect()}
    counts = Counter(w for r in docs.collect() if r["doc_id"] % 5 != 1 for w in words[r["doc_id"]])
    total, distinct = sum(counts.values()), len(counts)
    for i, r in got.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words[i])
        assert r["train_tokens"] == total and r["n_tokens"] == len(words[i]) and np.isclose(r["base_score"], base) and r["score"] < 0
        assert r["n_known"] == sum(counts[w] > 0 for w in words[i])
    assert ppm.score_documents(empty, held_out).count() == 0


def test_scores_rest_on_every_context(spark, monkeypatch):
    """Against prediction context by context, for a large and a small group and with few frequent contexts."""
    monkeypatch.setattr(ppm, "FREQUENT_CONTEXTS", 50)
    rows = [(i, _text(30), "large") for i in range(40)] + [(i, "Zeki kizz\nekez  zik", "small") for i in range(40, 43)]
    rows += [(50, "river stone light", "large"), (51, "light stone river", "large"), (52, "zeki kizz", None), (53, None, None)]
    texts = {i: bytes(5) + (t or "").encode().lower() + b"\xff" for i, t, _ in rows}
    seen = {"large": {}, "small": {}}
    for i, _, group in rows[:43]:
        for at in range(5, len(texts[i])):
            for size in range(6):
                seen[group].setdefault(texts[i][at - size:at], Counter())[texts[i][at]] += 1

    def slow(contexts, text):
        score = 0
        for at in range(5, len(text)):
            out = set()
            for size in range(5, -1, -1):
                after = contexts.get(text[at - size:at], {})
                left = {b: n for b, n in after.items() if b not in out}
                if left:
                    score += np.log10(left.get(text[at], len(left)) / (sum(left.values()) + len(left)))
                if text[at] in left:
                    break
                out |= set(after)
            else:
                score -= np.log10(256 - len(out))
        return score

    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    got = {r["doc_id"]: r["score"] for r in ppm.score_documents(docs, F.col("doc_id") >= 50).collect()}
    for i, text in texts.items():
        parts = [slow(seen[g], text) + np.log10(n / 43) for g, n in (("large", 40), ("small", 3))]
        assert np.isclose(got[i], max(parts) + np.log10(sum(10 ** (p - max(parts)) for p in parts)))
    assert not np.isclose(got[50], got[51])


@pytest.fixture(scope="module")
def vectors(spark):
    x = RNG.normal(size=(300, 16))
    x[100:160] = x[0] + RNG.normal(size=(60, 16)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(300, rows[1][1]), (301, None), (302, [0.0] * 16), (303, [None] * 16), (304, [float("nan")] * 16), (305, [1.0, 2.0]), (306, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_vector_links_match_all_pairs(vectors):
    got = {r["vec_id"]: r for r in lattice.near_duplicates(vectors).collect()}
    x = np.array([r["embedding"] for r in vectors.where("vec_id <= 300").orderBy("vec_id").collect()])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.9).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(301)])
    assert len(got) == 307 and (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(301, 307))


def test_vector_links_with_missing_and_repeated_ids(spark):
    near = [[1.0, 0.0, 0.01 * i] for i in range(3)]
    rows = [(None, near[0]), (None, near[1]), (5, near[2]), (7, [0.0, 1.0, 0.0]), (7, [1.0, 0.01, 0.0]), (8, [0.0, 0.99, 0.0]),
            (None, [0.0, 0.0, 1.0]), (None, [0.0, 0.01, 1.0])]
    got = lattice.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert Counter(tuple(r)[:3] for r in got) == Counter(
        {(None, 3, 5): 2, (5, 3, 5): 1, (7, 3, 5): 1, (7, 1, 7): 1, (8, 1, 7): 1, (None, 1, None): 2})


def test_top_products_match_all_pairs(vectors):
    grid = vectors.where(lattice.usable("embedding")).select("vec_id", F.transform("embedding", lambda v: F.floor(v * 4).cast("double")).alias("v"))
    got = balltree.top_products(grid.where("vec_id % 20 = 0"), grid, k=7, shard_rows=20, block_rows=5, leaf_rows=8).collect()
    all_rows = {r["vec_id"]: np.array(r["v"]) for r in grid.collect() if len(r["v"]) == 16}
    for q in (i for i in all_rows if i % 20 == 0):
        best = sorted((-int(v @ all_rows[q]), i) for i, v in all_rows.items() if i != q)[:7]
        assert [(-r["score"], r["vec_id"]) for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == best
    assert balltree.top_products(grid.limit(0), grid).count() == 0


def test_top_products_among_many_equal_vectors_and_repeated_queries(spark):
    rows = [(i, [3.0, 1.0]) for i in range(200)] + [(i, [float(i % 9), -2.0]) for i in range(200, 260)] + [(None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    asked = spark.createDataFrame([(5, [3.0, 1.0]), (5, [3.0, 1.0]), (900, [0.0, -1.0]), (901, [1.0, 2.0, 3.0])], table.schema)
    got = balltree.top_products(asked, table, k=4, shard_rows=16, leaf_rows=4).collect()
    best = {q: sorted((-int(np.dot(v, x)), i) for i, v in rows if i is not None and i != q)[:4] for q, x in ((5, (3, 1)), (900, (0, -1)))}
    want = [(q, r, i, -s) for q in (5, 5, 900) for r, (s, i) in enumerate(best[q], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_largest_products_query_matches_all_pairs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    grid = {i: np.floor(np.array(v, dtype=float) * 64) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    want = {(q, r, i, -s) for q in grid if q % 20 == 0
            for r, (s, i) in enumerate(sorted((-int(v @ grid[q]), i) for i, v in grid.items() if i != q)[:20], 1)}
    got = [tuple(r) for r in queries.largest_products(spark, folder).select("query_id", "rank", "vec_id", "score").collect()]
    assert len(got) == len(want) and set(got) == want


def test_toxic_chain_on_held_out_documents(spark, empty):
    rows = [(i, _text(20) + (" dolt" if i % 3 == 0 else "") + (" junk" if i % 2 else ""), i % 2, int(i % 3 == 0)) for i in range(240)]
    df = spark.createDataFrame(rows, "doc_id long, text string, low int, toxic int")
    model = toxicity.train(df.where("doc_id < 180"), ["low", "toxic"])
    got = df.where("doc_id >= 180").select("low", "toxic", toxicity.classify(F.col("text"), model, ["low", "toxic"])["present"].alias("p")).collect()
    assert all(r["p"] == [bool(r["low"]), bool(r["toxic"])] for r in got)
    assert toxicity.train(empty.withColumn("toxic", F.lit(1)), ["toxic"]) is None


def test_queries_run_on_tables_with_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = queries.document_languages(spark, folder)
    assert got.where("held_out").count() > 0 and got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
