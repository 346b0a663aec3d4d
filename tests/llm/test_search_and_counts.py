"""Token counts, ranked search and hard negatives against brute force on small rows, odd ones included."""

import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrflow.llm import hard_negatives, ranked_search, token_counts

WORD_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SIGNS = ["a", "A", "K", "I", "i", "Σ", "σ", "ς", "̧", "̇", "́", " ", " ", "\t", "\n", "\x0b", "\x1c", "\x85", "　", "'s", "É", "½", "1",
         ".", "<|", "|>", "<|endoftext|>", "<|ENDOFTEXT|>", "日本"]


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: random signs, copies that differ in case and spaces, very long, empty and NULL ones."""
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(SIGNS, random.integers(0, 15))) for _ in range(3_000)]
    return [*texts, "One two", "one  TWO\n", "one two", "x" * 50_000, "long words " * 20_000, "", None, None, " \n"]


def test_token_counts_equal_the_library_and_come_from_the_cache_the_second_time(spark, odd_texts, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(WORD_BPE)
    expected = [(len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for t in odd_texts]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(odd_texts)], "doc_id long, text string, n_tokens int").repartition(3)
    cache = str(tmp_path / "cache")

    def counted(frame):
        return sorted((r["doc_id"], r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts.count_tokens(frame, WORD_BPE, cache).collect())

    assert counted(docs) == [(i, b, n, n > 2048) for i, (b, n) in enumerate(expected)]
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count() < len(set(odd_texts))
    # Counts changed in the cache show that known contents aren't encoded again.
    cache = str(tmp_path / "changed")
    stored.withColumn("n_tokens", F.lit(7)).write.parquet(cache)
    more = docs.where("doc_id < 5").union(spark.createDataFrame([(-1, "not seen before", 0), (-1, "not seen before", 0)], docs.schema))
    assert [n for _, _, n, _ in counted(more)] == [3, 3, 7, 7, 7, 7, 7]
    assert spark.read.parquet(cache).count() == stored.count() + 1
    assert counted(docs.limit(0)) == []


def brute_force_ranks(docs, items, k):
    found = [(d, re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for d, t in docs]
    found = [(d, w) for d, w in found if w]
    n_docs, n_terms = len(found), sum(len(w) for _, w in found)
    out = []
    for item, text in items:
        asked = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in w for _, w in found) + 1))) for t in set(asked)}
        scores = []
        for d, words in found:
            m = 100 - 75 + 75 * len(words) * n_docs // n_terms
            score = sum(weight[t] * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * m)) for t in asked)
            if score > 0 and d is not None:
                scores.append((-score, d))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranked_search_equals_brute_force(spark, monkeypatch):
    """Made-up documents of few words, so that scores tie and no list ends early; small blocks, so that bars carry over."""
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 500)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    random = np.random.default_rng(7)
    vocabulary = ["the", "Cat", "cat", "é1", "É1", "x-y", "a_b", "日本", "rare", *[f"w{i}" for i in range(60)]]
    chance = 1 / np.arange(1, len(vocabulary) + 1)
    docs = [(i, " ".join(random.choice(vocabulary, random.integers(1, 40), p=chance / chance.sum()))) for i in range(900)]
    docs += [(900, docs[3][1]), (901, docs[3][1]), (902, "rare " * 3_000), (903, ""), (904, None), (None, "cat rare"), (905, " .\n")]
    items = [(i, " ".join(random.choice(vocabulary, 12))) for i in range(15)] + [(20, "rare"), (21, "unknown"), (22, None), (23, ""), (None, "cat cat rare")]
    got = ranked_search.rank_documents(
        spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"), k=10).collect()
    assert sorted(map(tuple, got), key=lambda r: (str(r[0]), r[1])) == sorted(brute_force_ranks(docs, items, 10), key=lambda r: (str(r[0]), r[1]))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ranked_search.rank_documents(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), empty.withColumnRenamed("doc_id", "item_id")).count() == 0


@pytest.mark.parametrize("sides", [(1, 1, 1), (33, 35, 40), (70, 64, 131), (100, 3, 100)])
def test_strassen_is_exact_even_where_sums_inside_wrap_around(sides):
    random = np.random.default_rng(1)
    n, k, m = sides
    a, b = random.integers(-1000, 1000, (n, k)), random.integers(-1000, 1000, (k, m))
    assert (hard_negatives.strassen(a, b) == a @ b).all()
    large = np.eye(n, k, dtype=np.int64) * (2**62 - 1)
    assert (hard_negatives.strassen(large, np.eye(k, m, dtype=np.int64)) == np.eye(n, m, dtype=np.int64) * (np.arange(n) < k)[:, None] * (2**62 - 1)).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    """Made-up vectors with few different components, so that many scores tie."""
    monkeypatch.setattr(hard_negatives, "SHARE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 7)
    random = np.random.default_rng(3)
    rows = [(i, int(random.integers(0, 4)), [float(x) for x in random.integers(-2, 6, 6)]) for i in range(600)]
    rows += [(600 + i, 1, rows[0][2]) for i in range(20)] + [(700, 9, rows[5][2]), (710, 1, [-1.0] * 6)]
    odd = [(None, 1, [1.0] * 6), (720, None, [9.0] * 6), (730, 1, None), (740, 1, [1.0, None] * 3), (750, 1, [9.0] * 5), rows[10]]
    got = hard_negatives.mine(spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, label int, vector array<double>, share int"),
                              F.col("vec_id") % 10 == 0).collect()
    expected = []
    for a, label, x in rows:
        if a % 10:
            continue
        scored = sorted((-int(np.dot(x, v)), i, lab) for i, lab, v in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            window = [r for r in scored if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            expected += [(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(window, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert hard_negatives.mine(spark.createDataFrame([], "vec_id long, label int, vector array<double>"), F.lit(True)).count() == 0
