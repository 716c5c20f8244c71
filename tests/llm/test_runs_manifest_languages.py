"""Periodic runs and Merkle proofs against brute force, and language identification by held-out accuracy."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from retailsmith.llm.language_id import UNKNOWN, codewords, fit_languages, predicted_language
from retailsmith.llm.merkle_manifest import ARITY, folded_root, merkle_manifest, proof_text, record_digest
from retailsmith.llm.periodic_runs import document_runs, lyndon_lengths, periodic_runs


def longest_lyndon(word: list[int]) -> list[int]:
    def lyndon(w):
        return all(w < w[k:] for k in range(1, len(w)))
    return [max(j - i for j in range(i + 1, len(word) + 1) if lyndon(word[i:j])) for i in range(len(word))]


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch with each period, kept where no smaller period holds."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[x] == words[x + p] for x in range(i, i + length - p)) for p in range(1, q))
            if j > i and length >= max(least, 2 * q) and not smaller:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(draw: random.Random) -> list[int]:
    words = [draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 50))]
    at, period = draw.randint(0, len(words)), draw.randint(1, 9)
    return words[:at] + (words[at:at + period] * 50)[:len(words) - at]


def test_groups_give_lyndon_words():
    draw = random.Random(3)
    for _ in range(300):
        words = random_words(draw)[:24]
        places = sorted(set(words))
        symbols = [places.index(w) for w in words]
        assert lyndon_lengths(symbols, len(places)) == longest_lyndon(symbols)


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_brute_force(least):
    draw = random.Random(least)
    for _ in range(200):
        documents = [random_words(draw) for _ in range(draw.randint(1, 5))]
        found = document_runs([[str(w).encode() for w in d] for d in documents], least)
        assert [[tuple(r) for r in runs.tolist()] for runs in found] == [all_runs(d, least) for d in documents]


def test_repeats_are_cut_to_one_period(spark):
    phrase = "a b c d"
    texts = [f"x  {' '.join([phrase] * 5)}\ny", None, "", " \n", "a b " * 5, "é " * 100_000, "no break " * 12]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.r for r in rows.select("i", periodic_runs(F.col("text")).alias("r")).collect()}
    assert [(found[i].n_words, [tuple(x) for x in found[i].runs], found[i].collapsed) for i in range(len(texts))] == [
        (22, [(1, 20, 4)], f"x {phrase} y"), (0, [], ""), (0, [], ""), (0, [], ""), (10, [], ("a b " * 5).strip()),
        (100_000, [(0, 100_000, 1)], "é"), (12, [(0, 12, 1)], "no break")]
    assert rows.limit(0).select(periodic_runs(F.col("text"))).count() == 0


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def proofs(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for each leaf the digests of its siblings."""
    siblings, place = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, p in enumerate(place):
            run = p // ARITY * ARITY
            siblings[i] += [x for at, x in enumerate(leaves[run:run + ARITY], run) if at != p]
            place[i] = p // ARITY
        leaves = [sha(*leaves[i:i + ARITY]) for i in range(0, len(leaves), ARITY)]
    return leaves[0], siblings


@pytest.mark.parametrize("sizes", [{"one": 1}, {None: 3, "": 17, "a": 1, "b": 300, "é": 16},
                                   {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_brute_force(spark, sizes):
    rows = [(i % 290 or None, source, f"text {i}") for source, n in sizes.items() for i in range(n)]
    rows += rows[:2] * (len(sizes) > 1)
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows],
                                 "doc_id long, source string, text string, tree string, place string")
    leaf = {r: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in rows}
    subsets = []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] or 0, leaf[r]))
        subsets.append((own, *proofs([leaf[r] for r in own])))
    root, upper = proofs([top for _, top, _ in subsets])
    want = sorted((leaf[r], top, root, "".join(own + above)) for (rs, top, siblings), above in zip(subsets, upper)
                  for r, own in zip(rs, siblings))
    made = merkle_manifest(docs, record_digest(*(F.col(c) for c in ("doc_id", "source", "text"))))
    found = made.select("row.*", "leaf", "subroot", "root", proof_text(F.col("proof")).alias("siblings"),
                        folded_root(F.col("leaf"), F.col("proof")).alias("again"),
                        folded_root(F.sha2("leaf", 256), F.col("proof")).alias("changed")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.siblings) for r in found) == want
    assert all(r.again == root != r.changed and r.leaf == leaf[r.doc_id, r.source, r.text] for r in found)


def test_manifest_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, source string")
    assert merkle_manifest(none, record_digest(F.col("doc_id"))).collect() == []


@pytest.mark.parametrize("n", range(2, 40))
def test_codewords_are_far_apart(n):
    codes = codewords(n).astype(int)
    bits = codes.shape[1]
    nearest = min((bits - codes[i] @ codes[j]) // 2 for i in range(n) for j in range(i))
    assert nearest >= (1 if n == 2 else 2 ** (n - 2) if n <= 6 else bits / 4)


@pytest.mark.parametrize("n_languages", [3, 9])
def test_languages_are_told_apart(spark, n_languages):
    # Made-up languages: each prefers some syllables.
    draw = random.Random(n_languages)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiouäé"]
    liked = [draw.sample(syllables, 30) for _ in range(n_languages)]
    rows = [(i, " ".join("".join(draw.choices(liked[i % n_languages], k=3)) for _ in range(12)),
             f"l{i % n_languages}") for i in range(90 * n_languages)]
    learned = rows[:60 * n_languages] + [(None, "x", "l0"), (1, None, "l0"), (2, "x", None), rows[0], rows[0]]
    model = fit_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"), sample_rows=50)
    held_out = spark.createDataFrame(rows[60 * n_languages:], "doc_id long, text string, lang string")
    found = held_out.select("lang", predicted_language(F.col("text"), model).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in found) >= 0.98 * len(found)
    assert all(0 <= r.p.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "ein haus am see", "de"), (2, "a house by the lake", "en")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(t,) for t in (None, "", " 12 ½ !? ", "haus", "a house " * 200_000)], "text string")
    found = [r.p for r in odd.select(predicted_language(F.col("text"), model).alias("p")).collect()]
    assert [p.lang for p in found] == [UNKNOWN, UNKNOWN, UNKNOWN, "de", "en"]
    assert [p.ambiguous for p in found[:3]] == [True] * 3 and not found[-1].ambiguous
    empty = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert odd.select(predicted_language(F.col("text"), empty).alias("p")).first().p.lang == UNKNOWN
