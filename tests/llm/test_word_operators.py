"""Periodic runs, spelling variants and word-set similarity against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm import periodic, queries, spelling, superminhash

ODD = [None, "", " \n\t ", "one", "é 🙂 ß", "x" * 5000]


def _docs(spark, texts):
    """Texts by position, with columns named like the operators' own and one repeated row."""
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, node string, runs int")


def _runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            inside = words[start : start + length]
            if length >= max(least, 2 * period) and all(inside[p:] != inside[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice((1, 2, 3, 5))) for _ in range(rng.randint(0, 50))]
        if words and rng.random() < 0.5:
            at, period = rng.randrange(len(words)), rng.randint(1, 8)
            words = words[:at] + [words[at + i % period] if at + i % period < len(words) else 9 for i in range(len(words) - at)]
        least = rng.choice((2, 3, 4, 6, 12))
        want = _runs(words, least)
        assert periodic.find_runs(words, least) == want
        hashes = np.array(words, np.int64).view(np.uint64) * np.uint64(periodic.MIXER)
        stretches = periodic.repeating_stretches(hashes, least)
        assert [(s + a, n, p) for s, e in stretches for a, n, p in periodic.find_runs(words[s:e], least)] == want


def test_collapsed_texts(spark):
    texts = [*ODD, "a b c " * 5 + "d", "x " * 12, "x " * 11, "so it goes " + "on and on and " * 4]
    got = {r.doc_id: r for r in periodic.collapse_runs(_docs(spark, texts)).collect()}
    assert len(got) == len(texts) and periodic.collapse_runs(_docs(spark, texts)).count() == len(texts) + 1
    assert [got[i].collapsed_text for i in range(5)] == ["", "", "", "one", "é 🙂 ß"]
    assert [tuple(r) for r in got[6].runs] == [(0, 15, 3)] and got[6].collapsed_text == "a b c d"
    assert got[7].collapsed_text == "x" and got[8].runs == [] and got[9].collapsed_text == "so it goes on and"
    report = {r.doc_id: r for r in queries.periodic_run_report(_docs(spark, texts)).collect()}
    assert report[6][1:6] == (1, 0, 15, 3, 5000) and report[0][1:6] == (0, None, None, None, None)
    assert report[0].runs_sha256 == report[0].collapsed_sha256 and None not in (report[0].runs_sha256, report[6].runs_sha256)


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("symbols", [2, 8])
def test_spelling_forms_match_brute_force(spark, symbols):
    rng = random.Random(5)
    base = ["".join(rng.choice("abéÉz") for _ in range(rng.randint(3, 7))) for _ in range(40)]
    words = [w for w in base for _ in range(rng.choice((1, 5, 60)))]
    for word in list(words):
        if rng.random() < 0.4:
            at = rng.randrange(len(word))
            words.append(word[:at] + rng.choice(["", "b", word[at] * 2, "ÿ"]) + word[at + 1 :])
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 4 and n >= 2}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) if (vs := near[w]) else None for w in counts}
    form = {w: b if b and counts[b] >= 3 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    rows = spark.createDataFrame([(w, 1, "x") for w in [*words, None, ""]], "word string, n int, shape string")
    got = spelling.spelling_forms(rows, min_length=4, ratio=3, symbols=symbols).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form.values())


def test_letter_runs(spark):
    texts = [*ODD, "Été d'ÉTÉ naïveté-Word w0rdless ×÷×÷"]
    got = Counter((r.doc_id, r.word) for r in spelling.letter_runs(_docs(spark, texts), min_length=4).collect())
    assert got == {(5, "x" * 5000): 1, (6, "naïveté"): 1, (6, "word"): 1, (6, "rdless"): 1, (6, "×÷×÷"): 1}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(7)
    pool = rng.integers(1, 1 << 63, 3000, dtype=np.uint64)
    sets = [np.unique(pool[a:b]) for a, b in ((0, 1000), (200, 1000), (0, 3), (0, 4), (2900, 2901), (0, 3000))]
    alone = [superminhash.signatures([s], 192)[0] for s in sets]
    together = superminhash.signatures(sets, 192)
    assert (np.array(alone) == together).all()
    # Every shingle gives each rank to exactly one slot.
    assert sorted((together[4] >> np.uint64(32)).tolist()) == list(range(192))
    for a, b, want in ((0, 1, 0.8), (2, 3, 0.75), (0, 5, 1 / 3)):
        assert abs((together[a] == together[b]).mean() - want) < 0.12


@pytest.mark.parametrize("block", [512, 4])
def test_similar_sets_match_brute_force(spark, block):
    rng = random.Random(11)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(1, 60))) for _ in range(40)]
    for _ in range(120):  # chains of edits, and copies in another order of columns and case
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice("ABCXYZ")
        texts.append(" ".join(words))
    texts += ODD
    split = [(t or "").encode().lower().split() for t in texts]
    sets = [set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set() for w in split]
    first = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if first[i] != first[j] and a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    first[i] = first[j] = min(first[i], first[j])
        if all(first[f] == f for f in first):
            break
    got = superminhash.similar_sets(_docs(spark, texts), block=block).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), first[i]) for i, s in enumerate(sets)}


def test_rows_without_ids_and_empty_tables(spark):
    texts = ["a b c d e f", "a b c d e f", "something else here"]
    rows = spark.createDataFrame([(None, texts[0]), (4, texts[1]), (None, texts[2]), (9, texts[2] + " x"), (9, texts[0])], "doc_id long, text string")
    got = sorted(map(tuple, superminhash.similar_sets(rows, percent=60).collect()), key=str)
    assert got == sorted([(None, 5, 4), (4, 5, 4), (None, 2, 9), (9, 3, 9), (9, 5, 4)], key=str)
    none = _docs(spark, ODD).where(F.lit(False))
    assert superminhash.similar_sets(none).count() == 0
    assert periodic.collapse_runs(none).count() == 0
    assert spelling.spelling_forms(spelling.letter_runs(none)).count() == 0
