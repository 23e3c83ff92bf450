"""Periodic runs and spelling variants against versions that try everything."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from assayflow.llm import corpus, jobs, repeats, spelling


def plain_runs(words: list[str], exponent: int, least: int) -> list[tuple[int, int, int]]:
    """Compare every word with the one a period behind it, for every period."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, exponent * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("exponent, least", [(4, 6), (2, 2), (3, 1)])
def test_runs_equal_a_plain_search(exponent, least):
    chosen = random.Random(exponent)
    for _ in range(150):
        texts = []
        for _ in range(chosen.randint(1, 5)):
            n = chosen.choice([0, 1, 7, 60])
            words = [chosen.choice("abcdef"[:chosen.choice([1, 2, 6])]) for _ in range(n)]
            if n and chosen.random() < 0.5:
                a = chosen.randrange(n)
                p = 1 + (n - a) // chosen.randint(3, 8)
                words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
            texts.append(" " + "\t".join(words))
        got = repeats.text_runs(*corpus.split_words(pa.array(texts)), exponent, least)
        assert got == [plain_runs(t.split(), exponent, least) for t in texts]


def test_collapsed_texts(spark):
    # Made-up texts; extra columns clash with the results' names.
    docs = spark.createDataFrame([
        (1, "so no no no no no no no way\n", 0), (1, "so no no no no no no no way\n", 0), (2, None, 0), (3, " \t", 0),
        (4, "x " + "a b c " * 4, 0), (5, "word " * 50000, 0), (6, "a\x1cb a\x1cb a\x1cb a\x1cb a\x1cb", 0), (7, "1 1 1 1 1 1 2 2 2 2 2 2", 0),
    ], "doc_id long, text string, runs long")
    got = {r["doc_id"]: (r["collapsed"], [tuple(x) for x in r["runs"]], r["strongest"] and tuple(r["strongest"])) for r in repeats.collapse_runs(docs).collect()}
    assert got == {
        1: ("so no way", [(1, 7, 1)], (1, 7, 1)), 2: ("", [], None), 3: ("", [], None), 4: ("x a b c", [(1, 12, 3)], (1, 12, 3)),
        5: ("word", [(0, 50000, 1)], (0, 50000, 1)), 6: ("a\x1cb a\x1cb a\x1cb a\x1cb a\x1cb", [], None), 7: ("1 2", [(0, 6, 1), (6, 6, 1)], (0, 6, 1)),
    }
    assert repeats.collapse_runs(docs).count() == 8 and repeats.collapse_runs(docs.limit(0)).count() == 0
    digests = {r["doc_id"]: r for r in jobs.run_digests(docs).collect()}
    assert (digests[1]["n_runs"], digests[1]["exponent_milli"], digests[2]["start"]) == (1, 7000, None)
    # The digest of nothing.
    assert digests[2]["runs_sha256"] == digests[2]["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_a_comparison_of_all_words(spark):
    chosen = random.Random(5)
    words = ["".join(chosen.choice("abé") for _ in range(chosen.randint(4, 9))) for _ in range(50)]
    texts = [None, "", "12 日本 !", "aaaaa aaaaaa " * 3 + "AAAAAAA " * 7, "x" * 5000 + " " + ("x" * 5001 + "-") * 3]
    for _ in range(200):
        text = []
        for _ in range(60):
            w = chosen.choice(words[:chosen.randint(1, 50)])
            if chosen.random() < 0.5:
                k = chosen.randrange(len(w))
                w = w[:k] + chosen.choice(["", "a", "b" + w[k], "c"]) + w[k + 1:]
            text.append(chosen.choice([w, w.title()]))
        texts.append("日".join(text))
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long")
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) if v else None for w, v in near.items()}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in spelling.group_variants(docs).collect()}
    assert got == {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}
    assert sum(f is not None for f in form.values()) > 100
    assert spelling.group_variants(docs.limit(0)).count() == 0


def test_suffixes_are_in_order():
    codes = np.array([*np.random.default_rng(0).integers(0, 3, 200), 9])
    order, rank, lcp = repeats.suffix_order(codes)
    as_lists = [codes[i:].tolist() for i in order]
    assert as_lists == sorted(as_lists) and (rank[order] == np.arange(len(codes))).all()
    assert all(a[:n] == b[:n] and a[n] != b[n] for a, b, n in zip(as_lists, as_lists[1:], lcp[1:]))
