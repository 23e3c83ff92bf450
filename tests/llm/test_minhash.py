"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

import random

import numpy as np

from assayflow.llm import minhash


def plain_groups(rows, size=4, share=80):
    sets = {}
    for doc_id, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if root[a] < root[b] and both and 100 * both >= share * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    chosen = random.Random(11)
    word = lambda: "".join(chosen.choice("abcdefgh") for _ in range(3))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (6, "one two three"), (7, "É a b c d"), (8, "é a b c d")]
    for start in range(100, 500, 40):
        base = [word() for _ in range(chosen.choice([6, 30, 120]))]
        # Chains of copies that drift away from the first text, so that groups hang together by single links.
        for i in range(20):
            base = list(base)
            for _ in range(chosen.choice([0, 1, 1, 3])):
                base[chosen.randrange(len(base))] = word()
            rows.append((start + chosen.randrange(40) * 1000 + i, " ".join(base)))
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, kept boolean")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs).collect()}
    assert got == plain_groups(rows)
    assert 20 < sum(r[2] for r in got.values()) < len(rows) - 50
    repeated = docs.where("doc_id < 10").union(docs.where("doc_id < 10"))
    assert minhash.near_duplicates(repeated).count() == 16
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_within_the_distance_share_a_key(spark):
    chosen = np.random.default_rng(2)
    codes = chosen.integers(0, 1 << 16, (50, minhash.CODES), dtype=np.uint16)
    other = codes.copy()
    for row in other:
        row[chosen.choice(minhash.CODES, minhash.max_distance(), replace=False)] += 1
    rows = [(i, bytearray(c.tobytes())) for i, c in enumerate([*codes, *other])]
    keys = minhash.keyed(spark.createDataFrame(rows, "node long, codes binary")).toPandas()
    of = keys.groupby("node")["key"].apply(set)
    assert all(of[i] & of[i + 50] for i in range(50)) and not of[0] & of[1]
