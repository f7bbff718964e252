"""Source divergence against brute force, on made-up texts with nulls and empty groups."""

import re
from collections import Counter

import numpy as np
import pytest

from feedpulse.llm import divergence
from feedpulse.llm.divergence import TermTree, source_divergence


def expected(rows, min_docs, top):
    words = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    out = []
    for lang in {r[2] or "" for r in rows}:
        mine = [(r[3] or "", words(r[1])) for r in rows if (r[2] or "") == lang]
        kept = [t for t, n in Counter(t for _, w in mine for t in set(w)).items() if n >= min_docs]

        def shares(found):
            n = Counter(t for w in found for t in w)
            return {t: 1 + 10**9 * (n[t] + 5) // (sum(n[k] for k in kept) + 5 * len(kept)) for t in kept}, n

        usual, _ = shares([w for _, w in mine])
        groups = {s: shares([w for t, w in mine if t == s]) for s, _ in mine}
        for source, (share, n) in groups.items():
            pairs = [(sum(abs(share[t] - other[t]) for t in kept), name) for name, (other, _) in groups.items() if name != source]
            terms = [(share[t] - usual[t], t) for t in kept if n[t] and share[t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, source, part, name, value, i + 1) for i, (value, name) in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("cells", [200_000, 100])
def test_source_divergence(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "TILE_CELLS", cells)
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    rng = np.random.default_rng(8)
    vocabulary = [f"{'abcdefghij'[i % 10]}{'Éxyzñ'[i // 10 % 5]}{'qrstuvw'[i // 50]}" for i in range(300)]
    rows = [(i, " ".join(rng.choice(vocabulary[: 50 + 10 * (i % 20)], rng.integers(1, 60))), ("en", "de")[i % 3 > 1], f"s{i % 20}") for i in range(300)]
    rows += [(300, None, "en", "silent"), (301, "", None, None), (302, "12 ?? 3", "fr", "only"), (303, "One one", "xx", "a"), (304, None, "xx", None), (305, rows[0][1], "en", None)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, lang string, source string, term string, n long").repartition(3)
    assert sorted(map(tuple, source_divergence(docs, min_docs=6, top=7).collect())) == expected(rows, 6, 7)
    assert source_divergence(docs.limit(0)).count() == 0


def test_tree_prices_zeros_by_width(monkeypatch):
    rng = np.random.default_rng(9)
    shares = np.zeros((70, 900), np.int64)
    for group in range(70):
        shares[group, rng.integers(0, 40, 9) + 12 * group] = rng.integers(5, 50, 9)
    shares[:, 899] = 7
    rows, columns = np.nonzero(shares)
    zero = rng.integers(1, 4, 70)
    whole = np.where(shares > 0, shares, zero[:, None])[:, (shares > 0).any(axis=0)]
    _, columns = np.unique(columns, return_inverse=True)
    tree = TermTree(rows, columns, shares[shares > 0], zero)
    assert (tree.differences() == np.abs(whole[:, None] - whole[None]).sum(axis=2)).all()
    assert not tree.levels[0].all()
