"""Text operators against brute force, on made-up rows with nulls, empty and repeated texts."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedpulse.llm import decontaminate, jaccard_join, licenses, token_records
from feedpulse.llm.decontaminate import find_benchmark_passages
from feedpulse.llm.embedding_dedup import similar_vectors
from feedpulse.llm.jaccard_join import similar_documents
from feedpulse.llm.line_dedup import CuckooFilter, LineStore
from feedpulse.llm.mixture import Mixing, mix_sources
from feedpulse.llm.suffix_dedup import remove_repeated_strings
from feedpulse.llm.token_counts import count_document_tokens
from feedpulse.llm.toxicity import fit_toxicity, score_toxicity
from feedpulse.session import new_work_dir

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, n long, id string, key string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, copies, near copies, a shared passage and odd rows."""
    rng = np.random.default_rng(11)
    words = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 7))) for _ in range(400)]
    draw = lambda n: list(rng.choice(words, n))
    passage, long = " ".join(draw(60)), draw(150)
    out = [" ".join(draw(int(n))) for n in rng.integers(1, 200, 25)]
    out += [f"{' '.join(draw(30))}\n{passage}\n{' '.join(draw(30))}" for _ in range(8)]
    for _ in range(10):
        near = list(long)
        for at in rng.integers(0, 150, 3):
            near[at] = "changed"
        out.append(" ".join(near))
    return [*out, out[0], out[0].upper(), None, "", " \n\t ", "one", "ONE ", "x" * 900, "a b " * 200, "Tab\tand  spaces ,, <|endoftext|> end. "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", i, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def components(nodes, linked):
    name = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    name[a] = name[b] = min(name[a], name[b])
    return name


def test_similar_documents(docs, empty, texts):
    sets = [shingles(t) for t in texts]
    links = {(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if a != b and x and y and 100 * len(x & y) >= 80 * len(x | y)}
    expected = components(range(len(texts)), lambda a, b: (a, b) in links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert similar_documents(empty).count() == 0


def test_similar_documents_with_split_shingle_lists(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART", 2)
    rows = []
    for first in range(0, 8000, 100):
        # an eight-word notice, the same with one more word, and texts that repeat its shingles
        notice = [f"w{first + k}" for k in range(8)]
        grams = [notice[k : k + 5] for k in range(4)]
        made = [notice, [*notice, "end"], *grams, *([*g, f"x{first + k}"] for g in grams for k in range(6))]
        rows += [(first + k, " ".join(words)) for k, words in enumerate(made)]
    made = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in similar_documents(made).collect()}
    assert [found[first + 1] for first in range(0, 8000, 100)] == list(range(0, 8000, 100))


def test_similar_documents_within_a_group(spark):
    # per text: one copy with another first word, the text, one copy with another last word; each kind read by its own task
    firsts = range(0, 4000, 100)
    words = {first: [f"w{first + k}" for k in range(15)] for first in firsts}
    kinds = [lambda w: ["new", *w[1:]], lambda w: w, lambda w: [*w[:-1], "new"]]
    parts = [spark.createDataFrame([(first + k, " ".join(kind(words[first]))) for first in firsts], "doc_id long, text string").coalesce(1) for k, kind in enumerate(kinds)]
    found = similar_documents(parts[0].union(parts[1]).union(parts[2])).collect()
    assert {r.doc_id: r.component_id for r in found} == {first + k: first for first in firsts for k in range(3)}


def test_repeated_strings(docs, empty, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for frequent in (20_000, 1):
        got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in remove_repeated_strings(docs, 200, frequent=frequent).collect()}
        for i, d in enumerate(data):
            gone = {at for s in range(len(d) - 199) if seen[d[s : s + 200]] > 1 for at in range(s, s + 200)}
            assert got[i] == (len(d), bytes(b for at, b in enumerate(d) if at not in gone)), i
    assert remove_repeated_strings(empty).count() == 0


def test_line_store_is_reversible(spark, docs, empty, texts):
    store = LineStore(spark, new_work_dir(spark, "lines"), min_docs=5)
    store.insert(docs.where("doc_id < 30"))
    before = {r.doc_id: r.text for r in store.clean(docs).collect()}
    store.insert(docs.where("doc_id >= 30"))
    strip = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    holders = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders.setdefault(strip(line), set()).add(i)
    gone = lambda i, line: len(strip(line).decode()) >= 40 and len(holders[strip(line)]) >= 5 and i < max(holders[strip(line)])
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in store.clean(docs).collect()}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [line for line in lines if not gone(i, line)]
        assert got[i] == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(n for _, n, _ in got.values()) > 0
    assert store.clean(empty).count() == 0
    store.delete(docs.where("doc_id >= 30").select("doc_id"))
    assert {r.doc_id: r.text for r in store.clean(docs).collect()} == before


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 50_000)
    held = CuckooFilter.of(keys[:40_000])
    assert held.contains(keys[:40_000]).all()
    assert held.contains(keys[40_000:]).mean() < 0.01
    held.delete(keys[:100])
    assert held.contains(keys[100:40_000]).all() and held.contains(keys[:100]).mean() < 0.1


def test_benchmark_passages(spark, docs, empty, texts):
    plain = lambda t: re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower())
    items = [("a", " ".join(texts[25].split("\n")[1].split()[5:30])), ("b", "one"), ("c", None), ("d", "!"), ("a2", texts[3])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in find_benchmark_passages(docs, benchmark).collect()}
    for i, t in enumerate(texts):
        words, hit, met = plain(t), set(), set()
        for name, item in items:
            w = plain(item)
            size = min(10, len(w))
            for k in range(len(w) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == w[k : k + size]:
                        hit |= set(range(at, at + size))
                        met.add(name)
        assert (got[i].n_words, sorted(met)) == (len(words), got[i]["items"])
        assert hit == {at for s in got[i].spans for at in range(s.start, s.end)}
    assert find_benchmark_passages(empty, benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_benchmark_passes_stay_off_the_driver(spark, docs, texts, monkeypatch):
    benchmark = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(texts[:12])], "item_id string, text string")
    whole = {r.doc_id: (r.spans, r["items"]) for r in find_benchmark_passages(docs, benchmark).collect()}
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 1000)
    monkeypatch.setattr(decontaminate, "HELD_BYTES", 2000)
    for gather in ("toLocalIterator", "toArrow", "toPandas"):
        monkeypatch.delattr(type(benchmark), gather)
    found = find_benchmark_passages(docs, benchmark)
    monkeypatch.undo()
    assert {r.doc_id: (r.spans, r["items"]) for r in found.collect()} == whole
    assert all(f"i{i}" in whole[i][1] for i in range(12))


def test_license_scan():
    phrases = licenses._automaton()
    # made-up notices
    text = "Released under the MIT License.\n// SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0-only) AND BSD-3-Clause */\nMIT license"
    n_words, places, base, labels, permissive, score = licenses.scan(text, phrases)
    assert (n_words, places, base) == (22, [3, 20], ["mit"])
    assert labels == ["apache", "bsd", "gpl", "mit"] and permissive and 0.9 < score <= 1
    assert licenses.scan(None, phrases) == (0, [], [], [], None, 0.0)
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0 OR MIT")[1]
    assert not licenses.evaluate("MIT AND GPL-3.0-or-later")[1]
    assert licenses.evaluate("MIT AND") is None and licenses.evaluate("(MIT") is None and licenses.evaluate("") is None


def test_license_tags_before_other_text():
    phrases = licenses._automaton()
    # made-up notices whose line breaks were lost
    text = "é // SPDX-License-Identifier: MIT Copyright 2020 (c) A. SPDX-License-Identifier: (ISC OR GPL-2.0-only) AND Zlib. All rights"
    assert licenses.scan(text, phrases)[3:5] == (["gpl", "isc", "mit", "zlib"], True)
    assert licenses.scan("SPDX-License-Identifier: GPL-3.0-only*/ int x;\nand MIT", phrases)[3:5] == (["gpl"], False)
    assert licenses.scan("SPDX-License-Identifier:\nMIT", phrases)[3:5] == ([], None)


def test_unknown_identifiers_give_no_label():
    phrases = licenses._automaton()
    # made-up tags
    for text in ("SPDX-License-Identifier: see LICENSE", "SPDX-License-Identifier: MIT,Apache-2.0", "SPDX-License-Identifier: LicenseRef-Own"):
        assert licenses.scan(text, phrases)[3:] == ([], None, 0.0)
    assert licenses.scan("SPDX-License-Identifier: MIT AND LicenseRef-Own", phrases)[3:5] == (["mit"], False)


def test_notice_places_equal_brute_force():
    phrases, rng = licenses._automaton(), np.random.default_rng(5)
    pool = ["MIT", "license", "License", "apache", "lesser", "general", "public", "spdx", "identifier", "é", "x1"]
    for size in [0, 1, 2, 5, *[200] * 30]:
        text = "".join(word + str(rng.choice([" ", "\n", " - ", "."])) for word in rng.choice(pool, size))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        found = sorted((i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split())
        n_words, places, base, labels, _, _ = licenses.scan(text, phrases)
        assert (n_words, places, base) == (len(words), [i for i, _ in found], sorted({label for _, label in found}))
        assert set(base) <= set(labels)


def test_long_texts_of_repeated_notices():
    text = "Released under the MIT License. " * 300_000  # made up, 10 MB
    n_words, places, *_ = licenses.scan(text, licenses._automaton())
    assert n_words == 1_500_000 and places == list(range(3, 1_500_000, 5))


def test_token_counts_and_records(spark, docs, empty, texts):
    folder = os.environ["TOKENIZER_DIR"]
    encode = lambda name, t: Tokenizer.from_file(f"{folder}/{name}").encode(t or "", add_special_tokens=False).ids
    counted = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_document_tokens(docs, f"{folder}/byte_bpe_50k.json").collect()}
    assert counted == {i: (len((t or "").encode()), len(encode("byte_bpe_50k.json", t))) for i, t in enumerate(texts)}
    path, start = new_work_dir(spark, "records"), 0
    token_records.write_token_records(docs, path, f"{folder}/word_bpe_49k.json", 1)
    rows = sorted(token_records.read_token_records(spark, path).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts, strict=True):
        ids = [*encode("word_bpe_49k.json", text), 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    path = new_work_dir(spark, "no-records")
    token_records.write_token_records(empty, path, f"{folder}/word_bpe_49k.json", 1)
    assert token_records.read_token_records(spark, path).count() == 0


def test_damaged_record_is_found(tmp_path):
    record = bytearray(token_records.frame(b"payload"))
    record[14] ^= 1
    (tmp_path / "r").write_bytes(record)
    with open(tmp_path / "r", "rb") as file, pytest.raises(ValueError):
        token_records.read_record(file)


def test_mixture(docs, empty):
    used = mix_sources(docs, Mixing(max_repeats=2.0)).select("doc.doc_id", "doc.source", "weight", "pass").collect()
    times = Counter(r.doc_id for r in used)
    assert set(times) == set(range(docs.count())) and max(times.values()) == 2
    weights = {r.source: r.weight for r in used}
    assert len(weights) == 4 and sum(weights.values()) == pytest.approx(1)
    small = mix_sources(docs, Mixing(budget=1500.0)).count()
    assert 0 < small < docs.count()
    assert mix_sources(empty).count() == 0


def test_similar_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(6, 8))
    rows = [(i, (base[i % 6] + rng.normal(size=8) * 0.04 * (i % 5)).tolist(), i % 2) for i in range(60)]
    rows += [(60, rows[0][1], 0), (61, None, 0), (62, [0.0] * 8, 0), (63, [None] * 8, 0), (64, [float("nan")] * 8, 0), (65, rows[0][1], None), (66, [1.0], 0)]
    x = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:61]}
    linked = lambda a, b: a != b and a in x and b in x and rows[a][2] == rows[b][2] and x[a] @ x[b] >= 0.98
    name = components(range(67), linked)
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(vectors).collect()}
    assert got == {i: (sum(linked(i, j) for j in range(67)), name[i], name[i] == i) for i in range(67)}
    assert similar_vectors(vectors.limit(0)).count() == 0


def test_similar_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(3)
    long, short = rng.normal(size=(2, 20)), rng.normal(size=(2, 5))
    rows = [(i, long[i % 2].tolist(), 0) for i in range(10)] + [(i, (short[i % 2] * i).tolist(), 0) for i in range(10, 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(vectors).collect()}
    assert got == {i: (4, i % 2) if i < 10 else (2, 10 + i % 2) for i in range(16)}


def test_toxicity_on_held_out_rows(spark, empty):
    # made-up texts: harmless words, and an invented insult in a third of them
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        words = list(rng.choice([f"w{k}" for k in range(300)], 40))
        if i % 3 == 0:
            words[int(rng.integers(40))] = "blorgface"
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows += [(600, None, 0), (601, "", 0)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fitted = fit_toxicity(made, made.where("doc_id % 5 > 0").drop("text"))
    scores = {r.doc_id: r.score for r in score_toxicity(made, fitted).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert score_toxicity(empty, fitted).count() == 0
    nothing = fit_toxicity(made, made.drop("text").limit(0))
    assert all(0 <= r.score <= 0.5 for r in score_toxicity(made, nothing).collect())
