"""Links of embeddings, filter interactions and source divergence against brute force.

All texts, labels and vectors are made up for the tests.
"""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from orderlake.llm import filter_audit, near_vectors, source_terms

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "A B C D", "it's 50% off & more", "Ünïcödé straße Ünïcödé", "日本語 テスト 日本語", "a b\u0085c",
             "the\x7fsail", "word " * 30_000, "Sail " * 60]


def components(links, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def made_vectors(rng, dim):
    """Loose vectors, near and exact copies, and odd ones."""
    loose = rng.standard_normal((150, dim))
    near = loose[:60] + rng.standard_normal((60, dim)) * rng.uniform(0.05, 0.5, (60, 1))
    group = loose[3] + 0.1 * rng.standard_normal((80, dim))
    vectors = [*loose, *near, *group, *loose[:10], *(2.5 * loose[:5])]
    odd = [None, [], [0.0] * dim, [float("nan")] * dim, [float("inf")] + [1.0] * (dim - 1), [None] + [1.0] * (dim - 1), [1.0, 2.0], [2.0, 4.0]]
    return [[float(np.float32(x)) for x in v] for v in vectors] + odd


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 16)  # so that lists span several blocks
    rng = np.random.default_rng(5)
    rows = [(i, v, None if i % 41 == 40 else i % 2, "kept", 7) for i, v in enumerate(made_vectors(rng, 24))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id string, n_links int")
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v, label, *_ in rows
             if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    pairs = [(a, b) for a in sound for b in sound if a < b and rows[a][2] == rows[b][2] and len(sound[a]) == len(sound[b])
             and sound[a] @ sound[b] >= 0.93]
    links, least = Counter(x for p in pairs for x in p), components(pairs, range(len(rows)))
    found = {r["vec_id"]: tuple(r)[1:] for r in near_vectors.near_vectors(frame).collect()}
    assert len(found) == len(rows) and len(pairs) > 500
    assert all(found[i][0] <= links[i] for i in found)
    assert sum(n for n, *_ in found.values()) >= 0.98 * sum(links.values())
    assert sum(found[i][1:] == (least[i], least[i] == i) for i in found) >= 0.98 * len(rows)
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("dim, count", [(64, 32), (64, 1024), (300, 64)])
def test_pairs_at_the_least_cosine_are_found(dim, count):
    rng = np.random.default_rng(99)
    one, off = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 2000, dim)))
    off -= (off * one).sum(axis=1, keepdims=True) * one
    other = 0.93 * one + (1 - 0.93 ** 2) ** 0.5 * off / np.linalg.norm(off, axis=1, keepdims=True)
    (a, reach_a), (b, reach_b) = near_vectors.reached(one, count), near_vectors.reached(other, count)
    width, enough = near_vectors.window(dim, 0.93), near_vectors.enough_collisions(dim, count, 0.93)
    met = [near_vectors.collisions(a[i:i + 1], reach_a[i:i + 1], b[i:i + 1], reach_b[i:i + 1], width, 0)[0][0, 0] >= enough for i in range(2000)]
    assert np.mean(met) >= 0.97


def filters_by_hand(documents, labels):
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    parts, seen = defaultdict(list), set()
    for doc_id, text, source in sorted(documents, key=lambda d: d[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {letter for letter, failed in (
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)), ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
            ("D", re.search(r"[#$%&*|]", text)), ("E", text in seen)) if failed}
        seen.add(text)
        parts[source or ""].append((fails, doc_id in good, doc_id in toxic))
    rows = {}
    for part, members in parts.items():
        over_all = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                removed = [m for m in left if letter in m[0]]
                left = [m for m in left if letter not in m[0]]
                over_all[letter] += len(removed)
                rows[part, "".join(order), step] = [len(left), len(removed), sum(letter in m[0] for m in members) - len(removed),
                                                    sum(m[0] == {letter} for m in members), sum(m[1] for m in removed), sum(m[2] for m in removed)]
        for (name, order, step), row in rows.items():
            if name == part:
                row.append(over_all[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_filter_interactions_equal_every_order_applied(spark):
    draw = random.Random(3)
    words = ["sail", "Harbor", "RIVER", "stone,", "5%", "maple", *map(str, range(80))]
    texts = [*ODD_TEXTS, *(" ".join(draw.choices(words, k=draw.choice([10, 49, 50, 90, 200]))) for _ in range(60))]
    texts += texts[5:40]
    documents = [(i, text, [None, "", "a", "b"][i % 4]) for i, text in enumerate(texts)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 90, 2)] + [(4, 1, 0), (None, 1, 1), (10 ** 6, 1, 1)]
    frame = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, source string, part string, fails int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(frame, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == filters_by_hand(documents, labels)
    assert len(found) == 3 * 600
    assert filter_audit.filter_interactions(frame.limit(0), marks).count() == 0


def test_a_matrix_holds_the_words_of_its_documents(spark):
    texts = {i: t for i, t in enumerate(ODD_TEXTS)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr(
        "doc_id", "'' part", "0L text1", "0L text2", "coalesce(text, '') text")
    matrix = filter_audit.term_matrix(frame.repartition(3))
    words = {r["term"]: r["word"] for r in filter_audit.dictionary(matrix).collect()}
    assert len(set(words.values())) == len(words)
    for shard in matrix.collect():
        for row, start, end in zip(shard["rows"], shard["starts"], shard["starts"][1:]):
            held = {words[shard["terms"][at]]: n for at, n in zip(shard["places"][start:end], shard["counts"][start:end])}
            assert held == Counter(re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or ""))


def divergence_by_hand(documents, top_terms):
    held, counts, groups, found = defaultdict(Counter), defaultdict(Counter), defaultdict(set), set()
    for text, lang, source in documents:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= 3]

        def chances(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        p = {s: chances(counts[lang, s]) for s in sources}
        q = chances(sum((counts[lang, s] for s in sources), Counter()))
        for one in sources:
            pairs = [(-sum((p[one][t] - p[other][t]) ** 2 // p[other][t] for t in kept), other.encode()) for other in sources - {one}]
            terms = [(-((p[one][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, one][t] and p[one][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found |= {(lang, one, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_source_divergence_equals_all_terms_compared(spark, monkeypatch):
    monkeypatch.setattr(source_terms, "BLOCK_SOURCES", 4)  # so that sources and terms fall into several blocks
    monkeypatch.setattr(source_terms, "BLOCK_TERMS", 16)
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "Sail River Maple Ünï 語 stone".split() for b in "abcdefghij"]
    documents = [(t, None, "odd") for t in ODD_TEXTS] + [("1 2 3", "numbers", s) for s in ("x", "y", None)]
    for i in range(200):
        source = i % 11
        documents.append((" ".join(draw.choices(words[source * 4: source * 4 + 20], k=30)), draw.choice(["en", "fr"]), f"s{source}"))
    frame = spark.createDataFrame([(*d, "x", 1) for d in documents], "text string, lang string, source string, term string, n int")
    found = [tuple(r) for r in source_terms.source_divergence(frame, top_terms=7).collect()]
    assert len(found) == len(set(found)) and set(found) == divergence_by_hand(documents, 7)
    assert source_terms.source_divergence(frame.limit(0)).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 20, 100), (17, 9, 300), (40, 40, 33)])
def test_a_tree_of_quadrants_adds_up_to_all_cells(shape):
    rng = np.random.default_rng(2)
    a, b = (np.where(rng.random((n, shape[2])) < 0.03, rng.integers(1, 10 ** 6, (n, shape[2])), 0) for n in shape[:2])
    empty_a, empty_b = rng.integers(1, 1000, shape[0]), rng.integers(1, 1000, shape[1])
    p, q = np.where(a > 0, a, empty_a[:, None])[:, None], np.where(b > 0, b, empty_b[:, None])
    assert (source_terms.pair_divergences(a, empty_a, b, empty_b) == ((p - q) ** 2 // q).sum(axis=2)).all()
