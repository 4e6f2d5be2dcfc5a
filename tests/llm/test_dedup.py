"""Near-copy groups and repeated passages against brute force, on small tables with odd rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from storelens.llm import jaccard_join, substring_dedup
from storelens.llm._components import components

from .conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def corpus():
    base, passage = prose(1, 120), prose(2, 30)
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "One two"), (5, "one  TWO"), (6, "a b c d e")]
    rows += [(10 + i, " ".join(base)) for i in range(4)]  # exact copies
    for i in range(12):  # near copies with a few words changed
        edited = list(base)
        for k in range(i % 4 + 1):
            edited[(i * 17 + k * 29) % len(edited)] = f"x{i}y{k}"
        rows.append((20 + i, " ".join(edited)))
    for i in range(8):  # different documents around one common passage
        rows.append((40 + i, " ".join(prose(10 + i, 60) + passage + prose(30 + i, 40))))
    rows.append((60, "\n".join(prose(5, 13)) + "  " + " ".join(prose(6, 20))))
    rows.append((61, " ".join(prose(5, 13) + prose(7, 5))))
    rows.append((62, " ".join(prose(5, 12) + prose(8, 5))))  # one word short of a passage
    rows.append((70, "same " * 100))
    rows.append((71, "same " * 90))
    rows.append((80, "very long " + " ".join(prose(9, 30_000, 5000))))
    return rows


def shingles(text):
    w = WORD.findall((text or "").translate(FOLD))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def groups_by_brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_groups_equal_brute_force(documents, monkeypatch):
    rows = corpus()
    expected = groups_by_brute_force(rows)
    assert len({c for _, c in expected.values()}) < len(rows) - 10  # there are groups to find
    found = jaccard_join.join_similar(documents(rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected and len(found) == len(rows)
    monkeypatch.setattr(jaccard_join, "TILE", 3)  # groups split over several tasks give the same answer
    tiled = jaccard_join.join_similar(documents(rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in tiled} == expected


def test_one_of_each_group_stays(documents):
    rows = corpus()
    docs = documents(rows)
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, c in groups_by_brute_force(rows).values()}


def test_one_of_each_group_stays_without_ids_and_with_repeated_ones(documents):
    text = [" ".join(prose(i, 60)) for i in range(5)]
    docs = documents([(3, text[0]), (5, text[0] + " x"), (5, text[1]), (7, text[1] + " x"), (None, text[2]), (None, text[2] + " x"), (None, text[0]), (8, text[3]), (8, text[3])])
    kept = [(r["doc_id"], r["text"].removesuffix(" x")) for r in jaccard_join.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == [(3, text[0]), (5, text[1]), (8, text[3]), (None, text[2])]
    repeated = jaccard_join.keep_one_of_each(documents([(8, text[3]), (8, text[3]), (9, text[4])]))
    assert sorted(r["doc_id"] for r in repeated.collect()) == [8, 9]


def test_links_derived_from_similar_sets_equal_direct_comparison():
    rng = np.random.default_rng(3)
    base = np.arange(0, 400, 2, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 200 - k, replace=False), rng.integers(1000, 2000, k).astype(np.uint64)])) for k in rng.integers(0, 60, 40)]
    label = list(range(len(sets)))
    for a, b in jaccard_join.linked(sets):
        both = len(np.intersect1d(sets[a], sets[b]))
        assert 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both)
        old, new = label[a], label[b]
        label = [new if x == old else x for x in label]
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                assert label[a] == label[b]


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 199)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 199: 199, 200: 199}


def kept_by_brute_force(rows):
    texts = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][k : k + 13]), i)
    out = {}
    for i, w in texts.items():
        gone = {p for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for p in range(k, k + 13)}
        out[i] = [x for p, x in enumerate(w) if p not in gone]
    return out


@pytest.mark.parametrize("many", [255, 2])  # 2: every shared anchor counts as a very common one
def test_repeats_equal_brute_force(documents, monkeypatch, many):
    if many != 255:
        monkeypatch.setattr(substring_dedup, "MANY", many)
    rows = corpus()
    expected = kept_by_brute_force(rows)
    found = substring_dedup.remove_repeats(documents(rows)).collect()
    assert {r["row"]["doc_id"]: WORD.findall(r["text"] or "") for r in found} == expected and len(found) == len(rows)
    assert all(r["n_removed"] == r["n_words"] - len(expected[r["row"]["doc_id"]]) for r in found)


def test_documents_without_repeats_stay_as_they_are(documents):
    docs = documents([(1, "a  b\n\nc "), (2, None), (3, " ".join(prose(1, 40))), (4, "x\n" + " ".join(prose(1, 40)) + "\n  y  z")])
    found = substring_dedup.without_repeats(docs)
    assert found.columns == docs.columns
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[1]["text"] == "a  b\n\nc " and rows[2]["text"] is None and rows[4]["text"] == "x y  z" and rows[4]["n_chars"] == 6
    assert rows[1]["block"] == "own"


def test_automaton_finds_earliest_documents():
    sequences = [([1, 2, 3, 4, 5], 9), ([2, 3, 4], 4), ([7, 3, 4, 5], 2), ([3, 3, 3], 5)]
    automaton = substring_dedup.SuffixAutomaton()
    for sequence, document in sequences:
        automaton.add(sequence, document)
    automaton.finish()
    for text in ([1, 2, 3, 4, 5], [3, 4, 5, 3, 3], [9, 2, 3], [3, 3, 3, 4]):
        for least in (1, 2, 3):
            expected = []
            for end in range(1, len(text) + 1):
                want = text[end - least : end] if end >= least else None
                docs = [d for s, d in sequences if want and any(s[k : k + least] == want for k in range(len(s)))]
                expected.append(min(docs, default=1 << 63))
            assert automaton.earliest(text, least) == expected


def test_empty_tables(documents):
    empty = documents([(1, "x")]).where("doc_id < 0")
    assert jaccard_join.join_similar(empty).count() == 0
    assert substring_dedup.without_repeats(empty).count() == 0
