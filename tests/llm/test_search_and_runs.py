"""Lexical search, toxicity and periodic runs on small made-up documents, against plain Python."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.llm import lexical_search, periodic_runs, toxicity
from storelens.llm._hashing import hash_words

from .conftest import prose

ODD = [(1, None), (2, ""), (3, " \n "), (4, "one"), (5, "a a a a a a"), (6, "é ü 😀  x\n\n y's 12"), (None, "one two"), (7, "long " + " ".join(prose(3, 9000)))]


def _sql_ranking(docs, items):
    con = duckdb.connect()
    con.register("documents", pa.table({"doc_id": pa.array([d for d, _ in docs], pa.int64()), "text": pa.array([t for _, t in docs], pa.string())}))
    con.register("benchmark", pa.table({"item_id": pa.array([i for i, _ in items], pa.int64()), "text": pa.array([t for _, t in items], pa.string())}))
    return sorted(con.sql(lexical_search.LEXICAL_SEARCH_SQL).fetchall())


def test_search_equals_sql_with_copies_and_ties(spark, documents, monkeypatch):
    rng = random.Random(3)
    # Many equal bags of words, in different order and with other words around them.
    docs = [(i, " ".join(rng.sample(["Red", "blue.", "GREEN", "é1", "x"], 3) + prose(i % 4, i % 4))) for i in range(100, 400)]
    docs += [row for row in ODD if row[0] is not None]
    items = [(1, "red blue red"), (2, "É1 é1 one"), (3, ""), (4, None), (5, "nowhere"), (6, "w1 w2 w3 a A"), (7, "green-x")]
    queries = spark.createDataFrame(items + items[:1], "item_id long, text string")
    expected = _sql_ranking(docs, items)
    found = lexical_search.search(documents(docs), queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and sorted(map(tuple, found.collect())) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 2)
    assert sorted(map(tuple, lexical_search.search(documents(docs), queries).collect())) == expected


def test_search_of_empty_tables_and_rows_without_an_id(spark, documents):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert lexical_search.search(documents([]), items).collect() == []
    assert lexical_search.search(documents(ODD), items.limit(0)).collect() == []
    assert [r["doc_id"] for r in lexical_search.search(documents(ODD), items).collect()] == [None, 4]


def test_equal_bags_travel_once_per_task(spark, documents):
    copies = documents([(i, "same words here" if i < 5000 else "others") for i in range(6000)]).repartition(4)
    items = spark.createDataFrame([(1, "same")], "item_id long, text string")
    found = lexical_search.search(copies, items)
    assert [r["doc_id"] for r in found.orderBy("rank").collect()] == list(range(10))
    assert "WindowGroupLimit" in found._jdf.queryExecution().toString()


def _plain_runs(w):
    best = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i > start and i - start + q >= max(6, 4 * q):
                best.setdefault((start, i - start + q), q)
            i += i == start
    return sorted(((s, n, q) for (s, n), q in best.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        docs = []
        for _ in range(rng.randint(1, 6)):
            w = []
            while len(w) < rng.randint(0, 80):
                unit = [rng.choice("abcd") for _ in range(rng.randint(1, 7))]
                w += unit * rng.randint(1, 7) + unit[: rng.randint(0, len(unit))] if rng.random() < 0.5 else rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(0, 9))
            docs.append(w)
        words = hash_words(pa.array([" ".join(w) for w in docs]))
        expected = [(s + int(words.first[i]), n, q) for i, w in enumerate(docs) for s, n, q in _plain_runs(w)]
        assert [tuple(r) for r in periodic_runs.document_runs(words).tolist()] == expected


def test_run_search_of_odd_rows(documents):
    rows = {r["doc_id"]: r for r in periodic_runs.find_runs(documents(ODD)).withColumn("best", periodic_runs.strongest_run(F.col("runs"))).collect()}
    assert len(rows) == len(ODD)
    assert [(rows[i]["n_words"], rows[i]["runs"], rows[i]["collapsed"]) for i in (1, 2, 3, 4)] == [(0, [], "")] * 3 + [(1, [], "one")]
    assert rows[5]["collapsed"] == "a" and tuple(rows[5]["best"]) == (0, 6, 1) and rows[4]["best"] is None
    assert rows[6]["collapsed"] == "é ü 😀 x y's 12" and rows[7]["n_words"] == 9001
    assert periodic_runs.find_runs(documents([])).collect() == []


def test_folding_undoes_disguises():
    assert toxicity.fold("Ідi0t, CLÖWN!") == " iдiot clown " and toxicity.fold(None) == " " and toxicity.fold("ѕсum​ 7rash") == " scum trash "


# All toxic documents below are made up for the tests.
def _labelled(spark, documents):
    rng = random.Random(9)
    insults = ["grobian", "lümmel", "trash"]
    rows = []
    for i in range(900):
        text = prose(i, rng.randint(20, 300), 3000)
        if i % 3 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(insults) + rng.choice(["", "s", "."]))
        elif i % 9 == 1:
            text.insert(rng.randrange(len(text)), "trash can")
        rows.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(5000, 1), (3, None)], "doc_id long, toxic int")
    return documents(rows), labels


def test_toxicity_learns_words_and_exception_phrases(spark, documents):
    docs, labels = _labelled(spark, documents)
    model = toxicity.fit(docs, labels.where("doc_id % 4 != 2"))
    assert " trash can " in model.exceptions and any(entry.startswith(" gro") for entry in model.lexicon)
    found = toxicity.score_documents(docs, model).where("doc_id % 4 = 2").collect()
    assert sum(r["predicted"] == int(r["doc_id"] % 3 == 0) for r in found) >= 0.98 * len(found)
    tests = [(1, "you GR0B1AN, lummel"), (2, "put it into the trash can"), (3, None), (4, "")]
    scores = {r["doc_id"]: (r["predicted"], r["n_hits"]) for r in toxicity.score_documents(documents(tests), model).collect()}
    assert scores == {1: (1, 2), 2: (0, 0), 3: (0, 0), 4: (0, 0)}


def test_toxicity_without_labels_is_undecided(spark, documents):
    docs, labels = _labelled(spark, documents)
    assert toxicity.fit(docs, labels.where("toxic = 0")) is None and toxicity.fit(documents([]), labels) is None
    assert {(r["score"], r["predicted"]) for r in toxicity.score_documents(documents(ODD), None).collect()} == {(0.5, 0)}
