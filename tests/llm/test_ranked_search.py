"""Ranked search against scoring every document."""

import math
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def score_all(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """The definition, word for word, over every document."""
    texts = [(doc, terms(text)) for doc, text in docs]
    total, length = sum(bool(x) for _, x in texts), sum(len(x) for _, x in texts)
    items: dict = {}
    for item, text in queries:
        items.setdefault(item, set()).update(terms(text))
    counts = [(doc, {t: words.count(t) for t in set(words)}, 50 + 50 * len(words) * total // length if length else 0) for doc, words in texts]
    holders = {t: sum(t in x for _, x, _ in counts) for t in set().union(*items.values())} if items else {}
    out = []
    for item, asked in items.items():
        scored = []
        for doc, found, m in counts:
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m)) for t in asked if t in found)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, queries, k):
    rows = ranked_search.rank_documents(
        spark.createDataFrame([(*x, 0) for x in docs], "doc_id long, text string, score int").repartition(3), spark.createDataFrame(queries, "item_id long, text string"), k
    )
    return sorted(map(tuple, rows.collect()), key=str)


DOCS = [
    (1, "The cat sat."), (2, "the CAT, the hat"), (3, None), (4, ""), (5, "été 2024 cat_nap"), (None, "cat"), (7, "a " * 3000 + "hat"),
    (8, "the cat sat"), (9, "the cat sat"), (10, "--- !!"), *[(k, f"filler word{k % 7} text") for k in range(20, 60)],
]
QUERIES = [(1, "Cat! hat?"), (2, "ÉTÉ été 2024"), (3, None), (4, "nothing here matches"), (None, "sat"), (5, "cat"), (5, "filler word3"), (5, "filler word3"), (6, "")]


@pytest.mark.parametrize("k", [1, 3, 50])
def test_small_rows_equal_full_scoring(spark, k):
    assert ranked(spark, DOCS, QUERIES, k) == score_all(DOCS, QUERIES, k)


def test_queries_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 2)
    assert ranked(spark, DOCS, QUERIES, 3) == score_all(DOCS, QUERIES, 3)


def test_empty_tables(spark):
    assert ranked(spark, DOCS, [], 3) == []
    assert ranked(spark, [], QUERIES, 3) == []


def test_landed_documents_equal_full_scoring(spark, data_dir):
    docs, queries = (spark.read.parquet(f"{os.path.join(data_dir, 'odd')}/{name}.parquet") for name in ("documents", "benchmark"))
    found = sorted(map(tuple, ranked_search.rank_documents(docs, queries).collect()), key=str)
    assert found == score_all([tuple(x) for x in docs.select("doc_id", "text").collect()], [tuple(x) for x in queries.select("item_id", "text").collect()], 50)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), min_size=30, max_size=30), min_size=1, max_size=5), st.integers(1, 8))
def test_partial_reading_finds_the_best(gains, k):
    ranked_search.FIRST_READ, before = 2, ranked_search.FIRST_READ
    lists = []
    for row in np.array(gains):
        order = np.argsort(-row, kind="stable")
        lists.append((order[row[order] > 0], row[order][row[order] > 0]))
    docs, scores = ranked_search.best_documents(lists, 30, k)
    ranked_search.FIRST_READ = before
    total = np.array(gains).sum(0)
    want = [d for d in np.lexsort((np.arange(30), -total)) if total[d] > 0][:k]
    assert docs.tolist() == want and scores.tolist() == total[want].tolist()
