"""The best documents for each query by a lexical score, without scoring every document.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
only A-Z are lower-cased. A term's weight falls with the documents that hold it,
its share in a document's score rises with its count there and falls with the
document's length (:func:`term_weight`, :func:`impacts`).

1. Each task indexes blocks of documents: for the terms of all queries, which
   documents of the block hold them and how often. Only these postings are
   written, with the sums that weights need.
2. In every block each query reads its terms' postings from the highest impact
   down, knowing for each document between which bounds its score must lie, until
   the block's best documents, their order and their scores are settled.
3. The best documents of all blocks are ranked together.

The queries go to all tasks in groups of ``QUERIES`` at most, each with its own
pass over the postings, so what is sent does not grow with their number.

Null or empty texts have no terms and find nothing; queries that share an id are
one query with the terms of all. Each row of the documents is ranked by itself;
equal scores stand in ascending order of ``doc_id``, nulls last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.words import Words, filled, give_back_memory, pack, slices, unpack
from postpulse.storage import run_folder, write_table

#: Bytes of text in a block of the index, and those cut into terms at once.
BLOCK_BYTES = 64 << 20
SLICE_BYTES = 4 << 20
#: Queries that are sent to all tasks together.
QUERIES = 5000
#: Postings that a query reads of each list at first; each turn reads twice as many.
FIRST_READ = 64
#: Stands for a null id in the order of documents.
LAST = np.iinfo(np.int64).max

BETWEEN = np.ones(256, bool)
for first, stop in ((48, 58), (65, 91), (97, 123), (128, 256)):
    BETWEEN[first:stop] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms in order, and how many each text has."""
    words = Words(texts, BETWEEN)
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    letters = LOWER[words.data[~BETWEEN[words.data]]]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)]), words.counts


def term_weight(documents: int, holders: int) -> int:
    """A term's weight among so many documents with terms, of which ``holders`` have it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def impacts(weight: int, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term adds to the scores of documents with these counts of it and these relative lengths."""
    return weight * ((1_000_000_000 * counts) // (1000 * counts + 20 * lengths))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 among ``size`` documents and who has them, equal ones by number.

    ``lists`` has for each term the documents and their impacts, highest first.
    They are read from the top only. What a document has for the terms where it
    was met is its lower bound; where it was not, it can still have what that list
    gives next. Documents are dropped once ``k`` others are certainly better.
    """
    lower, met = np.zeros(size, np.int64), np.zeros((len(lists), size), bool)
    read, step = 0, FIRST_READ
    # Documents that can still be among the best; nobody has been ruled out yet.
    open_, all_open = np.arange(size), True
    while True:
        for t, (docs, gains) in enumerate(lists):
            part = docs[read : read + step]
            lower[part] += gains[read : read + step]
            met[t, part] = True
        read, step = read + step, step * 2
        ahead = np.array([gains[read] if read < len(gains) else 0 for _, gains in lists], np.int64)
        if all_open:
            # A document that no list has shown yet can have at most all that lies ahead.
            seen = np.flatnonzero(met.any(0)) if ahead.any() else np.flatnonzero(lower)
            bar = np.partition(lower[seen], len(seen) - k)[len(seen) - k] if len(seen) >= k else 0
            if ahead.any() and ahead.sum() >= bar:
                continue
            open_, all_open = seen, False
        upper = lower[open_] + ahead @ ~met[:, open_]
        if len(open_) > k:
            bar = np.partition(lower[open_], len(open_) - k)[len(open_) - k]
            stays = upper >= bar
            open_, upper = open_[stays], upper[stays]
        if (upper == lower[open_]).all():
            order = np.lexsort((open_, -lower[open_]))[:k]
            best = open_[order]
            return best[lower[best] > 0], lower[best][lower[best] > 0]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ranked-search")
    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    # Queries in numbered groups; those of one id stay together.
    groups = max(1, math.ceil(asked.count() / QUERIES))
    asked = write_table(asked.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int")), f"{folder}/queries")
    ranked = [rank_group(docs, asked.where(F.col("part") == part), k, f"{folder}/{part}") for part in range(groups)]
    out = ranked[0]
    for more in ranked[1:]:
        out = out.unionByName(more)
    return out


def rank_group(docs: DataFrame, asked: DataFrame, k: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    rows = asked.select("item_id", "text").toArrow()
    found, counts = terms_of(rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string()))
    vocabulary = pc.unique(found)
    numbers = pc.index_in(found, value_set=vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    items: dict[int | None, set[int]] = {}
    for item, part in zip(rows.column("item_id").to_pylist(), np.split(numbers, np.cumsum(counts)[:-1]) if rows.num_rows else [], strict=True):
        items.setdefault(item, set()).update(part.tolist())
    wanted = spark.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each block: documents, their lengths, and term, document and count of each posting."""
        vocabulary = wanted.value

        def closed(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            doc, length, term, owner, count = (np.concatenate([x[n] for x in parts]) for n in range(5))
            order = np.argsort(term, kind="stable")
            holders = np.bincount(term, minlength=len(vocabulary))
            body = pack(doc=doc, length=length, holders=holders, owner=owner[order].astype(np.int32), count=count[order].astype(np.int32))
            return pa.RecordBatch.from_arrays([pa.array([int((length > 0).sum())]), pa.array([int(length.sum())]), pa.array([holders.tolist()], pa.list_(pa.int64())), pa.array([body])], ["documents", "terms", "holders", "body"])

        parts, held, size = [], 0, 0
        for batch in slices(batches, "text", SLICE_BYTES):
            terms, lengths = terms_of(batch.column("text"))
            at = pc.index_in(terms, value_set=vocabulary)
            owner = np.repeat(np.arange(len(lengths)), lengths)[at.is_valid().to_numpy(zero_copy_only=False)]
            key, count = np.unique(owner * max(1, len(vocabulary)) + at.drop_null().to_numpy(), return_counts=True)
            owner, term = np.divmod(key, max(1, len(vocabulary)))
            parts.append((batch.column("doc_id").fill_null(int(LAST)).to_numpy(), lengths, term, owner + size, count))
            size, held = size + batch.num_rows, held + len(terms) + terms.buffers()[2].size
            if held >= BLOCK_BYTES:
                yield closed(parts)
                parts, held, size = [], 0, 0
        if parts:
            yield closed(parts)
        give_back_memory()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = write_table(texts.mapInArrow(index, "documents long, terms long, holders array<long>, body binary"), f"{folder}/blocks")
    totals = blocks.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    # One number for each term of the queries, whatever the number of documents.
    holders = {row["term"]: row["n"] for row in blocks.select(F.posexplode("holders").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).collect()}
    weights = [term_weight(totals[0], holders.get(t, 0)) for t in range(len(vocabulary))]
    plan = spark.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = plan.value
        for batch in batches:
            for packed in batch.column("body").to_pylist():
                block = unpack(packed)
                order = np.argsort(block["doc"], kind="stable")
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                lengths = 50 + (50 * block["length"] * totals[0]) // max(1, totals[1])
                ends = np.concatenate([[0], np.cumsum(block["holders"])])
                lists = {}
                for t in np.flatnonzero((block["holders"] > 0) & (np.array(weights) > 0)).tolist():
                    owner, count = (block[name][ends[t] : ends[t + 1]] for name in ("owner", "count"))
                    gains = impacts(weights[t], count.astype(np.int64), lengths[owner])
                    down = np.argsort(-gains, kind="stable")
                    lists[t] = (place[owner[down]], gains[down])
                doc = block["doc"][order]
                for item, terms in items.items():
                    mine = [lists[t] for t in terms if t in lists]
                    if mine:
                        best, scores = best_documents(mine, len(doc), k)
                        yield pa.RecordBatch.from_arrays([pa.array([item] * len(best), pa.int64()), pa.array(doc[best]), pa.array(scores)], ["item_id", "doc_id", "score"])
                give_back_memory()

    near = blocks.select("body").mapInArrow(search, "item_id long, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id")]
    # Parts of a query's list are ranked first, so that no task sorts what all blocks found.
    dealt = near.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    for keys in (["item_id", "part"], ["item_id"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return dealt.select("item_id", "rank", F.nullif("doc_id", F.lit(int(LAST))).alias("doc_id"), "score")
