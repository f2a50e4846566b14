"""For each passage of a document, look up the first document that has it and the place there.

Passages meet by their hashes in a shuffle. Each block of documents first
settles what it can by itself and sends every passage on for its earliest
document only, so a passage that all documents share meets once for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.llm.repeats import BLOCK_BYTES, SLICE_BYTES, runs
from postpulse.llm.words import give_back_memory, pack, slices, unpack

COLUMNS = ("doc", "start", "source", "at", "size")


def merged(doc: np.ndarray, start: np.ndarray, source: np.ndarray, at: np.ndarray, size: np.ndarray) -> dict[str, np.ndarray]:
    """Matches with those joined that go on where another one ends, in both documents."""
    order = np.lexsort((at, source, start, doc))
    rows = np.stack([x[order].astype(np.int64) for x in (doc, start, source, at, size)])
    rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[: rows.shape[1]]]
    step = rows[:, 1:] - rows[:, :-1]
    goes_on = (step[0] == 0) & (step[2] == 0) & (step[1] == rows[4, :-1]) & (step[3] == rows[4, :-1])
    heads = np.flatnonzero(np.append(True, ~goes_on)[: rows.shape[1]])
    size = np.add.reduceat(rows[4], heads) if len(heads) else rows[4]
    return dict(zip(COLUMNS, (*rows[:4, heads], size), strict=True))


def look_up(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by key and document; in that order, which keys an earlier document has, and where its entry is."""
    order = np.lexsort((ids, keys))
    starts = runs(keys[order])
    first = np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return order, ids[order] > ids[order][first], first


def find_matches(docs: DataFrame, make: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]) -> DataFrame:
    """Rows ``doc``, ``start``, ``source``, ``at``, ``size``: ``size`` passages in a row, from word ``start`` of ``doc``
    and word ``at`` of ``source``, have equal hashes; ``source`` is smaller than ``doc``.

    ``docs`` has ``doc_id`` (long, never null) and ``text``. For a batch of it
    ``make`` returns all keys, the rows of their documents and their places there.
    """
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for number, block in enumerate(slices(batches, "text", BLOCK_BYTES)):
            found = []
            for piece in slices(iter([block]), "text", SLICE_BYTES):
                key, row, place = make(piece)
                found.append((key, piece.column("doc_id").to_numpy()[row], place.astype(np.int32)))
            key, ids, place = (np.concatenate([x[k] for x in found]) for k in range(3))
            order, known, first = look_up(key, ids)
            key, ids, place = key[order], ids[order], place[order]
            name = part << 32 | number
            source = first[known]
            out = [(-1 - name, pack(**merged(ids[known], place[known], ids[source], place[source], np.ones(len(source), np.int64))))]
            key, ids, place = key[~known], ids[~known], place[~known]
            # Keys are sorted and evenly spread, so a group takes a stretch of them.
            edges = np.searchsorted(key, (np.arange(groups, dtype=np.float64) * (2.0**64 / groups)).astype(np.uint64))
            for k, (a, b) in enumerate(zip(edges, np.append(edges[1:], len(key)), strict=True)):
                if b > a:
                    out.append((k, pack(key=key[a:b], doc=ids[a:b], place=place[a:b])))
            del key, ids, place, order, known, first, source, found
            give_back_memory()
            for meets, body in out:
                yield pa.RecordBatch.from_arrays([pa.array([meets]), pa.array([name]), pa.array([body])], ["meets", "block", "body"])

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table.select(["block", "body"])
        bodies = [unpack(x) for x in table.column("body").to_pylist()]
        keys, ids, place = (np.concatenate([x[name] for x in bodies]) for name in ("key", "doc", "place"))
        sender = np.repeat(np.arange(len(bodies)), [len(x["key"]) for x in bodies])
        order, known, first = look_up(keys, ids)
        asked, source = order[known], order[first[known]]
        by_sender = np.argsort(sender[asked], kind="stable")
        asked, source = asked[by_sender], source[by_sender]
        edges = np.searchsorted(sender[asked], np.arange(len(bodies) + 1))
        packed = [pack(doc=ids[asked[a:b]], start=place[asked[a:b]], source=ids[source[a:b]], at=place[source[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        del keys, order, first
        give_back_memory()
        return pa.table({"block": table.column("block"), "body": pa.array(packed, pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        bodies = [unpack(x) for x in table.column("body").to_pylist()]
        columns = [np.concatenate([x[name] if name in x else np.ones(len(x["doc"]), np.int64) for x in bodies]) for name in COLUMNS]
        give_back_memory()
        return pa.table(merged(*columns))

    return (
        docs.mapInArrow(ask, "meets long, block long, body binary")
        .groupBy("meets").applyInArrow(answer, "block long, body binary")
        .groupBy("block").applyInArrow(gather, ", ".join(f"{name} long" for name in COLUMNS))
    )
