"""Find keys (hashes of word runs) that occur in more than one document.

Keys meet by value in a shuffle. A key that many documents share would meet in
one place, so each block of documents first settles what it can by itself and
sends every key on for one of its documents only. What meets is therefore at
most one document for each key and block, packed into a few bytes a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.llm.words import give_back_memory, pack, slices, unpack

#: Bytes of text whose keys are compared before the shuffle.
BLOCK_BYTES = 16 << 20
#: Bytes of text that are hashed at once.
SLICE_BYTES = 1 << 20


def runs(keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def find_repeats(docs: DataFrame, make: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]], earlier: bool) -> DataFrame:
    """For each document its ``size`` and the ``places`` of keys that another document has too.

    ``docs`` has ``doc_id`` (long, never null) and ``text``. For a batch of it
    ``make`` returns each document's size and the number ``least`` (both come
    back with the result), then for all keys the key, the row of its document
    and its place there. With ``earlier``, a place counts only if a document
    with a smaller ``doc_id`` has the key.
    """
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def settle(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted keys: which places count already, and which must still be compared."""
        if not len(keys):
            return np.zeros(0, bool), np.zeros(0, bool)
        starts = runs(keys)
        lengths = np.diff(np.append(starts, len(keys)))
        first = np.repeat(np.minimum.reduceat(ids, starts), lengths)
        last = np.repeat(np.maximum.reduceat(ids, starts), lengths)
        return (ids > first) if earlier else (first != last), ids == first

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for number, block in enumerate(slices(batches, "text", BLOCK_BYTES)):
            doc, sizes, found = block.column("doc_id").to_numpy(), [], []
            start = 0
            for piece in slices(iter([block]), "text", SLICE_BYTES):
                size, least, key, row, place = make(piece)
                sizes.append((size, least))
                found.append((key, row + start, place))
                start += piece.num_rows
            key, row, place = (np.concatenate([x[k] for x in found]) for k in range(3))
            order = np.argsort(key, kind="stable")
            key, row, place = key[order], row[order], place[order].astype(np.int32)
            known, open_ = settle(key, doc[row])
            name = part << 32 | number
            out = [(-1 - name, name, pack(size=joined(sizes, 0), least=joined(sizes, 1), doc=doc), pack(doc=doc[row[known]], place=place[known]))]
            key, ids, place = key[open_], doc[row[open_]], place[open_]
            # Keys are sorted and evenly spread, so a group takes a stretch of them.
            edges = np.searchsorted(key, (np.arange(groups, dtype=np.float64) * (2.0**64 / groups)).astype(np.uint64))
            for k, (a, b) in enumerate(zip(edges, np.append(edges[1:], len(key)), strict=True)):
                if b > a:
                    out.append((k, name, None, pack(key=key[a:b], doc=ids[a:b], place=place[a:b])))
            del key, row, place, order, known, open_, ids, found
            give_back_memory()
            for row_ in out:
                yield pa.RecordBatch.from_arrays([pa.array([row_[0]]), pa.array([row_[1]]), pa.array([row_[2]], pa.binary()), pa.array([row_[3]])], ["meets", "block", "sheet", "body"])

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table.select(["block", "sheet", "body"])
        bodies = [unpack(x) for x in table.column("body").to_pylist()]
        keys, ids, place = (np.concatenate([x[name] for x in bodies]) for name in ("key", "doc", "place"))
        sender = np.repeat(np.arange(len(bodies)), [len(x["key"]) for x in bodies])
        order = np.argsort(keys, kind="stable")
        counts = np.zeros(len(keys), bool)
        counts[order] = settle(keys[order], ids[order])[0]
        packed = split_by(sender, counts, ids, place, len(bodies))
        del keys, order
        give_back_memory()
        return pa.table({"block": table.column("block"), "sheet": pa.nulls(len(bodies), pa.binary()), "body": pa.array(packed, pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        sheet = next(unpack(x) for x in table.column("sheet").to_pylist() if x is not None)
        bodies = [unpack(x) for x in table.column("body").to_pylist()]
        ids, place = (np.concatenate([x[name] for x in bodies]) for name in ("doc", "place"))
        give_back_memory()
        order = np.lexsort((place, ids))
        ids, place = ids[order], place[order]
        fresh = np.append(True, (ids[1:] != ids[:-1]) | (place[1:] != place[:-1]))[: len(ids)]
        ids, place = ids[fresh], place[fresh]
        by_id = np.argsort(sheet["doc"], kind="stable")
        doc = sheet["doc"][by_id]
        once = np.append(True, doc[1:] != doc[:-1])
        doc, size, least = doc[once], sheet["size"][by_id][once], sheet["least"][by_id][once]
        edges = np.append(np.searchsorted(ids, doc), len(ids))
        return pa.table({"doc_id": doc, "size": size, "least": least, "places": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(place))})

    asked = docs.mapInArrow(ask, "meets long, block long, sheet binary, body binary")
    return (
        asked.groupBy("meets").applyInArrow(answer, "block long, sheet binary, body binary")
        .groupBy("block").applyInArrow(gather, "doc_id long, size long, least long, places array<int>")
    )


def joined(parts: list[tuple[np.ndarray, ...]], k: int) -> np.ndarray:
    return np.concatenate([x[k] for x in parts]).astype(np.int64)


def split_by(sender: np.ndarray, counts: np.ndarray, ids: np.ndarray, place: np.ndarray, senders: int) -> list[bytes]:
    """What counts, packed for each sender; rows stand in the order of senders."""
    ids, place = ids[counts], place[counts]
    edges = np.searchsorted(sender[counts], np.arange(senders + 1))
    return [pack(doc=ids[a:b], place=place[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
