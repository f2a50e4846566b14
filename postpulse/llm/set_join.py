"""Exact Jaccard self-join of documents as sets of word n-grams.

Documents link when ``100 * intersection >= threshold * union`` of their sets.

1. Candidates. A linked document has at most ``n - ceil(threshold n)`` n-grams
   that its partner lacks. N-grams that no other document has are found by a
   shuffle of hashes; a document with too many of them has no partner.
2. Equal sets are joined as one.
3. Groups. N-grams are ordered by how many sets have them, rarest first. Linked
   sets share one of their first ``n - ceil(threshold n) + 1``; each such n-gram
   sends its sets to the group named by the smallest of their ids. Large groups
   are split into blocks that meet in pairs.
4. Inside a group an index lists the sets of every n-gram by size. A set reads
   only the stretch of each list whose sizes can reach the threshold, and when it
   is much like the set before it, its overlaps are derived from that set's by
   reading only the lists of the n-grams in which the two differ.

A group returns no pairs, only enough links to keep its members connected.

N-grams are compared by 64-bit hashes. Text without words, or null, is an empty
set and linked with nothing; shorter texts are one n-gram. Rows that share
``doc_id`` are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.links import components, merge
from postpulse.llm.passages import NO_ID
from postpulse.llm.repeats import find_repeats
from postpulse.llm.words import Words, mix, ngrams, slices
from postpulse.storage import run_folder, write_table

#: Sets that are compared with each other in one task.
GROUP_SETS = 1024
#: Larger sets look for shared n-grams in this part of the hash range only.
SHARE = 0.4
WHOLE_SETS = 128
#: Up to so many ids of candidates (8 MB) go to every task; beyond that their texts are shuffled to the ids.
SENT_IDS = 1_000_000


def sets_of(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes."""
    words = Words(texts)
    hashes = words.hashes(lower=True)
    keys, out = ngrams(hashes, n), []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= n:
            out.append(np.unique(keys[a : b - n + 1]))
        elif b > a:
            out.append(mix(ngrams(hashes[a:b], int(b - a)) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def group_links(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """The smallest member of each set's group, for sets in ascending order of size."""
    count, sizes = len(sets), np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(count), sizes)
    index = np.sort(codes * count + owner)
    ends = np.cumsum(sizes)
    own = [np.sort(codes[e - n : e]) for e, n in zip(ends, sizes, strict=True)]

    def overlaps(wanted: np.ndarray, first: int) -> np.ndarray:
        """How many of the wanted n-grams each set has, read from ``first`` on."""
        start, stop = np.searchsorted(index, wanted * count + first), np.searchsorted(index, wanted * count + count)
        lengths = stop - start
        at = np.arange(int(lengths.sum())) + np.repeat(start - (np.cumsum(lengths) - lengths), lengths)
        return np.bincount(index[at] % count, minlength=count)

    labels, known, read_from = np.arange(count), None, 0
    for x in range(count):
        first = int(np.searchsorted(sizes * 100, threshold * sizes[x]))
        if known is not None and sizes[x - 1] - known[x] + sizes[x] - known[x] < sizes[x]:
            # Sets too small for this one were too small before or lie ahead of ``first``.
            less, more = np.setdiff1d(own[x - 1], own[x], True), np.setdiff1d(own[x], own[x - 1], True)
            known = known - overlaps(less, read_from) + overlaps(more, read_from)
        else:
            known, read_from = overlaps(own[x], first), first
        near = np.arange(first, count)
        near = near[100 * known[near] >= threshold * (sizes[x] + sizes[near] - known[near])]
        labels = merge(labels, np.full(len(near), x), near)
    return labels


def link_similar(docs: DataFrame, n: int = 5, threshold: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) for each document."""
    folder = run_folder(docs.sparkSession, "set-join")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def reported(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """The n-grams to look for, and how many of them must be shared at least."""
        sets = sets_of(batch.column("text"), n)
        sizes = np.array([len(x) for x in sets])
        taken = [x if len(x) <= WHOLE_SETS else x[: np.searchsorted(x, np.uint64(SHARE * 2**64))] for x in sets]
        counts = np.array([len(x) for x in taken])
        # A small set's partner may be a little larger, but never beyond WHOLE_SETS.
        looked = np.where((sizes <= WHOLE_SETS) & (sizes * 100 > WHOLE_SETS * threshold), [int(np.searchsorted(x, np.uint64(SHARE * 2**64))) for x in sets], counts)
        least = looked - (sizes - -(-sizes * threshold // 100))
        place = np.concatenate([np.arange(len(x)) for x in taken])
        return sizes, least, np.concatenate(taken), np.repeat(np.arange(len(sets)), counts), place

    found = write_table(
        find_repeats(texts, reported, earlier=False)
        .select("doc_id", F.col("size").alias("n_shingles"), (F.size("places") >= F.col("least")).alias("candidate")),
        f"{folder}/found",
    )

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            sets = sets_of(batch.column("text"), n)
            digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], ["doc_id", "digest", "grams"])

    candidates = found.where("candidate AND n_shingles > 0").select("doc_id").distinct()
    if candidates.count() <= SENT_IDS:
        candidates = F.broadcast(candidates)
    sets = write_table(texts.join(candidates, "doc_id").mapInArrow(to_sets, "doc_id long, digest binary, grams array<long>"), f"{folder}/sets")
    classes = write_table(sets.groupBy("digest").agg(F.min("doc_id").alias("first_id")), f"{folder}/classes")
    single = write_table(sets.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "grams").dropDuplicates(["doc_id"]), f"{folder}/single")

    grams = single.select("doc_id", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    spare = F.size("grams") - F.ceil(F.size("grams") * F.lit(threshold) / 100).cast("int") + 1
    # N-grams of one set only come first and need no group.
    ordered = (
        grams.join(shared, "gram").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("shared"))
        .join(single.select("doc_id", F.size("grams").alias("all"), spare.alias("prefix")), "doc_id")
        .withColumn("open", F.col("prefix") - F.col("all") + F.size("shared"))
        .where("open > 0")
    )
    first = write_table(ordered.select("doc_id", F.explode(F.slice("shared", 1, F.col("open"))["gram"]).alias("gram")), f"{folder}/first")
    named = first.groupBy("gram").agg(F.min("doc_id").alias("group"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = write_table(first.join(named.select("gram", "group"), "gram").select("group", "doc_id").distinct(), f"{folder}/members")

    blocks = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    meets = (
        members.join(blocks, "group").select("group", "doc_id", "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .where("blocks = 1 OR own <> other")
        .select("group", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def compare(table: pa.Table) -> pa.Table:
        lists = table.column("grams").combine_chunks()
        table = table.take(np.argsort(lists.value_lengths().to_numpy(), kind="stable"))
        ids = table.column("doc_id").to_numpy()
        values, offsets = table.column("grams").combine_chunks().flatten().to_numpy(), np.cumsum([0, *table.column("grams").combine_chunks().value_lengths().to_pylist()])
        labels = group_links([values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], threshold)
        linked = labels != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[labels[linked]]})

    # Written, so that no task needs Python workers for the comparison and the components at once.
    links = write_table(meets.join(single, "doc_id").groupBy("group", "low", "high").applyInArrow(compare, "a long, b long"), f"{folder}/links")
    joined = components(links).withColumnRenamed("id", "first_id")
    placed = (
        sets.select("doc_id", "digest").join(classes, "digest").join(joined, "first_id", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("component_id", "first_id")).alias("component_id"))
    )
    return (
        found.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(placed, "doc_id", "left")
        .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif(F.coalesce("component_id", "doc_id"), F.lit(NO_ID)).alias("component_id"))
    )
