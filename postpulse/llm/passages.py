"""Remove passages that repeat an earlier document: seed and extend.

1. Seeds: of every ``LENGTH`` consecutive words the five-word run with the
   smallest hash is an anchor (winnowing), so two documents that share a passage
   of that length share an anchor in it. Anchors found in one document only are dropped.
2. Join: each document is joined, through the passages around its shared anchors,
   to the first document that has them. So a passage that all documents share
   makes one match for each of them, not one for each pair.
3. Extend: the words of the earlier document are brought beside the later one's
   and compared both ways from the match. Maximal repeats of ``LENGTH`` words or more are removed.

Hashes only propose matches; no word is removed unless the words themselves are
equal. Two passages with one 64-bit hash can hide a match; it is still found by
extending the matches beside it, unless the repeat is exactly ``LENGTH`` words long.
Repeats are judged on the input. A null text has no words. Rows that share
``doc_id`` do not repeat each other; a null ``doc_id`` comes before all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.matches import find_matches
from postpulse.llm.repeats import find_repeats
from postpulse.llm.words import Words, ngrams, slices

LENGTH = 13
ANCHOR = 5
#: Words of an earlier document that are sent at once for comparison.
STRETCH = 32
NO_ID = -(2**63)


def inside(words: Words, n: int) -> np.ndarray:
    """Numbers of the words that start a run of ``n`` words within their text."""
    owner = words.owners()
    start = np.arange(max(0, len(owner) - n + 1))
    return start[owner[start] == owner[start + n - 1]]


def anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Winnowed anchors and their places."""
    words = Words(batch.column("text"))
    starts, keys = inside(words, LENGTH), ngrams(words.hashes(), ANCHOR)
    if not len(starts):
        return words.counts, words.counts * 0, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    reach = LENGTH - ANCHOR + 1
    chosen = np.lib.stride_tricks.sliding_window_view(keys, reach)[starts].argmin(1) + starts
    chosen = chosen[np.append(True, chosen[1:] != chosen[:-1])]
    row = words.owners()[chosen]
    return words.counts, words.counts * 0, keys[chosen], row, chosen - words.first[row]


def places_of(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The ``places`` of each text as numbers among all words of the batch, and the texts they belong to."""
    lists = batch.column("places")
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(batch.num_rows), lengths)
    place = lists.flatten().to_numpy().astype(np.int64)
    fits = place < words.counts[row]
    return place[fits] + words.first[row[fits]], row[fits]


def passages(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """All passages of ``LENGTH`` words that contain a shared anchor, and their places."""
    words = Words(batch.column("text"))
    seeds, _ = places_of(batch, words)
    near = np.zeros(len(words.starts) + 1, bool)
    for back in range(LENGTH - ANCHOR + 1):
        near[np.maximum(seeds - back, 0)] = True
    starts = inside(words, LENGTH)
    starts = starts[near[starts]]
    row = words.owners()[starts]
    return ngrams(words.hashes(), LENGTH)[starts], row, starts - words.first[row]


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The asked ``numbers`` of stretches of each text, as they stand there."""
    for batch in slices(batches, "text", 1 << 20):
        words = Words(batch.column("text"))
        lists = batch.column("numbers")
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
        number = lists.flatten().to_numpy()
        fits = number * STRETCH < words.counts[row]
        row, number = row[fits], number[fits]
        start = words.first[row] + number * STRETCH
        stop = np.minimum(start + STRETCH, words.first[row + 1]) - 1
        letters = words.data.tobytes()
        found = [letters[a:b] for a, b in zip(words.starts[start], words.ends[stop], strict=True)]
        taken = batch.select(["doc_id", "version"]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(number), pa.array(found, pa.binary())], ["source", "version", "number", "words"])


def repeated_words(words: Words, matches: pa.ListArray) -> np.ndarray:
    """Which words lie in a maximal repeat of ``LENGTH`` words or more, by comparing them with those in ``matches``."""
    gone = np.zeros(len(words.starts), bool)
    row = np.repeat(np.arange(len(matches)), matches.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    if not len(row):
        return gone
    flat = matches.flatten()
    shift, source, version, number = (flat.field(name).to_numpy() for name in ("shift", "source", "version", "number"))
    order = np.lexsort((number, version, source, shift, row))
    marks = np.stack([x[order] for x in (row, shift, source, version, number)])
    fresh = np.append(True, (marks[:, 1:] != marks[:, :-1]).any(0))
    order, marks = order[fresh], marks[:, fresh]
    goes_on = np.append(False, (marks[:4, 1:] == marks[:4, :-1]).all(0) & (marks[4, 1:] == marks[4, :-1] + 1))
    row, shift, number = marks[0], marks[1], marks[4]

    # The word of this text that stands opposite each word of the earlier one.
    earlier = Words(flat.field("words").take(pa.array(order)))
    piece = earlier.owners()
    place = np.arange(len(piece)) - earlier.first[piece] + (number * STRETCH + shift)[piece]
    opposite = np.clip(words.first[row][piece] + place, 0, max(0, len(words.starts) - 1))
    lengths = earlier.ends - earlier.starts
    alike = (place >= 0) & (place < words.counts[row][piece])
    alike &= lengths == (words.ends - words.starts)[opposite] if len(words.starts) else False
    pairs = np.flatnonzero(alike)
    if not len(pairs):
        return gone
    size = lengths[pairs]
    starts = np.cumsum(size) - size
    letter = np.arange(int(size.sum())) - np.repeat(starts, size)
    same = earlier.data[letter + np.repeat(earlier.starts[pairs], size)] == words.data[letter + np.repeat(words.starts[opposite[pairs]], size)]
    alike[pairs] = np.logical_and.reduceat(same, starts)

    breaks = np.append(True, alike[1:] != alike[:-1])
    breaks[earlier.first[:-1][~goes_on]] = True
    run = np.cumsum(breaks) - 1
    gone[opposite[alike & (np.bincount(run)[run] >= LENGTH)]] = True
    return gone


def remove_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by one space) for each row."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    seeds = find_repeats(texts, anchors, earlier=False).where(F.size("places") > 0)
    seeds = seeds.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    matches = find_matches(texts.join(seeds, "doc_id"), passages)

    # A stretch of an earlier document is cut out once, however many documents it is compared with.
    last = F.col("at") + F.col("size") + (LENGTH - 2)
    wanted = matches.select("doc", "source", (F.col("start") - F.col("at")).alias("shift"), F.explode(F.sequence(F.floor(F.col("at") / STRETCH), F.floor(last / STRETCH))).alias("number"))
    asked = wanted.select("source", "number").distinct().groupBy(F.col("source").alias("doc_id")).agg(F.collect_list("number").alias("numbers"))
    # Rows that share ``doc_id`` are told apart by a hash of their text.
    pieces = texts.join(asked, "doc_id").withColumn("version", F.xxhash64("text")).mapInArrow(stretches, "source long, version long, number long, words binary")
    beside = wanted.join(pieces, ["source", "number"]).groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("shift", "source", "version", "number", "words")).alias("matches"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            words = Words(batch.column("text"))
            stays = np.flatnonzero(~repeated_words(words, batch.column("matches")))
            kept = np.bincount(words.owners()[stays], minlength=batch.num_rows)
            # The bytes of each word that stays, and one space after it.
            lengths = words.ends[stays] - words.starts[stays] + 1
            ends = np.cumsum(lengths)
            source = np.arange(int(lengths.sum())) + np.repeat(words.starts[stays] - (ends - lengths), lengths)
            letters = np.append(words.data, np.uint8(32))[source]
            letters[ends - 1] = 32
            bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(kept)])]
            content = letters.tobytes()
            texts_left = [content[a : max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [batch.column("doc_id"), pa.array(words.counts), pa.array(words.counts - kept), pa.array(texts_left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    return (
        texts.join(beside, "doc_id", "left")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )


def passage_report(docs: DataFrame) -> DataFrame:
    """``remove_passages`` with a digest in place of the text."""
    return remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
