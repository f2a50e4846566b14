"""How many tokens each text has, counted by merging pairs, without token ids.

A text has as many tokens as it starts with symbols (bytes), less the merges
made. In each stretch that the vocabulary's rules keep apart, the adjacent pair
of the lowest rank merges first; pairs wait in a heap and symbols in a linked
list, so a stretch of n bytes takes n log n steps, however long it is.

Texts are cut into words first and a task merges a word only once while it
remembers it. Nothing is shuffled. A null text counts as empty and has no
tokens; rows are counted one by one, so repeated ones repeat their result. An
empty table gives an empty result. Other columns are not looked at.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tokens import cut_words, default_tokenizer, load_tokenizer, read_model, surely_letter
from postpulse.llm.words import SPACE, slices, text_bytes

#: Bytes of text that are cut into words at once.
SLICE_BYTES = 8 << 20


class PairMerges:
    """The merges of a vocabulary: ranks of pairs of symbols, and the symbol that each merge makes."""

    def __init__(self, model: dict) -> None:
        self.symbols = model["vocab"]
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.symbols[left] << 32 | self.symbols[right]] = rank
            self.made.append(self.symbols[left + right])

    def length(self, stretch: str) -> int:
        """How many symbols of a stretch are left when no adjacent pair can merge."""
        ranks, size = self.ranks, len(stretch)
        parts = [self.symbols[x] for x in stretch]
        heap = []
        for k in range(size - 1):
            rank = ranks.get(parts[k] << 32 | parts[k + 1])
            if rank is not None:
                heap.append(rank << 32 | k)
        if not heap:
            return size
        heapify(heap)
        after, before, left = list(range(1, size + 1)), list(range(-1, size - 1)), size
        while heap:
            best = heappop(heap)
            rank, k = best >> 32, best & 0xFFFFFFFF
            other = after[k]
            # A pair whose symbols have merged with others since has another rank or none.
            if other >= size or parts[k] < 0 or ranks.get(parts[k] << 32 | parts[other]) != rank:
                continue
            parts[k], parts[other] = self.made[rank], -1
            left -= 1
            after[k] = follower = after[other]
            if follower < size:
                before[follower] = k
                rank = ranks.get(parts[k] << 32 | parts[follower])
                if rank is not None:
                    heappush(heap, rank << 32 | k)
            leader = before[k]
            if leader >= 0:
                rank = ranks.get(parts[leader] << 32 | parts[k])
                if rank is not None:
                    heappush(heap, rank << 32 | leader)
        return left


class TokenCounter:
    """Counts tokens of words by a byte-level vocabulary and remembers short stretches."""

    #: Stretches that are remembered, and the most symbols each may have.
    LIMIT = 1_000_000
    SHORT = 64
    #: Bytes of words that are cut into stretches at once.
    ROW = 1 << 16

    def __init__(self, model: str) -> None:
        content = json.loads(model)
        self.merges = PairMerges(content["model"])
        self.cut = load_tokenizer(model).pre_tokenizer.pre_tokenize_str
        special = "|".join(re.escape(x["content"]) for x in content["added_tokens"])
        self.special = re.compile(f"({special})") if special else None
        self.known: dict[str, int] = {}

    def length(self, stretch: str) -> int:
        found = self.known.get(stretch)
        if found is None:
            found = self.merges.length(stretch)
            if len(stretch) <= self.SHORT:
                self.known[stretch] = found
        return found

    def count_row(self, text: str, sizes: list[int], counts: list[int]) -> None:
        """Add the bytes and the tokens of each stretch of a text."""
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                sizes.append(len(part.encode()))
                counts.append(1)
            elif part:
                stretches = [x[0] for x in self.cut(part)]
                sizes.extend(map(len, stretches))
                counts.extend(map(self.length, stretches))

    def count(self, words: pa.Array) -> np.ndarray:
        """Tokens of each word.

        Words that start with white space and end without are cut into stretches
        many at once; their ends tell which stretches belong to which word.
        """
        if not len(words):
            return np.zeros(0, np.int64)
        if len(self.known) > self.LIMIT:
            self.known = {}
        data, offsets = text_bytes(words)
        joins = SPACE[data[offsets[:-1]]] & surely_letter(data, offsets[1:])
        order = np.argsort(~joins, kind="stable")
        data, offsets = text_bytes(words.take(pa.array(order)))
        together = int(joins.sum())
        rows = offsets[1:] // self.ROW
        rows[together:] = rows[together:] + np.arange(1, len(order) - together + 1)
        edges = [*offsets[:-1][np.append(True, rows[1:] != rows[:-1])].tolist(), len(data)]
        content, sizes, counts = data.tobytes(), [], []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            self.count_row(content[a:b].decode(), sizes, counts)
        totals = np.zeros(len(order), np.int64)
        np.add.at(totals, np.searchsorted(offsets[1:], np.cumsum(sizes)), counts)
        out = np.empty_like(totals)
        out[order] = totals
        return out


@lru_cache(maxsize=1)
def token_counter(model: str) -> TokenCounter:
    """The counter of this Python process, which later tasks find filled."""
    return TokenCounter(model)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and whether that is ``over_limit``, for each row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE vocabulary of the tokenizers
    library; special tokens are recognised in texts, none are added.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer or default_tokenizer()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            words, per_text = cut_words(batch.column("text"))
            coded = words.dictionary_encode()
            sums = np.concatenate([[0], np.cumsum(counter.count(coded.dictionary)[coded.indices.to_numpy()])])
            tokens = np.diff(sums[np.concatenate([[0], np.cumsum(per_text)])])
            size = np.diff(text_bytes(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
