"""Byte-pair encoding of whole texts through a table of distinct words, and decoding.

Byte-level BPE never merges across the start of a white-space run, so a text
can be cut there and each piece ("word", with the white space before it)
encoded alone. Texts repeat their words many times; here each distinct word is
encoded once and its ids are joined back by position:

1. Each task cuts the texts of a block of documents into words and replaces
   them by their numbers in the block's own word list.
2. The word lists meet by word: one group sees every block's copy of a word,
   encodes it once and answers each block.
3. Each block replaces word numbers by ids.

Null texts count as empty and give no ids. Rows are encoded one by one, so
repeated rows and repeated ids give repeated results; an empty table gives an
empty result. Other columns are not looked at.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import BYTE_KEYS, SPACE, filled, give_back_memory, mix, pack, run_hashes, slices, text_bytes, unpack

#: Bytes of text that share one word list.
BLOCK_BYTES = 32 << 20


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_tokenizer(model: str):
    """The tokenizer of a vocabulary file's content, without truncation and padding; one for each Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_model(path: str) -> str:
    """The vocabulary file's content, read once where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def surely_letter(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end is certainly not white space of any kind."""
    last, second, third = (data[np.maximum(ends - k, 0)] for k in (1, 2, 3))
    return ~SPACE[last] & ~((last >= 128) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3))))


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces that can be encoded alone, in order, and how many each text has.

    A cut stands before white space that follows a character which is surely not
    white space; after a few rare letters no cut is made, which only makes a
    piece longer.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    blanks = np.flatnonzero(SPACE[data])
    blanks = blanks[blanks > 0]
    opens = np.zeros(len(data), bool)
    opens[blanks[surely_letter(data, blanks)]] = True
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(opens)
    edges = np.append(starts, len(data))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    return pieces, np.diff(np.searchsorted(starts, offsets))


def encode_each(model: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each word has, and all ids in order.

    The library takes longer for many short texts than for few longer ones, so
    words that start with white space and end without are encoded in rows of
    about a thousand bytes and told apart by the lengths of the ids' pieces.
    """
    data, offsets = text_bytes(words)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    starts, ends = offsets[:-1], offsets[1:]
    joins = SPACE[data[starts]] & surely_letter(data, ends)
    alone = ~(joins & np.append(True, joins[:-1]))
    row = ends // 1000 + np.cumsum(alone) * (len(data) // 1000 + 2)
    edges = np.append(starts[np.append(True, row[1:] != row[:-1])], len(data))
    content, tokenizer, ids = data.tobytes(), load_tokenizer(model), [np.zeros(0, np.int32)]
    for k in range(0, len(edges) - 1, 1000):
        cuts = edges[k : k + 1001].tolist()
        for found in tokenizer.encode_batch_fast([content[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], add_special_tokens=False):
            ids.append(np.array(found.ids, np.int32))
    ids = np.concatenate(ids)
    reached = np.cumsum(piece_lengths(model)[ids])
    return np.bincount(np.searchsorted(ends, reached), minlength=len(words)), ids


def take_runs(lengths: np.ndarray, values: np.ndarray, wanted: np.ndarray, at_once: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` in the order of ``wanted``: their lengths, and their values one after the other."""
    starts, out, taken = np.cumsum(lengths) - lengths, lengths[wanted], [values[:0]]
    for k in range(0, len(wanted), at_once):
        n = out[k : k + at_once]
        taken.append(values[np.arange(int(n.sum())) + np.repeat(starts[wanted[k : k + at_once]] - (np.cumsum(n) - n), n)])
    return out, np.concatenate(taken)


class WordMemory:
    """Encodes texts within a task; a word is encoded once as long as it is remembered."""

    #: Above this many words only those of the texts at hand are kept.
    LIMIT = 1_000_000

    def __init__(self, model: str) -> None:
        self.model = model
        self.words = pa.array([], pa.large_binary())
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and all ids in order."""
        pieces, counts = cut_words(texts)
        coded = pieces.dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self.words)
        new = coded.dictionary.filter(at.is_null())
        forgot = len(self.words) + len(new) > self.LIMIT
        if forgot:
            known = at.drop_null().to_numpy()
            self.lengths, self.ids = take_runs(self.lengths, self.ids, known)
            self.words = self.words.take(pa.array(known))
        lengths, ids = encode_each(self.model, new)
        at = pc.index_in(coded.dictionary, value_set=self.words).to_numpy(zero_copy_only=False) if forgot else at.to_numpy(zero_copy_only=False)
        at = np.where(np.isnan(at), len(self.words) + np.cumsum(np.isnan(at)) - 1, at).astype(np.int64)
        self.words = pa.concat_arrays([self.words, new.cast(pa.large_binary())])
        self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])
        n, values = take_runs(self.lengths, self.ids, at[coded.indices.to_numpy()])
        ends = np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(counts)])]
        return np.diff(ends), values


@lru_cache(maxsize=1)
def word_memory(model: str) -> WordMemory:
    """The memory of this Python process, which later tasks find filled."""
    return WordMemory(model)


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for each row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a byte-level BPE vocabulary of the tokenizers
    library; special tokens are recognised in texts, none are added.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer or default_tokenizer()))
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def to_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            pieces, counts = cut_words(batch.column("text"))
            coded = pieces.dictionary_encode()
            codes, words = coded.indices.to_numpy(), coded.dictionary
            order = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
            rank = np.empty(len(words), np.int32)
            rank[order] = np.arange(len(words), dtype=np.int32)
            words = words.take(pa.array(order))
            # Bytes of a word decide its group, so the same word of all blocks meets there.
            letters, edges = text_bytes(words)
            group = mix(run_hashes(letters, edges[:-1], BYTE_KEYS)) % np.uint64(groups) if len(words) else np.zeros(0)
            block = part << 32 | number
            sheet = pack(doc=filled(batch.column("doc_id")), known=filled(batch.column("doc_id").is_valid().cast(pa.int8())), count=counts)
            rows = [(-1 - block, block, sheet, pack(code=rank[codes]))]
            by_group = np.argsort(group, kind="stable")
            edges = np.searchsorted(group[by_group], np.arange(groups + 1))
            for k in np.flatnonzero(np.diff(edges)):
                at = np.sort(by_group[edges[k] : edges[k + 1]]).astype(np.int32)
                rows.append((int(k), block, pack(gap=np.diff(at, prepend=np.int32(0))), pack(word=words.take(pa.array(at)))))
            for row in rows:
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["meets", "block", "head", "body"])

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table.select(["block", "head", "body"])
        bodies = [unpack(x)["word"] for x in table.column("body").to_pylist()]
        coded = pa.chunked_array(bodies).combine_chunks().dictionary_encode()
        coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
        lengths, ids = encode_each(model.value, coded.dictionary)
        codes, start, out = coded.indices.to_numpy(), 0, []
        for body in bodies:
            n, values = take_runs(lengths, ids, codes[start : start + len(body)])
            out.append((n, values))
            start += len(body)
        give_back_memory()
        heads = [pack(gap=unpack(x)["gap"], n=n.astype(np.int32)) for x, (n, _) in zip(table.column("head").to_pylist(), out, strict=True)]
        return pa.table({"block": table.column("block"), "head": pa.array(heads, pa.binary()), "body": pa.array([pack(id=v) for _, v in out], pa.binary())})

    def to_ids(table: pa.Table) -> pa.Table:
        parts, sheet, codes = [], None, None
        for head, body in zip(table.column("head").to_pylist(), table.column("body").to_pylist(), strict=True):
            head, body = unpack(head), unpack(body)
            if "count" in head:
                sheet, codes = head, body["code"]
            else:
                parts.append((np.cumsum(head["gap"]), head["n"], body["id"]))
        lengths, ids = np.zeros(0, np.int64), np.zeros(0, np.int32)
        if parts:
            at = np.concatenate([x[0] for x in parts])
            if len(at) != codes.max() + 1:
                raise RuntimeError("a block and its words come from different runs of a task")
            place = np.argsort(at)
            lengths, ids = take_runs(np.concatenate([x[1] for x in parts]).astype(np.int64), np.concatenate([x[2] for x in parts]), place)
        n, values = take_runs(lengths, ids, codes)
        ends = np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(sheet["count"])])]
        give_back_memory()
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        doc = pa.array(sheet["doc"], mask=sheet["known"] == 0)
        return pa.table({"doc_id": doc, "ids": lists})

    blocks = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(to_numbers, "meets long, block long, head binary, body binary")
    return (
        blocks.groupBy("meets").applyInArrow(answer, "block long, head binary, body binary")
        .groupBy("block").applyInArrow(to_ids, "doc_id long, ids array<int>")
    )


@lru_cache(maxsize=2)
def piece_table(model: str) -> pa.Array:
    """The bytes of each id's piece, in id order; ids without a piece have none."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    content = json.loads(model)
    pieces = dict(content["model"]["vocab"]) | {x["content"]: x["id"] for x in content["added_tokens"]}
    table = [b""] * (max(pieces.values()) + 1)
    for piece, number in pieces.items():
        table[number] = bytes(to_byte[c] for c in piece) if all(c in to_byte for c in piece) else piece.encode()
    return pa.array(table, pa.large_binary())


@lru_cache(maxsize=2)
def piece_lengths(model: str) -> np.ndarray:
    return pc.binary_length(piece_table(model)).to_numpy()


def decoded_batches(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    """Add the text ``decoded`` to batches of ``doc_id`` and ``ids``."""
    pieces = piece_table(model)
    for batch in batches:
        lists = batch.column("ids")
        ids, edges = lists.flatten(), list_edges(lists)
        ids = pc.if_else(pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(pieces))), ids, None)
        letters, offsets = text_bytes(pieces.take(ids))
        texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets[edges]), pa.py_buffer(letters)])
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, texts], ["doc_id", "ids", "decoded"])


def list_edges(lists: pa.Array) -> np.ndarray:
    """Where each list starts among all values, and the end."""
    return np.concatenate([[0], np.cumsum(filled(pc.list_value_length(lists)))])


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded`` to rows of ``doc_id`` and ``ids``: the text that the ids stand for.

    Ids are joined with the table of pieces, whose size is that of the
    vocabulary, so it is sent to all tasks. Bytes that are not UTF-8 become
    U+FFFD, ids outside the vocabulary give nothing, and null ids give an
    empty text.
    """
    model = encoded.sparkSession.sparkContext.broadcast(read_model(tokenizer or default_tokenizer()))

    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: decoded_batches(batches, model.value), "doc_id long, ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every text and report the number of ids and SHA-256 digests.

    ``ids_sha256`` is that of the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` that of the decoded text in UTF-8, both in lower-case hex.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer or default_tokenizer()))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (batch.slice(k, 500) for batch in batches for k in range(0, batch.num_rows, 500))
        for batch in decoded_batches(small, model.value):
            edges, ids = list_edges(batch.column("ids")), filled(batch.column("ids").flatten()).astype("<u4")
            shas = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            texts = [hashlib.sha256(x.encode()).hexdigest() for x in batch.column("decoded").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(edges)), pa.array(shas), pa.array(texts)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode(docs, tokenizer).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
