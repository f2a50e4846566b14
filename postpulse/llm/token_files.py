"""Token-id files coded with a static range asymmetric numeral system (rANS).

A folder of token ids holds two tables:

``symbols``  ``id`` and ``frequency``: one frequency table, shared by all blocks.
``blocks``   one row for each block of about a million ids, in document order.

Blocks are independent. Inside a block, ids are dealt over ``LANES`` interleaved
coders, and every ``STRIDE`` steps the coders' states and the place in the code
words are kept as a checkpoint. The stretches between checkpoints are decoded
side by side. A CRC-32 of the ids is checked after decoding.

A document is never split over blocks, so a very long one makes a long block.
Null texts count as empty and hold only the end id. Documents stand in
ascending order of ``doc_id`` (null first; rows that share an id by text).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.tokens import default_tokenizer, list_edges, read_model, word_memory
from postpulse.llm.words import filled, give_back_memory, pack, slices, unpack
from postpulse.storage import run_folder

LANES = 1024
STRIDE = 256
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
#: Ids in a block, and bytes of text that are encoded at once.
BLOCK_IDS = 1 << 20
TEXT_BYTES = 16 << 20


def scale_counts(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Frequencies of at least 1 that add up to a power of two, and its exponent."""
    bits = max(16, len(counts).bit_length() + 4)
    spare = (1 << bits) - len(counts)
    scaled = 1 + (counts.astype(np.float64) * (spare / counts.sum())).astype(np.int64)
    scaled[np.argmax(scaled)] += (1 << bits) - scaled.sum()
    return scaled, bits


class Coder:
    """rANS over a fixed frequency table."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids = ids[order].astype(np.int64)
        self.frequencies = frequencies[order].astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = np.uint64(int(self.frequencies.sum()).bit_length() - 1)
        self.symbol_at = np.repeat(np.arange(len(ids), dtype=np.int32), self.frequencies.astype(np.int64))
        self.number = np.full(int(self.ids.max()) + 1, -1, np.int32)
        self.number[self.ids] = np.arange(len(ids), dtype=np.int32)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code words, the coders' states at each checkpoint, and the code word that each checkpoint starts with."""
        steps = -(-len(ids) // LANES)
        symbols = np.zeros(steps * LANES, np.int32)
        symbols[: len(ids)] = self.number[ids]
        frequencies = self.frequencies[symbols].reshape(steps, LANES)
        starts = self.starts[symbols].reshape(steps, LANES)
        limits = frequencies << (np.uint64(63) - self.bits)
        state, words, states, places, written = np.full(LANES, LOW), [], [], [], 0
        for step in range(steps - 1, -1, -1):
            full = state >= limits[step]
            out = state[full]
            words.append((out & np.uint64(0xFFFFFFFF)).astype(np.uint32))
            written += len(out)
            state[full] = out >> WORD
            whole = state // frequencies[step]
            state = (whole << self.bits) + (state - whole * frequencies[step]) + starts[step]
            if step % STRIDE == 0:
                states.append(state.copy())
                places.append(written)
        code = np.concatenate([np.zeros(0, np.uint32), *words[::-1]])
        return code, np.array(states[::-1], np.uint64).reshape(-1, LANES), written - np.array(places[::-1], np.int64)

    def decode(self, code: np.ndarray, states: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
        """The ids; all checkpoints are followed side by side."""
        state, place = states.copy(), places.copy()
        code = np.append(code, np.uint32(0)).astype(np.uint64)
        out = np.empty((len(states), STRIDE, LANES), np.int32)
        last = -(-count // LANES) - (len(states) - 1) * STRIDE
        mask = np.uint64((1 << int(self.bits)) - 1)
        for step in range(STRIDE if len(states) > 1 else last):
            if step == last:
                state, place = state[:-1], place[:-1]
            slot = state & mask
            symbols = self.symbol_at[slot]
            out[: len(state), step] = symbols
            state = self.frequencies[symbols] * (state >> self.bits) + slot - self.starts[symbols]
            short = state < LOW
            if short.any():
                read = np.cumsum(short, axis=1)
                state = np.where(short, (state << WORD) | code[np.minimum(place[:, None] + read - 1, len(code) - 1)], state)
                place = place + read[:, -1]
        return self.ids[out.reshape(-1)[:count]]


def load_coder(spark: SparkSession, path: str) -> Coder:
    """The coder of a folder; its table has one row for each id of the vocabulary that occurs."""
    table = spark.read.parquet(f"{path}/symbols").toArrow()
    return Coder(table.column("id").to_numpy(), table.column("frequency").to_numpy())


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``), add ``end_id`` to each, and write the ids to ``path``."""
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_model(tokenizer or default_tokenizer()))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, memory = TaskContext.get().partitionId(), word_memory(model.value)
        number = 0
        for batch in slices(batches, "text", TEXT_BYTES):
            counts, ids = memory.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype(np.int32)
            counts += 1
            ends, column = np.concatenate([[0], np.cumsum(counts)]), batch.column("doc_id")
            doc, known, start = filled(column), filled(column.is_valid().cast(pa.int8())), 0
            while start < len(doc):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_IDS, "right")) - 1)
                sheet = pack(doc=doc[start:stop], known=known[start:stop], count=counts[start:stop])
                block = ids[ends[start] : ends[stop]]
                row = [part, number, len(block), sheet, pack(id=block)]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["part", "number", "n_ids", "sheet", "ids"])
                start, number = stop, number + 1
            give_back_memory()

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch.column("ids").to_pylist():
                found = np.bincount(unpack(packed)["id"], minlength=len(total))
                found[: len(total)] += total
                total = found
        present = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], ["id", "n"])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    plain = run_folder(spark, "token-ids")
    ordered.mapInArrow(to_blocks, "part long, number long, n_ids long, sheet binary, ids binary").write.parquet(plain)
    blocks = spark.read.parquet(plain)

    counts = blocks.select("ids").mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    frequencies = scale_counts(counts.column("n").to_numpy())[0] if counts.num_rows else np.zeros(0, np.int64)
    symbols = pa.table({"id": counts.column("id"), "frequency": pa.array(frequencies, pa.int64())})
    spark.createDataFrame(symbols).coalesce(1).write.parquet(f"{path}/symbols")
    coder = spark.sparkContext.broadcast(load_coder(spark, path) if counts.num_rows else None)

    def to_code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row.pop("ids"))["id"]
                code, states, places = coder.value.encode(ids)
                row |= {"code": code.tobytes(), "states": states.tobytes(), "places": places.tobytes(), "crc": zlib.crc32(ids.astype("<u4").tobytes())}
                yield pa.RecordBatch.from_pylist([row])

    # Where each block starts: first the parts' sums, then the blocks within each part.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    before = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")
    starts = blocks.select("part", "number", "n_ids").withColumn("within", within).join(parts.select("part", before.alias("before")), "part")
    coded = blocks.mapInArrow(to_code, "part long, number long, n_ids long, sheet binary, code binary, states binary, places binary, crc long")
    coded.write.parquet(f"{path}/blocks")
    starts.select("part", "number", (F.col("before") + F.col("within")).alias("start")).write.parquet(f"{path}/starts")


def decoded_blocks(batches: Iterator[pa.RecordBatch], coder: Coder) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id``, ``start`` and ``ids``, one for each block."""
    for batch in batches:
        for row in batch.to_pylist():
            states = np.frombuffer(row["states"], np.uint64).reshape(-1, LANES)
            ids = coder.decode(np.frombuffer(row["code"], np.uint32), states, np.frombuffer(row["places"], np.int64), row["n_ids"]).astype(np.int32)
            if zlib.crc32(ids.astype("<u4").tobytes()) != row["crc"]:
                raise ValueError(f"block {row['part']}/{row['number']} is damaged")
            sheet = unpack(row["sheet"])
            edges = np.concatenate([[0], np.cumsum(sheet["count"])])
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))
            doc = pa.array(sheet["doc"], mask=sheet["known"] == 0)
            yield pa.RecordBatch.from_arrays([doc, pa.array(row["start"] + edges[:-1]), lists], ["doc_id", "start", "ids"])


def open_token_files(spark: SparkSession, path: str) -> tuple[DataFrame, Broadcast]:
    """The blocks of a folder with their starts, and the coder."""
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/starts"), ["part", "number"])
    empty = spark.read.parquet(f"{path}/symbols").isEmpty()
    return blocks, spark.sparkContext.broadcast(None if empty else load_coder(spark, path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``doc_id``, ``start`` (the number of ids of all documents before) and ``ids``, decoded block by block."""
    blocks, coder = open_token_files(spark, path)
    return blocks.mapInArrow(lambda batches: decoded_blocks(batches, coder.value), "doc_id long, start long, ids array<int>")


def token_file_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all texts as token files, read them back, and report each document's place, length and checksum.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    path = run_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer)
    blocks, coder = open_token_files(docs.sparkSession, path)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decoded_blocks(batches, coder.value):
            edges, ids = list_edges(batch.column("ids")), batch.column("ids").flatten().to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(edges)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(report, "doc_id long, start long, n_tokens long, ids_crc32 long")
