"""Exact near-duplicate search among vectors: a metric range join over pivot cells.

Vectors with the same label and a cosine of at least ``cosine`` are linked.
Between unit vectors this is a Euclidean distance of at most
``radius = sqrt(2 - 2 cosine)``. A vector's home is the cell of its nearest
pivot. By the triangle inequality, whatever lies within ``radius`` of it is at
most ``2 radius`` farther from that pivot than from its own, so copies to the
cells within that margin let every cell be joined without the others.

The number of pivots follows the size of the labels, up to ``MAX_PIVOTS``. Cells
that are still large are split into blocks that meet in pairs. Equal vectors
are joined as one with a weight.

A vector that is null, zero or has null or non-finite components, and one
without a label, is linked with nothing. Repeated rows are one vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.links import components, merge
from postpulse.storage import run_folder, write_table

#: Vectors of a label for each pivot, and of a cell for each block.
CELL_ROWS = 4096
MAX_PIVOTS = 4096


def unit_rows(lists: pa.Array) -> np.ndarray:
    """Equally long lists as unit vectors in double precision."""
    rows = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """The vectors that can be compared."""
    finite = F.forall("embedding", lambda x: F.coalesce((F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x), F.lit(False)))
    return vectors.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))


def link_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings`` (``vec_id``, ``embedding``, ``label``)."""
    spark, folder = embeddings.sparkSession, run_folder(embeddings.sparkSession, "vectors")
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").distinct()
    good = write_table(usable(vectors), f"{folder}/usable")
    same = [good.label == F.col("of_label"), good.embedding == F.col("of_embedding")]
    single = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"))
    single = write_table(single.withColumn("dims", F.size("embedding")), f"{folder}/single")

    large = single.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CELL_ROWS)
    rate = min(1 / CELL_ROWS, MAX_PIVOTS / max(1, single.count()))
    drawn = F.pmod(F.xxhash64("id", F.lit(4)), F.lit(1 << 40)) < F.lit(int(2 * rate * (1 << 40)))
    picked = single.where(drawn).join(large, ["label", "dims"], "left_semi").select("label", "dims", "embedding").limit(2 * MAX_PIVOTS).toArrow()
    pivots: dict[tuple[object, int], np.ndarray] = {}
    for label, dims, row in zip(*[picked.column(k).to_pylist() for k in range(3)], strict=True):
        pivots[label, dims] = np.vstack([*pivots.get((label, dims), np.zeros((0, dims))), np.array(row) / np.linalg.norm(row)])
    sent = spark.sparkContext.broadcast(pivots)
    margin = 2 * np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector at home, and its copies in cells within the margin."""
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), batch.column("dims").to_pylist(), strict=True))
            for key in set(keys):
                at = np.flatnonzero([k == key for k in keys])
                own = batch.take(pa.array(at))
                near = sent.value.get(key)
                if near is None:
                    row, cell, home = np.arange(len(at)), np.zeros(len(at), np.int64), np.ones(len(at), bool)
                else:
                    distance = np.sqrt(np.maximum(0, 2 - 2 * unit_rows(own.column("embedding")) @ near.T))
                    nearest = distance.argmin(1)
                    row, cell = np.nonzero(distance <= distance.min(1, keepdims=True) + margin)
                    home = cell == nearest[row]
                yield pa.RecordBatch.from_arrays([*own.take(pa.array(row)).columns, pa.array(cell), pa.array(home)], [*batch.schema.names, "cell", "home"])

    label_type = dict(single.dtypes)["label"]
    fields = f"label {label_type}, embedding array<double>, id long, weight long, dims int"
    cells = single.mapInArrow(to_cells, f"{fields}, cell long, home boolean")
    # Blocks of a cell: those at home, by those they are compared with.
    sizes = cells.groupBy("label", "dims", "cell").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    placed = cells.join(sizes, ["label", "dims", "cell"]).withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asks = placed.where("home").select("*", every.alias("other")).withColumn("asks", F.lit(True))
    answers = placed.select("*", every.alias("asker")).select(
        *placed.columns[:-1], F.col("asker").alias("own"), F.col("own").alias("other"), F.lit(False).alias("asks")
    )

    def compare(table: pa.Table) -> pa.Table:
        """Links of the askers with all rows of the other block: their number, and enough of them to keep groups connected."""
        asking = table.column("asks").to_numpy()
        ids, weights = table.column("id").to_numpy(), table.column("weight").to_numpy()
        rows = unit_rows(table.column("embedding").combine_chunks())
        ask, answer = np.flatnonzero(asking), np.flatnonzero(~asking)
        labels, counts = np.arange(len(ids)), np.zeros(len(ask), np.int64)
        for start in range(0, len(ask), 512):
            part = ask[start : start + 512]
            close = rows[part] @ rows[answer].T >= cosine
            close |= ids[part][:, None] == ids[answer]
            counts[start : start + 512] = close @ weights[answer]
            a, b = np.nonzero(close)
            labels = merge(labels, part[a], answer[b])
        found = np.zeros(len(ids), np.int64)
        found[ask] = counts
        told = asking | (labels != np.arange(len(ids)))
        return pa.table({"id": ids[told], "found": found[told], "linked": ids[labels[told]]})

    found = write_table(
        asks.select(answers.columns).unionByName(answers).groupBy("label", "dims", "cell", "own", "other")
        .applyInArrow(compare, "id long, found long, linked long"),
        f"{folder}/found",
    )
    totals = found.groupBy("id").agg(F.sum("found").alias("found"))
    groups = components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    answered = (
        totals.join(groups, "id", "left").select("id", "found", F.coalesce("component_id", "id").alias("component_id"))
        .join(single.select("id", F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding")), "id")
    )
    members = good.join(answered, same).select(F.col("vec_id").alias("member"), (F.col("found") - 1).alias("n_links"), "component_id")
    return (
        vectors.select("vec_id").distinct().join(members, F.col("vec_id") == F.col("member"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
