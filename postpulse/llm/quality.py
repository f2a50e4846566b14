"""Text quality scores: kernel ridge regression by random Fourier features, then isotonic calibration.

Every text is reduced to a few statistics of its bytes and words. A Gaussian
kernel over them is approximated by random cosine features, whose normal
equations are summed partition by partition, so fitting costs one pass over the
labelled rows however many there are. The raw regression value is turned into a
probability by isotonic regression over a fixed number of score bins.

Null texts count as empty, and empty texts get a score like any other. Labels
that are null or neither 0 nor 1 are ignored; without usable labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import Words, slices
from postpulse.storage import run_folder, write_table

FEATURES = 256
RIDGE = 1e-3
SCORE_BINS = 2000
#: Bytes fall into these classes, whose shares are statistics; the rest (letters a-z) is class 0.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r\x0b\x0c", b".", b",;:", b"!?", b"|/\\_-", b"#$%&*@^~+=<>", b"()[]{}\"'`", bytes(range(128, 256))]
CLASS_OF = np.zeros(256, np.int64)
for _number, _members in enumerate(BYTE_CLASSES, 1):
    CLASS_OF[list(_members)] = _number


def measure(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    words = Words(texts)
    size, n, kinds = np.diff(words.offsets), words.counts, len(BYTE_CLASSES) + 1
    classes = np.bincount(np.repeat(np.arange(len(n)), size) * kinds + CLASS_OF[words.data], minlength=len(n) * kinds).reshape(-1, kinds)
    hashes, owner = words.hashes(lower=True), words.owners()
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))[: len(hashes)]
    distinct = np.array([len(np.unique(x)) for x in np.split(hashes, words.first[1:-1])])
    repeats = np.bincount(owner[again], minlength=len(n))
    some = np.maximum(n, 1)
    letters = np.bincount(owner, weights=words.ends - words.starts, minlength=len(n))
    return np.column_stack([np.log1p(size), np.log1p(n), letters / some, np.log1p(distinct) / np.log1p(some), repeats / some, classes / np.maximum(size, 1)[:, None]])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` (array of double) for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            rows = measure(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, "doc_id long, statistics array<double>")


def matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


@dataclass
class QualityModel:
    """A fitted scorer: scaling, random cosine features, ridge weights and calibration points."""

    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    points: tuple[np.ndarray, np.ndarray]

    def expand(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        scaled = np.clip((rows - self.center) / self.scale, -8, 8)
        return np.column_stack([np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES), np.ones(len(rows))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.expand(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), *self.points)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / (pools[-1][1] + w), pools[-1][1] + w, pools[-1][2] + n]
    return np.concatenate([np.full(n, v) for v, _, n in pools])


def fit_quality(statistics: DataFrame, labels: DataFrame, seed: int = 5) -> QualityModel | None:
    """Fit on the rows of ``statistics`` that ``labels`` (``doc_id``, ``label`` 0 or 1) names; None without labels."""
    spark = statistics.sparkSession
    labelled = write_table(
        statistics.join(labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("double").alias("label")), "doc_id").select("statistics", "label"),
        f"{run_folder(spark, 'quality')}/labelled",
    )

    def sums(make) -> list[np.ndarray]:
        """Sum what ``make`` returns for each batch: a matrix, added up row by row."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(make(matrix(b.column("statistics")), b.column("label").to_numpy()) for b in batches if b.num_rows)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["row", "part"])

        def add(table: pa.Table) -> pa.Table:
            return pa.table({"row": table.column("row").slice(0, 1), "part": pa.array([matrix(table.column("part").combine_chunks()).sum(0)])})

        parts = labelled.mapInArrow(run, "row long, part array<double>").groupBy("row").applyInArrow(add, "row long, part array<double>")
        return [np.array(r.part) for r in parts.orderBy("row").collect()]

    moments = sums(lambda x, y: np.stack([x.sum(0), (x**2).sum(0), np.full(x.shape[1], len(x))]))
    if not moments:
        return None
    center = moments[0] / moments[2]
    scale = np.sqrt(np.maximum(moments[1] / moments[2] - center**2, 1e-6))
    random = np.random.default_rng(seed)
    width = 1 / np.sqrt(len(center))
    model = QualityModel(center, scale, random.normal(0, width, (len(center), FEATURES)), random.uniform(0, 2 * np.pi, FEATURES), np.zeros(0), (np.zeros(1), np.zeros(1)))

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.expand(x)
        return np.column_stack([z.T @ z, z.T @ y])

    system = np.array(sums(normal_equations))
    square = system[:, :-1]
    model.weights = np.linalg.solve(square + RIDGE * moments[2][0] / FEATURES * np.eye(len(square)), system[:, -1])

    def by_bin(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip((model.raw(x) + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(int)
        return np.stack([np.bincount(at, minlength=SCORE_BINS), np.bincount(at, weights=y, minlength=SCORE_BINS)]).astype(float)

    count, ones = sums(by_bin)
    used = np.flatnonzero(count)
    model.points = ((used + 0.5) / SCORE_BINS * 2 - 0.5, rising(ones[used] / count[used], count[used]))
    return model


def score_quality(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) for each row of ``statistics``."""
    if model is None:
        return statistics.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(matrix(batch.column("statistics"))))], ["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that a third of them, held out, has not seen.

    ``labels`` has ``doc_id`` and ``quality``. Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    held_out = F.coalesce(in_fold(F.col("doc_id"), 3, 1), F.lit(False))
    statistics = write_table(text_statistics(docs), f"{run_folder(docs.sparkSession, 'quality')}/statistics")
    model = fit_quality(statistics, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score_quality(statistics, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
