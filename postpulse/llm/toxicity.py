"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its lower-cased words, cut at anything but letters and
digits, and the first four and six bytes of longer words, which catch inflected
forms. Each term known to the model has a weight and a short vector; the score
adds the weights and the products of all pairs of vectors, so a pair of terms
can count for more than its two words do, also where each word alone says nothing.

The model is fitted where the job starts, on a sample of at most
``TRAINING_TEXTS`` labelled texts (about; chosen by a hash of ``doc_id``), which
bounds its memory. All texts are scored, whole.

Null texts count as empty and get the score of a text without known terms.
Labels that are null or neither 0 nor 1 are ignored; without both kinds of
labels every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.quality import in_fold
from postpulse.llm.repeats import runs
from postpulse.llm.words import BASE, LOWER_KEYS, Words, mix, slices

TRAINING_TEXTS = 20_000
#: Terms found in fewer training texts carry no weight.
LEAST_TEXTS = 3
#: What chance explains, in standard deviations.
NOISE = 4.0
#: Times that the fit goes over all texts, at least, and texts in each of its steps.
ROUNDS = 8
BATCH = 64
FACTORS = 4
STEMS = (4, 6)

NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct terms, text by text, and where each text's terms start (and the end)."""
    words = Words(texts, NOT_LETTER)
    length, owner = words.ends - words.starts, words.owners()
    keys = np.where(NOT_LETTER, np.uint64(0), LOWER_KEYS)
    found, owners = [words.hashes(lower=True)], [owner]
    for size in STEMS:
        long = length > size
        stem = sum((keys[words.data[words.starts[long] + k]] * np.power(BASE, np.uint64(k)) for k in range(size)), np.zeros(int(long.sum()), np.uint64))
        found.append(mix(stem + np.uint64(size)))
        owners.append(owner[long])
    found, owners = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    edges = np.searchsorted(owners[order], np.arange(len(texts) + 1))
    each = [np.unique(x) for x in np.split(found[order], edges[1:-1])]
    return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])


@dataclass
class FactorizationMachine:
    """Known terms in ascending order, with their weights and vectors."""

    known: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def look_up(self, found: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known terms, and where each text's start."""
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        hit = self.known[at] == found
        return at[hit], np.concatenate([[0], np.cumsum(hit)])[edges]

    def raw(self, at: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the sum of each text's vectors."""
        vectors = self.vectors[at]
        running = np.vstack([np.zeros(FACTORS * 2 + 1), np.cumsum(np.column_stack([vectors, vectors**2, self.weights[at]]), axis=0)])
        sums = running[edges[1:]] - running[edges[:-1]]
        total, squares = sums[:, :FACTORS], sums[:, FACTORS:-1]
        return self.bias + sums[:, -1] + 0.5 * (total**2 - squares).sum(1), total

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(*self.look_up(*terms(texts)))[0], -30, 30)))


def batches_of(model: FactorizationMachine, at: np.ndarray, edges: np.ndarray, labels: np.ndarray, random: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """Go over all texts in batches.

    Gives the terms of each batch, the slopes of the logistic loss by their vectors
    and weights, the sums of squares of what single texts add to these, and the
    slope by the bias.
    """
    order = random.permutation(len(labels))
    for start in range(0, len(order), BATCH):
        chosen = order[start : start + BATCH]
        lengths = edges[chosen + 1] - edges[chosen]
        local = np.concatenate([[0], np.cumsum(lengths)])
        used = at[np.arange(local[-1]) + np.repeat(edges[chosen] - local[:-1], lengths)]
        raw, total = model.raw(used, local)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
        each = np.repeat(error, lengths)
        columns = np.column_stack([each[:, None] * (np.repeat(total, lengths, axis=0) - model.vectors[used]), each])
        if not len(used):
            yield used, columns, columns, error.sum()
            continue
        # The terms of each text are in order, which a stable sort makes use of.
        by_term = np.argsort(used, kind="stable")
        used, columns = used[by_term], columns[by_term]
        starts = runs(used)
        yield used[starts], np.add.reduceat(columns, starts), np.add.reduceat(columns**2, starts), error.sum()


def fit_leaning(model: FactorizationMachine, at: np.ndarray, edges: np.ndarray, labels: np.ndarray, rounds: int, random: np.random.Generator, rate: float = 0.1, decay: float = 1e-4) -> None:
    """Fit the given terms by AdaGrad."""
    seen_w, seen_v, seen_b = np.full(len(model.known), 1e-2), np.full((len(model.known), FACTORS), 1e-2), 1e-2
    for _ in range(rounds):
        for term, slope, _, slope_b in batches_of(model, at, edges, labels, random):
            slope_v, slope_w = slope[:, :-1] + decay * model.vectors[term], slope[:, -1] + decay * model.weights[term]
            seen_w[term] += slope_w**2
            seen_v[term] += slope_v**2
            model.weights[term] -= rate * slope_w / np.sqrt(seen_w[term])
            model.vectors[term] -= rate * slope_v / np.sqrt(seen_v[term])
            seen_b += slope_b**2
            model.bias -= rate * slope_b / np.sqrt(seen_b)


def fit_all(model: FactorizationMachine, at: np.ndarray, edges: np.ndarray, labels: np.ndarray, rounds: int, random: np.random.Generator, rate: float = 0.3) -> np.ndarray:
    """Go on with all terms by dual averaging; returns which terms moved.

    A value moves from its start as far as the sum of its slopes stands out from
    their noise. Otherwise the many rare terms would learn single texts by heart.
    """
    start = np.column_stack([model.vectors, model.weights])
    total, squares = np.zeros(start.shape), np.full(start.shape, 1e-12)
    for k in range(rounds):
        for term, slope, square, _ in batches_of(model, at, edges, labels, random):
            total[term] += slope
            squares[term] += square
            # Each round shows the same texts again, which adds to the sum but is no new evidence.
            beyond = np.maximum(0, np.abs(total[term]) / np.sqrt(squares[term]) - NOISE * np.sqrt(k + 1))
            moved = start[term] - rate * np.sign(total[term]) * beyond
            model.vectors[term], model.weights[term] = moved[:, :-1], moved[:, -1]
    return (np.column_stack([model.vectors, model.weights]) != start).any(1)


def fit_machine(texts: pa.Array, labels: np.ndarray, steps: int = 3000, seed: int = 6) -> FactorizationMachine | None:
    """Fit terms that lean to one label by themselves first, then all terms on what is left; None unless both labels occur."""
    if len(np.unique(labels)) < 2:
        return None
    pieces = [terms(texts.slice(k, 500)) for k in range(0, len(texts), 500)]
    of_toxic = [np.repeat(labels[k : k + 500] == 1, np.diff(x[1])) for k, x in zip(range(0, len(texts), 500), pieces, strict=True)]
    share, chosen_terms, leans = labels.mean(), [], []
    # Terms are counted in eighths of the hash range, which bounds the memory for sorting.
    for eighth in range(8):
        inside = [x[0] >> np.uint64(61) == eighth for x in pieces]
        found = np.concatenate([x[0][i] for x, i in zip(pieces, inside, strict=True)])
        term, times = np.unique(found, return_counts=True)
        toxic_term, toxic_times = np.unique(found[np.concatenate([x[i] for x, i in zip(of_toxic, inside, strict=True)])], return_counts=True)
        toxic, expected = np.zeros(len(term)), times * share
        toxic[np.searchsorted(term, toxic_term)] = toxic_times
        lean = np.abs(toxic - expected) / np.sqrt(expected * (1 - share))
        chosen_terms.append(term[times >= LEAST_TEXTS])
        leans.append(lean[times >= LEAST_TEXTS] >= NOISE)
    del of_toxic, inside, found
    known, leaning = np.concatenate(chosen_terms), np.concatenate(leans)
    if not len(known):
        return None
    random = np.random.default_rng(seed)
    model = FactorizationMachine(known, float(np.log(share / (1 - share))), np.zeros(len(known)), random.normal(0, 0.01, (len(known), FACTORS)))
    at, counts = [], []
    while pieces:
        numbers, edges = model.look_up(*pieces.pop(0))
        at.append(numbers.astype(np.int32))
        counts.append(np.diff(edges))
    at, edges = np.concatenate(at), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    first = leaning[at]
    fit_leaning(model, at[first], np.concatenate([[0], np.cumsum(first)])[edges], labels, max(ROUNDS, steps * BATCH // len(labels)), random)
    # A term that never moved has no weight, and its vector is still the random start.
    fitted = fit_all(model, at, edges, labels, min(ROUNDS, max(2, ROUNDS * steps // len(labels))), random) | leaning
    if not fitted.any():
        return None
    return FactorizationMachine(known[fitted], model.bias, model.weights[fitted], model.vectors[fitted])


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> FactorizationMachine | None:
    """Fit on a sample of the documents that ``labels`` (``doc_id``, ``label`` 0 or 1) names."""
    usable = labels.where("label IN (0, 1)").select("doc_id", "label")
    share = min(1.0, limit / max(1, usable.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    sample = docs.where(drawn).select("doc_id", "text").join(usable.where(drawn), "doc_id").orderBy("doc_id").select("text", "label").toArrow()
    texts = pa.concat_arrays([pa.array([], pa.large_binary()), *[x.cast(pa.large_binary()) for x in sample.column("text").chunks]])
    marks = sample.column("label").to_numpy().astype(float)
    del sample
    return fit_machine(texts, marks)


def score_toxicity(docs: DataFrame, model: FactorizationMachine | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for each row of ``docs``."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sent.value.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def rate_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that a fifth of them, held out, has not seen.

    ``labels`` has ``doc_id`` and ``toxic``. Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    held_out = F.coalesce(in_fold(F.col("doc_id"), 5, 0), F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
