"""Quality classifier: a linear support vector machine on n-gram features that
naive Bayes scales.

Each n-gram that a document holds counts once, scaled by the log-ratio of its
share among the good and among the poor documents.  A linear model with hinge
loss is fitted on these features by dual coordinate descent.  It is fitted on
a bounded sample of the labelled rows and scores every document.
"""

from __future__ import annotations

import operator
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField

from tidemark.llm.batches import append_results
from tidemark.sources.tables import read_table

# The model is fitted on so many labelled rows at most.
FITTED_ROWS = 6_000
THRESHOLD = 0.7
# A word is a feature if so many of the fitted rows hold it.
MIN_ROWS = 5

# Classes of characters whose runs of four describe the shape of a text.
# Bytes past 127 belong to letters; what is not listed is a class of its own.
CLASSES = [b" \t", b"\n\r\v\f", b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"]
CLASSES += [b".", b",", b";:'\"()?-", b"!", b"|", b"#", b"$", b"%", b"&", b"*"]
CLASS_OF = bytes(next((i for i, c in enumerate(CLASSES) if b in c), len(CLASSES)) for b in range(256))
SHAPES = 1 << 16
# Numbers past the shapes: a word that follows itself once, twice and three times.
REPEATS = [SHAPES, SHAPES + 1, SHAPES + 2]


def words_and_shapes(text: str) -> tuple[set[str], np.ndarray]:
    """The distinct words of a text and the numbers of its distinct shapes."""
    words = text.split()
    classes = np.frombuffer(text.encode(errors="replace").translate(CLASS_OF), dtype=np.uint8).astype(np.uint16)
    held = np.zeros(SHAPES + len(REPEATS), dtype=bool)
    if len(classes) > 3:
        held[(classes[:-3] << 12) | (classes[1:-2] << 8) | (classes[2:-1] << 4) | classes[3:]] = True
    same = bytes(map(operator.eq, words, words[1:]))
    for number, run in zip(REPEATS, (b"\1", b"\1\1", b"\1\1\1")):
        held[number] = run in same
    return set(words), np.flatnonzero(held)


@dataclass
class QualityModel:
    """Weights of words and shapes, and what turns their sum into a probability."""

    words: dict[str, float]
    shapes: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, words: set[str], shapes: np.ndarray) -> float:
        known = self.words.keys() & words
        return self.bias + float(self.shapes[shapes].sum()) + sum(map(self.words.__getitem__, known))

    def score(self, text: str) -> float:
        return float(logistic(self.slope * self.margin(*words_and_shapes(text)) + self.offset))


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def descend(rows: list[np.ndarray], values: np.ndarray, good: np.ndarray, passes: int = 20, cost: float = 0.1) -> np.ndarray:
    """Weights of the least hinge loss, by dual coordinate descent.

    ``rows`` holds each row's feature numbers and ``values`` what a feature
    counts.  One dual variable at a time moves to its best place from 0 to the
    cost; a row of the rarer class costs more, so that both classes weigh alike.
    """
    signs = np.where(good, 1.0, -1.0)
    limits = cost * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    lengths = np.array([(values[r] ** 2).sum() for r in rows])
    weights, duals, order = np.zeros(len(values)), np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            if not lengths[i]:
                continue
            row = rows[i]
            gap = signs[i] * (weights[row] @ values[row]) - 1
            new = min(max(duals[i] - gap / lengths[i], 0.0), limits[i])
            if new != duals[i]:
                weights[row] += (new - duals[i]) * signs[i] * values[row]
                moved = max(moved, abs(new - duals[i]))
                duals[i] = new
        if moved < 1e-4 * cost:
            break
    return weights * values


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the margins best.

    The targets stay off 0 and 1, so that classes set wholly apart still get a
    finite slope."""
    n_good, n_poor = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_poor + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = logistic(slope * margins + offset)
        w = p * (1 - p) + 1e-9
        gradient = np.array([((p - target) * margins).sum(), (p - target).sum()])
        hessian = np.array([[(w * margins**2).sum() + 1e-6, (w * margins).sum()], [(w * margins).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(hessian, gradient)
        scale = min(1.0, 2.0 / max(abs(step).max(), 1e-12))
        slope, offset = slope - scale * step[0], offset - scale * step[1]
        if abs(step).max() < 1e-6:
            break
    return float(slope), float(offset)


def fit(rows: list[tuple[list[str], list[int], int]]) -> QualityModel:
    """Fit on rows of words, shapes and label.  Without rows of both classes
    every text scores the share of good rows, or a half without any."""
    good = np.array([label == 1 for *_, label in rows], dtype=bool)
    if good.all() or not good.any():
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel({}, np.zeros(SHAPES + len(REPEATS)), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = Counter(w for words, *_ in rows for w in words)
    first = SHAPES + len(REPEATS)
    numbers = {w: first + i for i, w in enumerate(sorted(w for w, n in counts.items() if n >= MIN_ROWS))}
    bias = first + len(numbers)
    held = [np.array([*shapes, *(numbers[w] for w in words if w in numbers), bias]) for words, shapes, _ in rows]
    shares = []
    for label in (True, False):
        own = [h for h, g in zip(held, good) if g == label]
        shares.append((np.bincount(np.concatenate(own), minlength=bias + 1) + 1) / (len(own) + 2))
    ratios = np.log(shares[0] / shares[1])
    ratios[bias] = 1.0
    weights = descend(held, ratios, good)
    slope, offset = calibrate(np.array([weights[h].sum() for h in held]), good)
    return QualityModel({w: float(weights[i]) for w, i in numbers.items() if weights[i]}, weights[:first], float(weights[bias]), slope, offset)


def held_out(key: Column | str) -> Column:
    """A quarter of all rows, told by their key, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def fit_quality_model(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on labelled rows that are not held out, ``FITTED_ROWS`` at most.

    The sample is the rows whose key has the lowest hash; rows without a key
    or label are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
    sample = known.select(key, label).orderBy(F.xxhash64(key), label).limit(FITTED_ROWS)

    def make():
        def run(texts: list[str]) -> list[tuple]:
            return [(list(words), shapes.tolist()) for words, shapes in map(words_and_shapes, texts)]

        return run

    fields = [StructField("words", ArrayType(StringType())), StructField("shapes", ArrayType(IntegerType()))]
    found = documents.select(F.col(key), F.col(text).alias("_text")).join(F.broadcast(sample), key)
    rows = append_results(found.select(label, "_text"), "_text", make, fields).select("words", "shapes", label).toArrow()
    return fit(list(zip(*(rows.column(i).to_pylist() for i in range(3)))))


def score_quality(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Append ``score``, the probability that the text is good, and ``predicted``.

    An empty or null text has no features and gets the model's score for none.
    Repeated rows score alike; other columns pass through, and columns named
    like the new ones are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        judge = shared.value
        return lambda texts: [(judge.score(t),) for t in texts]

    scored = append_results(df.drop("predicted"), text, make, [StructField("score", DoubleType())])
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, and whether it was held out from fitting."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, read_table(spark, root, "labels"))
    return score_quality(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
