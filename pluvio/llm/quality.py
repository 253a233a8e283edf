"""Quality classifier: a regularised quadratic discriminant over transformed document statistics.

Each class (good, poor) is a normal distribution of the statistics. Its covariance shrinks towards the pooled one and
towards the diagonal, so that few labels suffice. A text's score is the posterior of the good class, from the
difference of the two log-densities; the distances use Cholesky factors that are computed once per fit.

Null and empty texts count as texts without words and get a score like any other. Without labels every score is 0.5;
with one class only, it is that class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pluvio.llm.common import keep, text_of

STATISTICS = ("length", "word_length", "capitals", "digits", "symbols", "stops", "other_marks", "beyond_ascii",
              "variety", "doubled")
CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>{}[]\\^~_=+@/",
           "stops": b".,;:", "other_marks": b"!?\"'()-"}


def statistics(text: str) -> list[float]:
    """Statistics of one text, on scales (logarithms, square roots of shares) that make them nearly normal."""
    data = text.encode("utf-8", "surrogatepass")
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = text.split()
    n, size = max(1, len(words)), max(1, len(data))
    doubled = sum(a == b for a, b in zip(words, words[1:]))
    return [np.log1p(len(data)), np.log1p(sum(map(len, words)) / n),
            *(float(np.sqrt(bytes_of[list(c)].sum() / size)) for c in CLASSES.values()),
            float(np.sqrt(bytes_of[128:].sum() / size)), float(np.log1p(len(set(words))) / np.log1p(n)),
            float(np.sqrt(doubled / n))]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(statistics)


@dataclass
class Discriminant:
    """For each class (0 poor, 1 good): log prior less half the log-determinant, mean, inverse Cholesky factor."""

    classes: dict[int, tuple[float, np.ndarray, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(x), float(next(iter(self.classes), 0.5)))
        log = {k: c - 0.5 * (((x - mean) @ root.T) ** 2).sum(axis=1) for k, (c, mean, root) in self.classes.items()}
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def fit(labelled: DataFrame, to_pooled: float = 0.2, to_diagonal: float = 0.05) -> Discriminant:
    """Fit on all rows of `labelled` (features, quality), from sums that Spark gathers: two rows reach the driver."""
    d = len(STATISTICS)
    x = [F.col("features")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = labelled.filter(F.col("quality").isin(0, 1)).groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*[F.avg(v) for v in x]).alias("mean"),
        F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("cov")).collect()
    total = sum(r["n"] for r in rows)
    covariances = {}
    for r in rows:
        covariances[r["quality"]] = cov = np.zeros((d, d))
        for (i, j), v in zip(pairs, r["cov"]):
            cov[i, j] = cov[j, i] = v
    pooled = sum((r["n"] / total * covariances[r["quality"]] for r in rows), np.zeros((d, d)))
    spread = np.diag(np.diag(pooled) + 1e-6)
    classes = {}
    for r in rows:
        cov = (1 - to_pooled) * covariances[r["quality"]] + to_pooled * pooled
        root = np.linalg.inv(np.linalg.cholesky((1 - to_diagonal) * cov + to_diagonal * spread))
        classes[int(r["quality"])] = (np.log(r["n"] / total) + np.log(np.diag(root)).sum(), np.array(r["mean"]), root)
    return Discriminant(classes)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    `labels` holds doc_id and quality (0 or 1). Rows whose crc32 of the id leaves remainder 0 by 5 are held out: they
    are never learned from, so that their labels measure the classifier.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    stats = keep(docs.select("doc_id", text_statistics(text_of()).alias("features")), "quality")
    known = labels.select("doc_id", "quality").filter(~held_out)
    model = fit(stats.join(known, "doc_id"))

    @F.pandas_udf("double")
    def posterior(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(features.to_numpy())) if len(features) else [], dtype="float64")

    return (stats.select("doc_id", held_out.alias("held_out"), posterior("features").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that the classifier does not reject, unchanged."""
    poor = score_quality(docs, labels, threshold).filter("predicted = 0").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)
