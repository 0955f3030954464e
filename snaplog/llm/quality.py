"""Quality classification by compression: do good or bad examples compress a text better?"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .compression import Dictionaries, example_bytes, labelled_sample


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression, by damped Newton steps."""
    design, fit = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (weight * (y - p)) - 1e-3 * fit)
        fit += np.clip(step, -5, 5)
    return float(fit[0]), float(fit[1])


class QualityModel:
    """A dictionary of good and one of bad examples, and the calibration of their difference."""

    def __init__(self, good: bytes, bad: bytes, intercept: float = 0.0, slope: float = 1.0, level: int = 12):
        self.good, self.bad, self.intercept, self.slope, self.level = good, bad, intercept, slope, level

    def advantage(self, text: Column) -> Column:
        """Bytes that good examples save over bad ones, per hundred bytes of text; 0 for empty and null texts."""
        contents, level = [self.good, self.bad], self.level

        @F.pandas_udf("double")
        def saved(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            dictionaries = Dictionaries(contents, level)

            def judge(text: str | None) -> float:
                if not text:
                    return 0.0
                good, bad = dictionaries.sizes(text)
                return 100 * (bad - good) / len(text.encode("utf-8", "replace"))

            for batch in batches:
                yield pd.Series([judge(t) for t in batch], dtype="float64")

        return saved(text)

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a whole text is good."""
        return 1 / (1 + F.exp(-(F.lit(self.intercept) + F.lit(self.slope) * self.advantage(text))))

    @classmethod
    def learn(cls, docs: DataFrame, labels: DataFrame, examples: int = 512, example_chars: int = 1000, calibration: int = 1024,
              seed: int = 1, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
        """Learn from ``labels`` (``doc_id, label``: 1 good, 0 bad), a bounded sample of each.

        ``examples`` texts of either label fill the dictionaries. ``calibration`` others
        of each are scored where they lie; only their scores are gathered. They count by
        how common their label is, so that scores are probabilities. If the dictionaries
        took all texts of a label, the slope stays 1. Without examples of
        both labels every text scores the share of good ones, or 0.5 without any.
        """
        shared_dir(docs.sparkSession)
        learnt = labelled_sample(docs, labels, examples, seed, doc_id, text).checkpoint()
        sample = example_bytes(learnt, example_chars)
        common = {r["label"]: r["count"] for r in labels.dropna().where(F.col("label").isin(0, 1)).groupBy("label").count().collect()}
        good, bad = common.get(1, 0), common.get(0, 0)
        model = cls(sample.get(1, b""), sample.get(0, b""))
        if not sample.get(0) or not sample.get(1):
            model.intercept, model.slope = math.log((good + 0.5) / (bad + 0.5)), 0.0
            return model
        others = docs.join(F.broadcast(learnt.select("hash")), F.xxhash64(F.lit(seed), F.col(text)) == F.col("hash"), "left_anti")
        scored = labelled_sample(others, labels, calibration, seed + 1, doc_id, text).select("label", model.advantage(F.col("text")).alias("x")).toPandas()
        y = scored["label"].to_numpy(dtype=float)
        if not {0, 1} <= set(y):
            model.intercept = math.log((good + 0.5) / (bad + 0.5))
            return model
        weight = np.where(y == 1, good / max(1, (y == 1).sum()), bad / max(1, (y == 0).sum()))
        model.intercept, model.slope = logistic_fit(scored["x"].to_numpy(), y, weight * len(y) / weight.sum())
        return model
