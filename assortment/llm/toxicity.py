"""Toxicity scores of whole texts by FTRL-proximal logistic regression.

A text is the set of its hashed words, word pairs and skip-grams (pairs with one word between). Each
weight learns at its own rate, and L1 keeps at zero those whose evidence stays small, so of millions of
features a few thousand weights remain: small enough to go to every task.

Labelled rows are dealt to shards of bounded size that train side by side; the model is the mean of their
weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assortment.llm.shingles import PLAIN, distinct, mix64, text_words

_PAIR, _SKIP = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class Training:
    """How the model is fitted. At most about `rows` labelled texts are used, in shards of about `shard_rows`,
    or fewer where these have more than `shard_bytes` in all.

    `l1` is for a single row and grows with the root of a shard's rows, as chance evidence does.
    """

    rows: int = 32_000
    shard_rows: int = 4_000
    shard_bytes: int = 32 << 20
    epochs: int = 3
    rate: float = 2.0
    smooth: float = 1.0
    l1: float = 0.4
    l2: float = 1.0


@dataclass(frozen=True)
class Model:
    """Weights other than zero, by feature hash in ascending order, and the constant term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        """The chance of label 1, given a text's feature hashes."""
        at = np.searchsorted(self.features, found)
        at[at == len(self.features)] = 0
        hit = np.unique(at[self.features[at] == found]) if len(self.features) else at[:0]
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[hit].sum(), -40, 40))))


def features(words: np.ndarray) -> np.ndarray:
    """Hashes of the words, word pairs and skip-grams of one text, with repeats."""
    return np.concatenate([words, mix64(words[:-1] * _PAIR + words[1:]), mix64(words[:-2] * _SKIP + words[2:])])


def fit_shard(texts: list[np.ndarray], labels: list[int], how: Training) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature hashes and weights other than zero, and the constant term, after FTRL-proximal over the texts."""
    names, places = np.unique(np.concatenate(texts), return_inverse=True)
    ends = np.cumsum([0, *map(len, texts)])
    z, n = np.zeros(len(names)), np.zeros(len(names))
    bias_z, bias_n = 0.0, 0.0
    l1 = how.l1 * np.sqrt(len(labels))
    share = np.clip(np.mean(labels), 1e-3, 1 - 1e-3)
    heavy = 0.5 / share, 0.5 / (1 - share)  # both labels count for half of the evidence

    def bias() -> float:
        return -bias_z / ((how.smooth + np.sqrt(bias_n)) / how.rate)

    def weight(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - l1, 0)
        return -shrunk / ((how.smooth + np.sqrt(ni)) / how.rate + how.l2)

    for _ in range(how.epochs):
        for k, label in enumerate(labels):
            at = places[ends[k] : ends[k + 1]]
            zi, ni = z[at], n[at]
            w, b = weight(zi, ni), bias()
            error = 1 / (1 + np.exp(-np.clip(w.sum() + b, -40, 40))) - label
            error *= heavy[0] if label else heavy[1]
            z[at] = zi + error - (np.sqrt(ni + error**2) - np.sqrt(ni)) / how.rate * w
            n[at] = ni + error**2
            bias_z += error - (np.sqrt(bias_n + error**2) - np.sqrt(bias_n)) / how.rate * b
            bias_n += error**2
    w = weight(z, n)
    return names[w != 0], w[w != 0], bias()


def _fit(how: Training):
    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("order").to_numpy(), kind="stable")
        texts = [distinct(features(words)) for words in text_words(table.column("text"), PLAIN)]
        labels = table.column("label").to_pylist()
        names, weights, bias = fit_shard([texts[i] for i in order], [labels[i] for i in order], how)
        return pa.table({"constant": [False] * len(names) + [True], "feature": pa.array([*names.view(np.int64), 0], pa.int64()), "weight": pa.array([*weights, bias], pa.float64())})

    return run


def fit(documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", how: Training = Training()) -> Model:
    """Learn the 0/1 column `label` of `labels` from the texts of the same keys.

    Of more than `how.rows` labelled keys, a part chosen by the key's hash is used. Only these keys and
    their labels go to the tasks that read documents, so `how.rows` bounds the broadcast. A key with several
    labels counts as 1 if any is. Without labels the model scores every text at one quarter.
    """
    marks = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    known = marks.count()
    chosen = marks.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(min(1.0, 0.95 * how.rows / max(1, known)) * 1_000_000))
    rows = documents.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "label", F.xxhash64(key, "text").alias("order"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, round(min(known, how.rows) / how.shard_rows), -(-size // how.shard_bytes))
    shards = rows.groupBy(F.pmod("order", F.lit(parts)).alias("shard")).applyInArrow(_fit(how), "constant boolean, feature long, weight double")
    parts = shards.groupBy("constant", "feature").agg(F.sum("weight").alias("weight"), F.count("*").alias("shards")).toPandas()
    constant, parts = parts[parts["constant"]], parts[~parts["constant"]]
    used = int(constant["shards"].sum())
    if not used:
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(1 / 3)))
    names = parts["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    return Model(names[order], parts["weight"].to_numpy()[order] / used, float(constant["weight"].iloc[0]) / used)


def _scores(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 16, bool)  # most features are none of the model's, which their first bits tell
        known[model.features >> np.uint64(48)] = True
        for batch in batches:
            scores = []
            for words in text_words(batch.column(batch.num_columns - 1), PLAIN):
                found = features(words)
                scores.append(model.score(found[known[found >> np.uint64(48)]]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], [*batch.schema.names[:-1], "score"])

    return run


def score(documents: DataFrame, model: Model, text: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """The columns `keep` of each row, and `score`: the chance (0 to 1) that the whole text is toxic.

    Null and empty texts get the score of a text without words.
    """
    rows = documents.select(*(keep or []), F.col(text).alias("score"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_scores(model), f"{kept + ', ' if kept else ''}score double")

