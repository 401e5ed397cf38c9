"""Toxic documents, found by a chain of linear classifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StructField, StructType

from quire.functions.shipping import ship_by_value
from quire.llm.samples import labelled_sample

ship_by_value(__name__)

_WORD = re.compile(r"\w+")
#: Slots of hashed features, and lengths of the word beginnings that count as features.
SLOTS, BEGINNINGS = 1 << 20, (3, 4, 5)
#: Features a link of the chain uses, folds for its training, and ridge penalty.
FEATURES, FOLDS, PENALTY = 256, 5, 1.0
#: Standard deviations from chance that a feature must show; fewer would let long texts add up noise.
SURPRISE = 5.0


def feature_slots(text: str | None) -> np.ndarray:
    """Sorted distinct slots of the words of ``text`` and of their beginnings,
    which stand for stems that many forms share."""
    words = set(_WORD.findall((text or "").lower()))
    parts = words | {f"^{word[:size]}" for word in words for size in BEGINNINGS if len(word) >= size}
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts)) & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class Link:
    """One category's linear model: over its ``slots``, then over the log odds
    of the categories before it."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return np.hstack([present, earlier]) @ self.weights + self.bias


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _presence(rows: list[np.ndarray], slots: np.ndarray) -> np.ndarray:
    column = np.full(SLOTS, -1, np.int32)
    column[slots] = np.arange(len(slots))
    out = np.zeros((len(rows), len(slots)), np.float32)
    for row, own in enumerate(rows):
        at = column[own]
        out[row, at[at >= 0]] = 1
    return out


def _telling_slots(rows: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """The slots whose presence departs most from chance among labelled rows."""
    lengths = [len(row) for row in rows]
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    total = np.bincount(flat, minlength=SLOTS)
    hits = np.bincount(flat, weights=np.repeat(label, lengths), minlength=SLOTS)
    base = label.mean() if len(label) else 0.0
    surprise = np.abs(hits - total * base) / np.sqrt(total * base * (1 - base) + 1)
    best = np.argsort(-surprise, kind="stable")[:FEATURES]
    return np.sort(best[surprise[best] >= SURPRISE])


def _fit(rows: list[np.ndarray], earlier: np.ndarray, label: np.ndarray) -> Link:
    """Ridge-penalised logistic regression by Newton steps."""
    slots = _telling_slots(rows, label)
    x = np.hstack([_presence(rows, slots), earlier, np.ones((len(rows), 1))]).astype(np.float64)
    penalty = np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _probability(x @ weights)
        gradient = x.T @ (label - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return Link(slots, weights[:-1], float(weights[-1]))


def fit_chain(rows: list[np.ndarray], labels: np.ndarray) -> list[Link]:
    """One link per column of ``labels``, in order.

    Each later link is trained on what links fitted without a row's fold say of
    that row, so it sees the errors that the earlier ones make on new texts."""
    fold = np.arange(len(rows)) % FOLDS
    earlier = np.zeros((len(rows), 0))
    chain = []
    for label in labels.T:
        chain.append(_fit(rows, earlier, label))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            link = _fit([rows[i] for i in inside], earlier[inside], label[inside])
            unseen[outside] = link.log_odds(_presence([rows[i] for i in outside], link.slots), earlier[outside])
        earlier = np.hstack([earlier, np.clip(unseen, -30, 30)[:, None]])
    return chain


def chain_probabilities(chain: list[Link], rows: list[np.ndarray]) -> np.ndarray:
    """The probability of each category (column) for each row."""
    earlier = np.zeros((len(rows), 0))
    for link in chain:
        odds = link.log_odds(_presence(rows, link.slots), earlier)
        earlier = np.hstack([earlier, np.clip(odds, -30, 30)[:, None]])
    return _probability(earlier)


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], max_rows: int = 10_000) -> list[Link]:
    """A chain over ``categories``, fitted on a sample of at most ``max_rows``
    labelled documents.

    A category is a 0/1 expression over the columns of ``docs(doc_id, text,
    ...)`` and ``labels(doc_id, ...)``; null counts as 0."""
    flags = [F.coalesce(flag.cast("double"), F.lit(0.0)) for flag in categories.values()]
    sample = labelled_sample(docs, labels, max_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [feature_slots(text).astype(np.int32) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(slots, pa.list_(pa.int32()))], names=["doc_id", "labels", "slots"])

    table = sample.select(F.col("text").cast("string"), F.col("doc_id").cast("long").alias("doc_id"), F.array(*flags).alias("labels")).mapInArrow(
        describe, "doc_id long, labels array<double>, slots array<int>"
    ).toArrow().sort_by("doc_id")
    slots, known = table["slots"].combine_chunks(), np.array(table["labels"].to_pylist(), np.float64).reshape(len(table), len(categories))
    # views of one array, so that the driver holds the sample's features once
    rows = np.split(slots.flatten().to_numpy(), np.cumsum(slots.value_lengths().to_numpy())[:-1]) if len(table) else []
    chain = fit_chain(rows, known)
    del table, slots, rows
    pa.default_memory_pool().release_unused()
    return chain


def score_toxicity(docs: DataFrame, chain: list[Link], threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``toxicity`` (a probability per category, in order) and
    ``toxic``: whether the last category, which has heard all others, reaches
    ``threshold``.

    Columns of these names are replaced and all others kept.  Null and empty
    texts get the probability of a text without known features."""
    kept = [c for c in docs.columns if c not in ("toxicity", "toxic")]
    text_at = kept.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((0, len(chain)))
            texts = batch.column(text_at)
            for start in range(0, len(texts), 256):
                rows = [feature_slots(text.as_py()) for text in texts[start : start + 256]]
                found = np.vstack([found, chain_probabilities(chain, rows)])
            toxicity = pa.array(list(found), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, toxicity, pa.array(found[:, -1] >= threshold)], names=[*kept, "toxicity", "toxic"]
            )

    rows = docs.select(*[F.col(f"`{c}`").cast("string").alias(c) if c == "text" else F.col(f"`{c}`") for c in kept])
    schema = StructType([*rows.schema.fields, StructField("toxicity", ArrayType(DoubleType())), StructField("toxic", BooleanType())])
    return rows.mapInArrow(score, schema)
