"""Text quality, scored by a factorisation machine."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.samples import labelled_sample

ship_by_value(__name__)

_WORD = re.compile(r"\w+")
#: Slots of hashed words, factors of an interaction, passes over the sample, step size and penalty.
SLOTS, FACTORS, EPOCHS, STEP, PENALTY = 1 << 14, 8, 12, 0.1, 1e-4
#: Structure statistics and metadata, see :func:`structure`.
STATISTICS = 14


#: The kind of each ASCII character: space, digit, capital, small letter, sign; then any other character.
_KINDS = np.array([0 if chr(c).isspace() else 1 if chr(c).isdigit() else 2 if chr(c).isupper() else 3 if chr(c).islower() else 4 for c in range(128)] + [5])


def structure(text: str, declared_length: int | None) -> list[float]:
    """Statistics of the form of ``text``, and how its recorded length (metadata) fits it."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    _, digits, capitals, small, signs, others = np.bincount(_KINDS[np.minimum(codes, 128)], minlength=6).tolist()
    tokens, lines = text.split(), text.split("\n")
    size, count, letters = max(len(text), 1), max(len(tokens), 1), max(capitals + small + others, 1)
    seen = Counter(tokens)
    return [
        np.log1p(len(text)),
        np.log1p(len(tokens)),
        letters / size,
        capitals / letters,
        digits / size,
        signs / size,
        others / letters,
        len(seen) / count,
        max(seen.values(), default=0) / count,
        np.log1p(size / count),
        np.log1p(len(tokens) / len(lines)),
        len(set(lines)) / len(lines),
        sum(1 for token in seen if not token[-1].isalnum()) / max(len(seen), 1),
        0.0 if declared_length is None else float(np.log1p(abs(declared_length - len(text)))),
    ]


def word_slots(text: str) -> np.ndarray:
    words = set(_WORD.findall(text.lower()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).astype(np.int64) & (SLOTS - 1)


@dataclass
class FactorisationMachine:
    """``bias + w.x + sum over pairs of <v_i, v_j> x_i x_j``: inputs are the
    present words, each worth one over the root of their number, and the
    standardised statistics."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def inputs(self, slots: np.ndarray, statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = np.clip((statistics - self.mean) / self.spread, -5, 5)
        at = np.concatenate([slots, SLOTS + np.arange(STATISTICS)])
        return at, np.concatenate([np.full(len(slots), 1 / np.sqrt(max(len(slots), 1))), scaled])

    def log_odds(self, at: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray]:
        """All pairwise terms in linear time: half of the squared sum less the
        sum of squares, per factor.  Also returns the sums."""
        terms = self.factors[at] * x[:, None]
        sums = terms.sum(axis=0)
        return self.bias + self.weights[at] @ x + 0.5 * float(sums @ sums - (terms * terms).sum()), sums


def fit_machine(slots: list[np.ndarray], statistics: np.ndarray, label: np.ndarray) -> FactorisationMachine:
    """Fitted by stochastic gradient steps of adaptive size (Adagrad)."""
    generator = np.random.default_rng(11)
    size = SLOTS + STATISTICS
    spread = statistics.std(axis=0) if len(statistics) else np.zeros(STATISTICS)
    mean = statistics.mean(axis=0) if len(statistics) else np.zeros(STATISTICS)
    machine = FactorisationMachine(0.0, np.zeros(size), generator.normal(0, 0.01, (size, FACTORS)), mean, np.where(spread > 1e-9, spread, 1.0))
    rows = [machine.inputs(own, numbers) for own, numbers in zip(slots, statistics)]
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2), 1e-2
    for _ in range(EPOCHS):
        for row in generator.permutation(len(rows)):
            at, x = rows[row]
            odds, sums = machine.log_odds(at, x)
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label[row]
            own = machine.factors[at]
            for_w = error * x + PENALTY * machine.weights[at]
            for_v = error * (x[:, None] * sums - own * (x * x)[:, None]) + PENALTY * own
            seen_w[at] += for_w * for_w
            seen_v[at] += for_v * for_v
            seen_b += error * error
            machine.weights[at] -= STEP * for_w / np.sqrt(seen_w[at])
            machine.factors[at] = own - STEP * for_v / np.sqrt(seen_v[at])
            machine.bias -= STEP * error / np.sqrt(seen_b)
    return machine


def _inputs(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_chars`` of ``docs``; a missing ``n_chars`` is null."""
    declared = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), declared.alias("n_chars"))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> FactorisationMachine:
    """A machine fitted on at most ``max_rows`` rows of ``labels(doc_id, quality)``
    and their ``docs(doc_id, text, n_chars)``; null labels are left out."""
    sample = labelled_sample(_inputs(docs), labels.where("quality is not null").select("doc_id", "quality"), max_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(2).to_pylist()]
            slots = pa.array([word_slots(text) for text in texts], pa.list_(pa.int64()))
            statistics = [structure(text, declared) for text, declared in zip(texts, batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), slots, pa.array(statistics, pa.list_(pa.float64()))],
                names=["doc_id", "quality", "slots", "statistics"],
            )

    table = (
        sample.select("doc_id", F.col("quality").cast("double").alias("quality"), "text", "n_chars")
        .mapInArrow(describe, "doc_id long, quality double, slots array<long>, statistics array<double>")
        .toArrow()
        .sort_by("doc_id")
    )
    slots = [np.asarray(own.values) for own in table["slots"]]
    statistics = np.array(table["statistics"].to_pylist(), np.float64).reshape(len(slots), STATISTICS)
    return fit_machine(slots, statistics, np.asarray(table["quality"]))


def score_quality(docs: DataFrame, machine: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and ``predicted``
    (1 from ``threshold`` on) for each row of ``docs(doc_id, text, n_chars)``.

    Whole texts are scored, and only they and ``n_chars`` count.  Null texts
    count as empty; other columns are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.zeros(batch.num_rows)
            for row, (text, declared) in enumerate(zip(batch.column(1), batch.column(2))):
                text = text.as_py() or ""
                inputs = machine.inputs(word_slots(text), np.array(structure(text, declared.as_py())))
                odds[row] = machine.log_odds(*inputs)[0]
            scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"]
            )

    return _inputs(docs).mapInArrow(score, "doc_id long, score double, predicted int")
