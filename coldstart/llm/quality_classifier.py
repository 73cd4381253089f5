"""Document quality by positive-unlabelled learning.

Only trusted good documents are marked; web text at large is unlabelled. A linear score is trained to minimise
the non-negative unbiased risk: the loss on positives weighted by the class prior, plus the loss of calling
unlabelled text bad after the positives' share of it is taken out, never below zero. The prior is estimated
from the same two samples: where a scorer ranks best, unlabelled text is nearly all good, so the prior is
the ratio of the two samples' shares there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.llm.arrays import map_texts, window_hashes, word_hashes, word_spans

# Byte classes whose neighbourhoods describe how a text is written, whatever its language.
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?",
            b"#*$%&|<>", b"'\"()[]{}-_/\\=+@~^`"]
_OTHER = len(_CLASSES)
_KIND = np.full(256, _OTHER, dtype=np.int64)
for _n, _bytes in enumerate(_CLASSES):
    _KIND[list(_bytes)] = _n
_SIDE = _OTHER + 1
FEATURES = _SIDE * _SIDE + 6


@dataclass(frozen=True)
class QualityParams:
    """``sample_documents`` bounds each of the two training samples, of positives and of unlabelled texts.

    The prior is the median over ``prior_splits`` halvings into rows to rank with and rows to count.
    """

    sample_documents: int = 8000
    prior_splits: int = 5
    epochs: int = 100
    batch: int = 256
    rate: float = 0.05
    decay: float = 3e-3
    seed: int = 11


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.spread, -8, 8)
        return _sigmoid(x @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(text: bytes | None) -> np.ndarray:
    """Shape of a whole text: shares of neighbouring byte classes, repetition of words and lines, lengths."""
    out = np.zeros(FEATURES, dtype=np.float32)
    if not text:
        return out
    data = np.frombuffer(text, dtype=np.uint8)
    kind = _KIND[data]
    out[:_SIDE * _SIDE] = np.sqrt(np.bincount(kind[:-1] * _SIDE + kind[1:], minlength=_SIDE * _SIDE) / len(data))
    starts, ends = word_spans(data)
    if len(starts):
        words = word_hashes(data, starts, ends)
        pairs = window_hashes(words, 2)
        lines = [x for x in text.split(b"\n") if x.strip()]
        out[-6:] = [np.log1p(len(words)), len(np.unique(words)) / len(words) ** 0.8, len(np.unique(pairs)) / len(pairs),
                    np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0, np.log1p(len(data) / len(words)),
                    len(set(lines)) / len(lines)]
    return out


def with_features(docs: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``features``, the 32-bit floats of ``features`` as bytes."""
    return map_texts(docs, "text", lambda texts: {"features": [features(t).tobytes() for t in texts]}, "features binary")


def train(rows: DataFrame, params: QualityParams = QualityParams()) -> QualityModel | None:
    """Fits a model on ``rows(key, features, positive)``; None without a positive or an unlabelled row.

    Rows with ``positive`` true are the trusted ones; all rows together are the unlabelled text. The samples
    are drawn by a hash of ``key``, about ``sample_documents`` each; rows without a key are drawn together.
    """
    counts = rows.agg(F.count("*"), F.count_if("positive")).first()
    if not counts[1]:
        return None
    draw = F.pmod(F.xxhash64(F.lit(params.seed), "key"), F.lit(1 << 30))
    sampled = lambda df, n: np.stack([np.frombuffer(r[1], dtype=np.float32) for r in sorted(
        df.where(draw <= int(min(1.0, params.sample_documents / n) * (1 << 30))).select("key", "features").collect(),
        key=lambda r: (r[0] is None, r[0] or 0, bytes(r[1])))] or [np.zeros(FEATURES, dtype=np.float32)])
    return fit(sampled(rows.where("positive"), counts[1]), sampled(rows, counts[0]), params)


def fit(positive: np.ndarray, unlabelled: np.ndarray, params: QualityParams = QualityParams()) -> QualityModel:
    """The model of two samples of feature rows."""
    centre, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (np.clip((x - centre) / spread, -8, 8) for x in (positive, unlabelled))
    rng, priors = np.random.default_rng(params.seed), []
    for _ in range(params.prior_splits if min(len(p), len(u)) >= 100 else 0):
        p, u = rng.permutation(p), rng.permutation(u)
        half_p, half_u = len(p) // 2, len(u) // 2
        ranker = _descend(p[:half_p], u[:half_u], 0.5, params)
        priors.append(_estimate_prior(*(x @ ranker[0] + ranker[1] for x in (p[half_p:], u[half_u:]))))
    prior = float(np.median(priors)) if priors else 0.5
    weights, bias = _descend(p, u, prior, params)
    return QualityModel(centre, spread, weights, bias, prior)


def _estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Least ratio of the shares above a score, over scores that enough positives exceed for a sure ratio."""
    cuts = np.quantile(positive, np.linspace(0.0, 0.9, 91))
    above_p = np.array([(positive >= c).mean() for c in cuts])
    above_u = np.array([(unlabelled >= c).mean() for c in cuts])
    slack = np.sqrt(np.log(20) / 2) * (len(positive) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.95))


def _descend(p: np.ndarray, u: np.ndarray, prior: float, params: QualityParams) -> tuple[np.ndarray, float]:
    """Adam steps on the non-negative risk with the sigmoid loss."""
    rng = np.random.default_rng(params.seed)
    w = np.zeros(p.shape[1] + 1)
    first, second, step = np.zeros_like(w), np.zeros_like(w), 0
    p, u = (np.hstack([x, np.ones((len(x), 1))]).astype(np.float64) for x in (p, u))
    for _ in range(params.epochs):
        order = rng.permutation(len(u))
        for at in range(0, len(u), params.batch):
            some_u, some_p = u[order[at:at + params.batch]], p[rng.integers(0, len(p), params.batch)]
            s_p, s_u = _sigmoid(some_p @ w), _sigmoid(some_u @ w)
            rise_p = some_p.T @ (s_p * (1 - s_p)) / len(some_p)
            rise_u = some_u.T @ (s_u * (1 - s_u)) / len(some_u)
            negative_risk = s_u.mean() - prior * s_p.mean()
            if negative_risk >= 0:
                slope = -prior * rise_p + rise_u - prior * rise_p
            else:
                slope = prior * rise_p - rise_u
            slope[:-1] += params.decay * w[:-1]
            step += 1
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            w -= params.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def score(rows: DataFrame, model: QualityModel | None) -> DataFrame:
    """Replaces ``features`` by ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    Without a model every score is 0.5. Other columns are kept as they are.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batch: list[bytes | None]) -> dict[str, list]:
        if shared.value is None:
            return {"score": [0.5] * len(batch), "predicted": [1] * len(batch)}
        x = np.frombuffer(b"".join(batch), dtype=np.float32).reshape(len(batch), FEATURES)
        values = shared.value.score(x).astype(float)
        return {"score": values.tolist(), "predicted": (values >= 0.5).astype(int).tolist()}

    return map_texts(rows, "features", run, "score double, predicted int", rows=4096)
