"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (runs of three and of four bytes of the lower-cased
text, spaces included); a linear softmax on that average names the language. Both are trained together by
stochastic gradient descent. Since the classifier is linear, embeddings and weights fold into one table of a
score per subword and language, so that labelling a text is one look-up per subword.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldstart.llm.arrays import map_texts

UNDETERMINED = "und"
BUCKETS = 1 << 16
_WORD_CHARACTER = re.compile(r"[^\W\d_]")  # letters, and numerals such as fractions


@dataclass(frozen=True)
class LanguageParams:
    """``sample_documents`` bounds the training sample, of which every language has ``least_of_each`` texts, or all its
    texts if it has fewer.

    Training passes ``epochs`` times over the sample, and more often over a small one until ``least_steps``.
    ``reject_share`` of the rightly labelled calibration texts may fall below the confidence at which a
    label is accepted.
    """

    sample_documents: int = 2000
    least_of_each: int = 100
    dimensions: int = 16
    epochs: int = 6
    least_steps: int = 600
    batch: int = 32
    rate: float = 5.0
    reject_share: float = 0.001
    seed: int = 7


@dataclass(frozen=True)
class LanguageModel:
    """``scores[subword, language]``, the calibrated ``temperature`` and the least accepted confidence."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, mean_scores: np.ndarray) -> np.ndarray:
        return _softmax((mean_scores + self.bias) / self.temperature)


def subwords(text: bytes) -> np.ndarray:
    """Hashed subwords of a whole lower-cased text, edges marked by spaces."""
    data = np.frombuffer(b" " + text + b" ", dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, dtype=np.uint32)
    three = data[:-2] + (data[1:-1] << np.uint32(8)) + (data[2:] << np.uint32(16))
    four = three[:-1] + (data[3:] << np.uint32(24))
    both = np.concatenate([three * np.uint32(2654435761), four * np.uint32(2246822519)])
    return both >> np.uint32(16)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _WORD_CHARACTER.finditer(text))


def _lowered(text: bytes | None) -> str:
    return text.decode("utf-8", "replace").lower() if text else ""


def train(docs: DataFrame, params: LanguageParams = LanguageParams()) -> LanguageModel | None:
    """Fits a model on ``docs(doc_id, text, lang)``; None if no text has a language.

    The sample is drawn by a hash of ``doc_id``, for each language at the rate that its share and the least number of
    its texts ask for. Sampled texts are learnt whole.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    whole = 1 << 30
    rate = params.sample_documents / sum(counts.values())
    limits = [F.lit(v) for lang, n in counts.items() for v in (lang, int(min(1.0, max(rate, params.least_of_each / n)) * whole) + 1)]
    draw = F.pmod(F.xxhash64(F.lit(params.seed), "doc_id"), F.lit(whole))

    def drawn(texts: list[bytes | None]) -> dict[str, list]:
        found = {"ids": [], "times": []}
        for low in map(_lowered, texts):
            ids, times = np.unique(subwords(low.encode()) if has_letter(low) else np.empty(0, dtype=np.uint32), return_counts=True)
            found["ids"].append(ids.astype(np.int32)), found["times"].append(times.astype(np.int32))
        return found

    sample = map_texts(labelled.where(draw < F.element_at(F.create_map(*limits), F.col("lang"))).drop("doc_id"), "text", drawn,
                       "ids array<int>, times array<int>")
    # The bounded sample comes in a fixed order and as arrays, not as lists of single numbers.
    rows = sample.where("size(ids) > 0").repartition(1).sortWithinPartitions("lang", "ids", "times").toArrow()
    if not rows.num_rows:
        return None
    named = rows.column("lang").to_pylist()
    languages = sorted(set(named))
    ids, times = ([v.values.to_numpy() for v in rows.column(c)] for c in ("ids", "times"))
    texts = [(i, t.astype(np.float32) / int(t.sum())) for i, t in zip(ids, times)]
    return _fit(texts, np.array([languages.index(lang) for lang in named]), languages, params)


def _means(table: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The average row of ``table`` over the subwords of each text, given as ``(subwords, shares)``."""
    return np.stack([shares @ table[ids] for ids, shares in texts])


def _fit(texts: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, languages: list[str], params: LanguageParams) -> LanguageModel:
    rng = np.random.default_rng(params.seed)
    order = rng.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5:]
    embedding = rng.uniform(-1, 1, (BUCKETS, params.dimensions)).astype(np.float32) / params.dimensions
    weights = np.zeros((params.dimensions, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    each = -(-len(used) // params.batch)
    epochs = max(params.epochs, -(-params.least_steps // each))
    steps, step = epochs * each, 0
    for _ in range(epochs):
        rng.shuffle(used)
        for at in range(0, len(used), params.batch):
            rate = params.rate * (1 - step / steps)
            step += 1
            some, target = [texts[i] for i in used[at:at + params.batch]], y[used[at:at + params.batch]]
            mean = _means(embedding, some)
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(target)), target] -= 1
            pull = (error @ weights.T) * rate
            weights -= rate * mean.T @ error / len(target)
            bias -= rate * error.mean(axis=0)
            for (ids, shares), own in zip(some, pull):  # a text has each subword once
                embedding[ids] -= np.outer(shares, own)
    scores = embedding @ weights
    check = held if len(held) else used
    logits = _means(scores, [texts[i] for i in check]) + bias
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(check)), y[check]] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.5, 10, 40), key=loss))
    sure = _softmax(logits / temperature)
    right = sure.max(axis=1)[sure.argmax(axis=1) == y[check]]
    threshold = float(min(0.5, np.quantile(right, params.reject_share))) if len(right) else 0.0
    return LanguageModel(languages, scores.astype(np.float32), bias, temperature, threshold)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Replaces ``text`` by ``lang_pred``, ``score`` and ``accepted``.

    ``score`` is the calibrated probability of the label. A null text, a text without a letter, or any text
    when there is no model, is ``und`` with score 0 and not accepted. Other columns are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: list[bytes | None]) -> dict[str, list]:
        known = shared.value
        names, scores, accepted = [], [], []
        for text in texts:
            low = _lowered(text)
            if known is None or not has_letter(low):
                names.append(UNDETERMINED), scores.append(0.0), accepted.append(False)
                continue
            ids = subwords(low.encode())
            p = known.probabilities(known.scores[ids].mean(axis=0, dtype=np.float64))
            names.append(known.languages[int(p.argmax())]), scores.append(float(p.max()))
            accepted.append(float(p.max()) >= known.threshold)
        return {"lang_pred": names, "score": scores, "accepted": accepted}

    return map_texts(docs, "text", label, "lang_pred string, score double, accepted boolean")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for the rows kept from training: those whose id, as text, has this remainder of its CRC-32."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)) == fold, F.lit(False))
