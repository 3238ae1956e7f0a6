"""A quality classifier whose every decision can be read from small tables.

The model is a generalised additive model with pairwise interactions. It is
trained by cyclic boosting: shallow trees are fitted to one feature after the
other, again and again, and their values add up to one lookup table for each
feature; then the same is done for the feature pairs that explain most of
what is left. A score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.labelled import training_rows

FEATURES = ("bytes", "words", "word_bytes", "upper", "lower", "digit", "space", "line", "stop",
            "comma", "mark", "bar", "symbol", "wide", "distinct", "pairs", "repeats", "plain")

BINS, GRID, RATE = 48, 12, 0.2


def _members(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57),
    _members(" \t"), _members("\n\r"), _members("."), _members(",;:"), _members("!?"), _members("|"),
    _members("#$%&*+/<=>@[]^_{}~\\`"), _BYTES > 127]).astype(np.float64).T


def text_features(texts: pd.Series) -> np.ndarray:
    """One row of ``FEATURES`` for each whole text; null counts as empty."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        if not raw:
            continue
        shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / len(raw)
        words = raw.split()
        n = max(len(words), 1)
        follows = list(zip(words, words[1:]))
        out[row] = [np.log1p(len(raw)), np.log1p(len(words)), len(raw) / n, *shares,
                    len(set(words)) / n, len(set(follows)) / max(len(follows), 1),
                    sum(a == b for a, b in follows) / n, sum(w.isalpha() for w in words) / n]
    return out


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of summed gradients."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g ** 2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Values of a tree of ``depth`` over the bins of one feature."""
    gain, at = _cut(g, h)
    if not depth or not at or gain <= g.sum() ** 2 / (h.sum() + 1) + 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four: its gain and its values."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def parts(c: np.ndarray) -> list[np.ndarray]:
        a, top, side = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return [a, top - a, side - a, c[-1, -1] - top - side + a]

    pairs = list(zip(parts(cg), parts(ch)))
    gain = sum(x ** 2 / (y + 1) for x, y in pairs)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    v = [float(x[i, j] / (y[i, j] + 1)) for x, y in pairs]
    out = np.empty(g.shape)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = v
    return float(gain[i, j]), out


@dataclass
class AdditiveModel:
    """Bin edges, one table for each feature and one for each chosen pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)])

    def predict(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        z = self.base + sum(t[k] for t, k in zip(self.tables, b))
        for (i, j), t in self.pairs.items():
            z = z + t[b[i] * GRID // BINS, b[j] * GRID // BINS]
        return 1 / (1 + np.exp(-z))


def train(x: np.ndarray, y: np.ndarray, *, rounds: int = 120, n_pairs: int = 8) -> AdditiveModel:
    """Fit to features and 0/1 labels. One class, or no rows, gives a constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(y) else np.empty(0)
             for c in x.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(BINS) for _ in edges], {})
    if not 0 < y.sum() < len(y):
        return model
    b = model.bins(x)
    z = np.full(len(y), model.base)

    def step(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            grown = RATE * _tree(*step(b[k], BINS), depth=2)
            table += grown
            z += grown[b[k]]
    coarse = b * GRID // BINS
    cells = {(i, j): coarse[i] * GRID + coarse[j] for i, j in combinations(range(len(b)), 2)}
    grid = lambda cell: [v.reshape(GRID, GRID) for v in step(cell, GRID * GRID)]
    best = sorted(cells, key=lambda p: -_quarters(*grid(cells[p]))[0])[:n_pairs]
    model.pairs = {p: np.zeros((GRID, GRID)) for p in best}
    for _ in range(rounds // 2):
        for p, table in model.pairs.items():
            grown = RATE * _quarters(*grid(cells[p]))[1]
            table += grown
            z += grown.ravel()[cells[p]]
    return model


def quality_model(docs: DataFrame, labels: DataFrame, *, folds: int = 5, held_out: int = 0,
                  max_rows: int = 20_000) -> AdditiveModel:
    """Learn ``labels.quality`` from a bounded sample of ``max_rows`` labelled documents."""
    rows = training_rows(docs, labels, "quality", folds=folds, held_out=held_out, max_rows=max_rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(text_features(batch["text"])), "y": batch["label"]})

    got = rows.mapInPandas(features, "x array<double>, y int").toPandas()
    x = np.stack(got["x"]) if len(got) else np.empty((0, len(FEATURES)))
    order = np.lexsort(x.T)  # the same model whatever order the rows came in
    return train(x[order], got["y"].to_numpy(float)[order])


def quality_score(model: AdditiveModel) -> Callable[[Column], Column]:
    """A column function: how likely a text is of good quality, 0 to 1."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.predict(text_features(texts)))

    return F.pandas_udf(score, "double")
