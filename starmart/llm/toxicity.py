"""Find toxic texts by a learned lexicon, misspellings included.

Terms are learned from labelled documents: words, and beginnings of words,
that toxic documents hold and others don't, or that toxic documents use much
more often. The latter count only where they make up a share of the words.
Terms form a trie. A Levenshtein automaton runs over it, so one pass over the
letters of a word tells whether it is a term or one edit away, unless it is an
ordinary word of its own. What surrounds a term then decides how much it
counts: less in a quotation or after a word of reporting.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.labelled import training_rows
from starmart.llm.scratch import Scratch

WORD = re.compile(r"\w+")
TOKEN = re.compile(r'\w+|["“”„«»]')
#: Words that announce what somebody else said, in four languages.
REPORTING = frozenset(
    "said says called wrote writes quoted quote word term insult "
    "sagte schrieb nannte wort zitat dit écrit appelé mot citation "
    "dijo escribió llamó palabra cita".split())
#: Words on each side that make the context, and the weight of a quoted term.
CONTEXT, QUOTED = 8, 0.25
#: Beginnings of words that are counted, and the shortest term that may be misspelled.
SHORTEST, LONGEST, FUZZY = 3, 8, 5
#: Shares of a text's words from which a term can count; 0 is a single occurrence.
SHARES = (0.0, 1 / 128, 1 / 90, 1 / 64, 1 / 32)


class Matcher:
    """The lexicon's trie and a Levenshtein automaton, stepped through together.

    A state is a set of (trie node, edits so far); states and their
    transitions are made when first needed. A term ending in ``*`` stands for
    all words that begin so. An edit in such a beginning must come before its
    last letter: after ``idiot*``, "idyots" is a misspelling, "idiom" is not.
    ``terms`` can map each term to the share of words from which it counts.
    ``ordinary`` words and longer forms of them are never taken for misspelled ones.
    """

    def __init__(self, terms: Iterable[str], ordinary: Iterable[str] = ()) -> None:
        self.ordinary = frozenset(ordinary)
        self.children: list[dict[str, int]] = [{}]
        self.edits: dict[int, int] = {}  # allowed at the end of a term
        self.stems: dict[int, int] = {}  # allowed before the last letter of a stem
        self.shares: dict[int, float] = {}  # of terms by node, of stems by -1 - node
        for term in terms:
            node, stem = 0, term.removesuffix("*")
            for c in stem:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            (self.edits if stem == term else self.stems)[node] = int(len(stem) >= FUZZY)
            self.shares[node if stem == term else -1 - node] = terms[term] if isinstance(terms, Mapping) else 0.0
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.ends: list[float] = []
        self.needs: list[float] = []
        self.start = self._number({(0, 0)})
        self.heads: dict[str, bool] = {}

    def _number(self, state: set[tuple[int, int]]) -> int:
        # a letter left out
        state = state | {(child, 1) for node, e in state if node >= 0 and not e
                         for child in self.children[node].values()}
        # of the stems passed, the best one is enough; nothing is better than an exact one that always counts
        passed = min(((e, self.shares[node], node) for node, e in state if node < 0), default=None)
        if passed:
            best = {(passed[2], passed[0])}
            state = best if passed[:2] == (0, 0) else best | {x for x in state if x[0] >= 0}
        key = frozenset(state)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            found = min(((e, self.shares[node]) for node, e in key if node < 0 or e <= self.edits.get(node, -1)),
                        default=None)
            self.ends.append(0.0 if found is None else 0.5 if found[0] else 1.0)
            self.needs.append(found[1] if found else 0.0)
        return self.numbers[key]

    def _step(self, state: int, c: str) -> int:
        got: set[tuple[int, int]] = set()
        for node, e in self.states[state]:
            if node < 0:
                got.add((node, e))
                continue
            if c in self.children[node]:
                child = self.children[node][c]
                got.add((child, e))
                if e <= self.stems.get(child, -1):
                    got.add((-1 - child, e))
            if not e:  # another letter, or one too many
                got.update((child, 1) for child in self.children[node].values())
                got.add((node, 1))
        self.steps[state][c] = out = self._number(got)
        return out

    def _run(self, text: str) -> int:
        state = self.start
        for c in text:
            state = self.steps[state].get(c, -1) if c in self.steps[state] else self._step(state, c)
            if not self.states[state]:
                break
        return state

    def match(self, word: str) -> float:
        """1 for a term, 0.5 for a misspelled one, else 0."""
        head = word[:4]
        alive = self.heads.get(head)
        if alive is None:
            if len(self.heads) > 1_000_000:
                self.heads.clear()
            alive = self.heads[head] = bool(self.states[self._run(head)])
        kind = self.ends[self._run(word)] if alive else 0.0
        if 0 < kind < 1 and any(word[:k] in self.ordinary for k in range(min(FUZZY, len(word)), len(word) + 1)):
            return 0.0
        return kind

    def least_share(self, word: str) -> float:
        """Share of a text's words from which the term that ``word`` matches counts."""
        return self.needs[self._run(word)]


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and other documents that hold each word ($ at its end) or beginning.

    ``level`` is the place in ``SHARES`` that its share of the words reaches.
    """
    found: dict[tuple[int, int], Counter] = {(y, k): Counter() for y in (0, 1) for k in range(len(SHARES))}
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            words = Counter(WORD.findall(text.lower()))
            total = words.total()
            parts: dict[str, int] = {w + "$": n for w, n in words.items()}
            for w, n in words.items():
                for k in range(SHORTEST, min(len(w), LONGEST) + 1):
                    parts[w[:k]] = parts.get(w[:k], 0) + n
            levels = {n: found[label, bisect_right(SHARES, n / total) - 1] for n in set(parts.values())}
            for part, n in parts.items():
                levels[n][part] += 1
    for (label, level), counts in found.items():
        column, other = ("toxic", "other") if label else ("other", "toxic")
        items = iter(counts.items())
        while part := list(islice(items, 50_000)):
            names, numbers = zip(*part)
            yield pd.DataFrame({"part": names, "level": level, column: numbers, other: 0})


def pick_terms(parts: dict[str, int]) -> list[str]:
    """Terms out of telling parts of words and the toxic documents of each.

    From each shortest part, follow the letters as long as one continuation
    holds nearly all its documents. Where words fork, the part is a stem.
    """
    above = lambda p: p[:-1] if len(p) <= LONGEST + 1 or not p.endswith("$") else p[:LONGEST]
    below: dict[str, list[str]] = {}
    for p in parts:
        below.setdefault(above(p), []).append(p)
    terms = []
    for p in parts:
        if above(p) in parts:
            continue
        while True:
            most = max(below.get(p, ()), key=parts.__getitem__, default=None)
            if most is None or parts[most] < 0.9 * parts[p]:
                break
            p = most
        terms.append(p[:-1] if p.endswith("$") else p + "*")
    return sorted(terms)


def learn_terms(rows: DataFrame) -> dict[str, float]:
    """Terms that labelled rows (``text``, ``label``) tell toxic texts by.

    A part of a word counts if 95% of its documents are toxic, and if so many
    would not be by chance among a million parts. Where other documents hold
    it too, only those are taken in which it makes up a share of the words.
    Returns the smallest such share for each term.
    """
    n, toxic = rows.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == n:
        return {}
    least = max(math.ceil(math.log(1e8) / math.log(n / toxic)), toxic // 200)
    reach = lambda c, k: F.sum(F.when(F.col("level") >= k, F.col(c)).otherwise(0))
    levels = range(len(SHARES))
    telling = lambda k: (F.col(f"toxic{k}") >= least) & (F.col(f"other{k}") <= 0.05 * F.col(f"toxic{k}"))
    found = (rows.mapInPandas(_counts, "part string, level int, toxic long, other long")
             .groupBy("part").agg(*[reach(c, k).alias(f"{c}{k}") for c in ("toxic", "other") for k in levels])
             .select("part", *[F.when(telling(k), F.col(f"toxic{k}")).alias(f"t{k}") for k in levels])
             .where(F.coalesce(*[f"t{k}" for k in levels]).isNotNull()).collect())
    terms: dict[str, float] = {}
    for k, share in enumerate(SHARES):
        for term in pick_terms({r["part"]: r[f"t{k}"] for r in found if r[f"t{k}"]}):
            terms.setdefault(term, share)
    return terms


def ordinary_words(rows: DataFrame, terms: dict[str, float]) -> list[str]:
    """Words one edit away from a term that are not found in toxic texts for the most part."""
    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(terms)
        for batch in batches:
            found = [(w, y) for text, y in zip(batch["text"], batch["label"])
                     for w in set(WORD.findall(text.lower())) if matcher.match(w) == 0.5]
            yield pd.DataFrame(found, columns=["word", "label"])

    found = rows.mapInPandas(close, "word string, label int").groupBy("word").agg(F.avg("label").alias("toxic"))
    return [r["word"] for r in found.where("toxic <= 0.5").collect()]


def text_evidence(text: str, matcher: Matcher) -> list[float]:
    """Weight of the terms in a text, misspelled ones included, and their share of its words."""
    low = text.lower()
    words = WORD.findall(low)
    match = matcher.match
    found = {w: matcher.least_share(w) for w in set(words) if match(w)}
    if any(found.values()):
        # a term counts if it makes up its share, together with terms that need less
        needs = [found[w] for w in words if w in found]
        enough = {s for s in set(needs) if sum(x <= s for x in needs) >= s * len(words)}
        found = {w: s for w, s in found.items() if s in enough}
    if not found:
        return [0.0, 0.0]
    tokens = TOKEN.findall(low)
    total = 0.0
    for k, token in enumerate(tokens):
        if token in found:
            before, after = tokens[max(0, k - CONTEXT):k], tokens[k + 1:k + 1 + CONTEXT]
            marks = sum(not t[0].isalnum() and t != "_" for t in before)
            quoted = marks % 2 and any(not t[0].isalnum() for t in after)
            weight = QUOTED if quoted or not REPORTING.isdisjoint(before) else 1.0
            total += weight
    return [min(total, 3.0), min(10 * total / len(words), 1.0)]


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    ordinary: list[str]
    weights: np.ndarray

    def predict(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + evidence @ self.weights[1:])))


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, none of them negative but the first."""
    x = np.column_stack([np.ones(len(x)), x])
    share = (y.sum() + 0.5) / (len(y) + 1)
    w = np.array([math.log(share / (1 - share)), *np.zeros(x.shape[1] - 1)])
    for _ in range(30 if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-x @ w))
        penalty = np.diag([1e-6, *[0.1] * (len(w) - 1)])
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        w = w + np.clip(np.linalg.solve(curve, x.T @ (y - p) - penalty @ w), -2, 2)
        w[1:] = np.maximum(w[1:], 0)
    return w


def toxicity_model(docs: DataFrame, labels: DataFrame, *, folds: int = 4, held_out: int = 2,
                   max_rows: int = 20_000) -> ToxicityModel:
    """Learn ``labels.toxic`` from a bounded sample of ``max_rows`` labelled documents."""
    scratch = Scratch(docs.sparkSession, "toxicity")
    rows = scratch.keep(training_rows(docs, labels, "toxic", folds=folds, held_out=held_out,
                                      max_rows=max_rows), "rows")
    terms = learn_terms(rows)
    ordinary = ordinary_words(rows, terms) if terms else []

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(terms, ordinary)
        for batch in batches:
            yield pd.DataFrame({"x": [text_evidence(t, matcher) for t in batch["text"]], "y": batch["label"]})

    got = rows.mapInPandas(evidence, "x array<double>, y int").toPandas()
    scratch.drop("rows")
    x = np.stack(got["x"]) if len(got) else np.empty((0, 2))
    return ToxicityModel(terms, ordinary, fit(x, got["y"].to_numpy(float)))


def toxicity_score(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: how likely a text is toxic, 0 to 1; null counts as empty."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(model.terms, model.ordinary)
        for texts in batches:
            x = np.array([text_evidence(t or "", matcher) for t in texts]).reshape(-1, 2)
            yield pd.Series(model.predict(x))

    return F.pandas_udf(score, "double")
