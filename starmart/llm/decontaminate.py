"""Test questions and answers that occur inside training documents.

The texts of a benchmark are cut into windows of consecutive words. All
windows go into one Aho-Corasick automaton, which reads every document once,
whatever the number of windows. Offsets in the normalised text that it reads
are mapped back to words and characters of the original.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word characters are digits, letters and everything outside ASCII; A-Z is lower-cased.
_KEEP = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32
              for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Benchmark text that goes into one automaton. A window starts at every word, so
#: the automaton takes several hundred times as many bytes.
BLOCK_BYTES = 256 * 1024

RESULT = ("n_words long, n_hit long, items array<long>, contaminated boolean, "
          "passages array<struct<start:int,end:int>>")


def normalised(text: str | None) -> str:
    """Words between single spaces, one character for each UTF-8 byte."""
    words = (text or "").encode("utf-8", "replace").translate(_KEEP).split(b" ")
    return b" ".join([b"", *filter(None, words), b""]).decode("latin-1")


def _automaton(block: list[tuple[int, str]], window: int) -> ahocorasick.Automaton:
    found: dict[str, tuple[int, set[int]]] = {}
    for item, text in block:
        words = normalised(text).split()
        n = min(window, len(words))
        for k in range(len(words) - n + 1) if n else ():
            key = f" {' '.join(words[k:k + n])} "
            found.setdefault(key, (n, set()))[1].add(item)
    machine = ahocorasick.Automaton()
    for key, value in found.items():
        machine.add_word(key, value)
    machine.make_automaton()
    return machine


def _passages(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as code-point offsets of the original text."""
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": spans[a][0], "end": spans[b - 1][1]} for a, b in edges.reshape(-1, 2)]


def overlap(benchmark: DataFrame, *, window: int = 13, percent: int = 5,
            id_col: str = "item_id", text_col: str = "text") -> Callable[[Column], Column]:
    """A column function that tells how much of a text the benchmark holds.

    Its result is a struct: ``n_words``; ``n_hit``, the words inside an
    occurrence of a window; ``items``, the benchmark ids whose windows occur;
    ``contaminated``, true when ``n_hit`` is positive and at least ``percent``
    of ``n_words``; ``passages``, the hit runs as character offsets. A
    benchmark text with fewer words than ``window`` is one window, one without
    words has none. A null or empty document has no words. Items without an id
    are searched for and counted as hits, but not listed.

    The benchmark is read in blocks of ``BLOCK_BYTES``. Each has its own
    automaton, of which a task holds one at a time.
    """
    blocks: list[list[tuple[int, str]]] = [[]]
    size = 0
    for item, text in benchmark.select(F.col(id_col).cast("long"), text_col).toLocalIterator():
        size += len(text or "")
        if size > BLOCK_BYTES and blocks[-1]:
            blocks.append([])
            size = len(text or "")
        blocks[-1].append((item, text))
    shared = benchmark.sparkSession.sparkContext.broadcast(blocks)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parts = shared.value
        machine = _automaton(parts[0], window)
        for texts in batches:
            plain = [normalised(t) for t in texts]
            n_words = [max(p.count(" ") - 1, 0) for p in plain]
            hits: dict[int, np.ndarray] = {}
            items: dict[int, set[int]] = {}
            for k, part in enumerate(parts):
                if len(parts) > 1:
                    machine = _automaton(part, window)
                for row, p in enumerate(plain) if len(machine) else ():
                    ends = list(machine.iter(p))
                    if not ends:
                        continue
                    # number of the word that ends at each space
                    at = np.cumsum(np.frombuffer(p.encode("latin-1"), np.uint8) == 32) - 1
                    hit = hits.setdefault(row, np.zeros(n_words[row], bool))
                    for end, (n, ids) in ends:
                        hit[at[end] - n:at[end]] = True
                        items.setdefault(row, set()).update(i for i in ids if i is not None)
            n_hit = [int(hits[r].sum()) if r in hits else 0 for r in range(len(plain))]
            yield pd.DataFrame({
                "n_words": n_words, "n_hit": n_hit,
                "items": [sorted(items.get(r, ())) for r in range(len(plain))],
                "contaminated": [h > 0 and 100 * h >= percent * n for h, n in zip(n_hit, n_words)],
                "passages": [_passages(t, hits[r]) if r in hits else []
                             for r, t in enumerate(texts)]})

    return F.pandas_udf(scan, RESULT)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      **rule: int) -> DataFrame:
    """The rows of ``docs``, all columns, that are not contaminated."""
    return docs.where(~overlap(benchmark, **rule)(F.col(text_col)).getField("contaminated"))
