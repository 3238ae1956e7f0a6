"""Token ids of many texts at once, by the tokenizers library.

The split pattern of byte-level tokenizers never joins text across certain
places, such as from a letter to a comma, or before a space that a word
follows. Texts are cut there, all of a batch together, and each distinct piece
is encoded once; pieces that a worker met before keep their ids.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Classes of bytes. Text is cut between the first three and beside single breaks.
LETTER, DIGIT, MARK, SPACE, BREAK, OTHER = range(6)
_CLASS = np.full(256, OTHER, np.uint8)
for _b in range(33, 127):
    _CLASS[_b] = LETTER if chr(_b).isalpha() else DIGIT if chr(_b).isdigit() else MARK
_CLASS[ord("'")] = OTHER  # it can belong to the letters after it
_CLASS[ord(" ")] = SPACE
_CLASS[9:14] = BREAK


def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Byte offsets where pieces begin, and the end."""
    kind = _CLASS[data]
    # two-byte letters, U+00C0 to U+017F without the signs for times and divided by
    lead = np.flatnonzero((data >= 0xC3) & (data <= 0xC5))
    lead = lead[(data[lead] != 0xC3) | ~np.isin(data[lead + 1], (0x97, 0xB7))]
    kind[lead] = kind[lead + 1] = LETTER
    solid = kind <= MARK
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = solid[1:] & solid[:-1] & (kind[1:] != kind[:-1])
    cut[:-2] |= (kind[:-1] == SPACE) & (solid[1:] | (data[1:] == ord("'")))
    alone = np.flatnonzero((kind[1:-1] == BREAK) & solid[:-2] & solid[2:]) + 1
    cut[alone] = cut[alone + 1] = True
    cut[starts] = cut[-1] = True
    return np.flatnonzero(cut)


class Encoder:
    """A tokenizer that remembers about ``KEPT`` pieces and cuts ``STEP`` bytes of text at a time.

    With ``special_as_text``, the strings of special tokens in a text are
    ordinary text; without, they become those tokens, as the library does by
    default. ``definition`` is the content of a tokenizer file. One that is not
    byte-level with the usual split pattern encodes whole texts.
    """

    KEPT = 600_000
    STEP = 4 << 20

    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_as_text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [] if special_as_text else [
            t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.newline = self._whole(["\n"])[0]
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and parts.get("normalizer") is None
                         and not parts["model"].get("dropout") and len(self.newline) == 1)
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        plain, odd = [], []
        for p in pieces:
            word = p[1:] if p[0] == " " else p
            (plain if word.split() == [word] else odd).append(p)
        if plain:  # one call for all of them: a line break is always a token of its own here
            ids = self._whole(["\n".join([*plain, ""])])[0]
            ends = np.flatnonzero(ids == self.newline[0])
            for p, a, b in zip(plain, [0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True):
                self.known[p] = ids[a:b].tobytes()
        self.known.update(zip(odd, (ids.tobytes() for ids in self._whole(odd))))

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of every text; a null one is empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not self.by_piece:
            return self._whole(texts.to_pylist())
        step = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // self.STEP
        edges = [*np.flatnonzero(np.diff(step, prepend=-1)).tolist(), len(texts)]
        return [ids for a, b in zip(edges, edges[1:]) for ids in self._by_piece(texts.slice(a, b - a))]

    def _by_piece(self, texts: pa.StringArray) -> list[np.ndarray]:
        _, offsets, raw = texts.buffers()
        at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        if at[0] == at[-1]:
            return [np.empty(0, self.dtype)] * len(texts)
        data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]]
        at = at - at[0]
        cuts = _cuts(data, at[at < len(data)]).astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > self.KEPT:
            self.known.clear()
        self._learn([p for p in distinct if p not in self.known])
        coded = [self.known[p] for p in distinct]
        pool = np.frombuffer(b"".join(coded), self.dtype)
        length = np.fromiter(map(len, coded), np.int64, len(coded)) // self.dtype.itemsize
        first = np.cumsum(length) - length
        which = pieces.indices.to_numpy()
        ends = np.cumsum(length[which])
        ids = pool[np.arange(ends[-1]) + np.repeat(first[which] - ends + length[which], length[which])]
        edges = np.concatenate([[0], ends])[np.searchsorted(cuts, at)]
        out = [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]
        for token in self.special:
            rows = np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False))
            for row, whole in zip(rows, self._whole([texts[int(r)].as_py() for r in rows])):
                out[row] = whole
        return out


@lru_cache(maxsize=1)
def encoder_of(definition: str, special_as_text: bool = False) -> Encoder:
    """The encoder of this worker process: later tasks find the pieces of earlier ones."""
    return Encoder(definition, special_as_text)
