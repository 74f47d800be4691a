"""Token ids of whole text columns, encoding each distinct piece of text once.

A byte-level tokenizer never joins what stands on both sides of certain places: before
white space, and where ASCII letters, digits and signs meet. Texts are cut there, the
distinct pieces are encoded, and each text's ids are put together again, so the ids are
those of the whole text.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa

from fareline.llm.words import utf8

_OTHER, _WHITE, _LETTER, _DIGIT, _SIGN, _BEYOND = range(6)
_KIND = np.full(256, _SIGN, dtype=np.uint8)
_KIND[list(b"\t\n\v\f\r ")] = _WHITE
_KIND[0x1C:0x20] = _OTHER  # white space for some, so no place to cut
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[ord("a"):ord("z") + 1] = _KIND[ord("A"):ord("Z") + 1] = _LETTER
_KIND[0x80:] = _BEYOND

#: First bytes of characters beyond ASCII among which there is no white space.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0xC3:0xE1] = _VISIBLE[0xE4:0xF5] = True

#: The characters that stand for bytes in the vocabulary: visible ones of Latin-1 for
#: themselves, all others in their order from U+0100 on.
_BYTE_SIGNS = {b: chr(b) for b in (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))}
_BYTE_SIGNS |= {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _BYTE_SIGNS)}

_BLOCK = 1 << 18


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, to be sent to the tasks that encode with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> PieceEncoder:
    """The encoder of this process, which keeps what earlier tasks have encoded."""
    return PieceEncoder(definition)


def safe_cuts(data: np.ndarray, offsets: np.ndarray, whole: list[bytes]) -> np.ndarray:
    """Where pieces start: at each text, and at all places that no token reaches over.

    None lies inside a string of ``whole``, nor in white space right before one.
    """
    cut, padded = np.zeros(len(data), dtype=bool), np.pad(data, (3, 1))
    for start in range(0, len(data), _BLOCK):
        own = padded[start:start + _BLOCK + 4]
        kind = _KIND[own]
        plain = (kind >= _LETTER) & (kind <= _SIGN)
        visible = _VISIBLE[own]
        before, here = kind[2:-2], kind[3:-1]
        shown = plain[2:-2] | (before == _BEYOND) & (visible[1:-3] | (own[1:-3] < 0xC0) & visible[:-4])
        white = (here == _WHITE) & (shown | (before == _WHITE) & (own[3:-1] == 32) & (plain[4:] | visible[4:]))
        meet = (before != here) & plain[2:-2] & plain[3:-1] & (own[2:-2] != ord("'"))
        cut[start:start + _BLOCK] = white | meet
    filled = offsets[1:][offsets[1:] > offsets[:-1]]
    cut[filled - 1] = False  # the last space of a text is part of the white space before it
    text = data.tobytes() if whole else b""
    for string in whole:
        at = text.find(string)
        while at >= 0:
            cut[max(at - 1, 0):at] = False
            cut[at + 1:at + len(string)] = False
            at = text.find(string, at + len(string))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes arrays of texts without truncation, padding or added special tokens."""

    #: Encoded pieces above which it forgets half of them, and longer ones than ``LONGEST``.
    MEMORY, LONGEST = 400_000, 64

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = self._tokenizer.get_vocab_size()
        parts = json.loads(definition)
        first, added = parts.get("pre_tokenizer") or {}, parts.get("added_tokens", [])
        self._splits = (parts.get("normalizer") is None and first.get("type") == "ByteLevel"
                        and first.get("use_regex", True) and not first.get("add_prefix_space", True)
                        and not any(t["lstrip"] or t["rstrip"] or t.get("single_word") for t in added))
        self._whole = [t["content"].encode() for t in added]
        self._words = self._splits and parts["model"].get("type") == "BPE" and not any(t["content"].isalnum() for t in added)
        self._known: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece.

        Most pieces are one word for the tokenizer, perhaps after a space. They go straight to its
        model, which takes a third of the time; the others go through all of its steps.
        """
        tokenize, space, ids = self._tokenizer.model.tokenize, _BYTE_SIGNS[32], array
        words = [self._words and (p if p[:1] != " " else p[1:]).isalpha() and (p.isascii() or max(p) < "\u0500") for p in pieces]
        others = [x.ids for x in self._tokenizer.encode_batch_fast([p for p, w in zip(pieces, words, strict=True) if not w], add_special_tokens=False)]
        rest = iter(others)
        return [ids("I", [t.id for t in tokenize(p.replace(" ", space) if p.isascii() else p.encode().decode("latin-1").translate(_BYTE_SIGNS))]
                    if w else next(rest)).tobytes() for p, w in zip(pieces, words, strict=True)]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        known = self._known
        fresh = [p for p in pieces if p not in known]
        known.update(zip(fresh, self._encode(fresh), strict=True))
        found = [known[p] for p in pieces]
        if len(known) > self.MEMORY:  # frequent pieces came early
            self._known = {p: x for p, x in islice(known.items(), self.MEMORY // 2) if len(p) <= self.LONGEST}
        return found

    def _parts(self, texts: pa.Array) -> tuple[list[bytes], pa.Array, np.ndarray]:
        """Encoded pieces (four bytes an id), the number of the piece at each place, and each text's first place."""
        data, offsets = utf8(texts)
        cuts = safe_cuts(data, offsets, self._whole) if self._splits else np.unique(offsets[:-1][offsets[:-1] < len(data)])
        ends = np.append(cuts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
        return self._pieces(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pieces.indices, np.searchsorted(cuts, offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        parts, places, first = self._parts(texts)
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        return np.diff(np.concatenate((np.zeros(1, dtype=np.int64), np.cumsum(sizes[places.to_numpy()])))[first])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's ids start, with the end at last."""
        parts, places, first = self._parts(texts)
        data, starts = utf8(pa.array(parts, pa.binary()).take(places))
        return data.view(np.uint32), starts[first] // 4
