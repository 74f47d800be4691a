"""Find credentials in documents by regular expressions behind a trigram index."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fareline.llm.columns import with_text_columns
from fareline.llm.words import _LOWER, utf8


@dataclass(frozen=True)
class Rule:
    """A kind of credential: matches of ``pattern`` whose ``group`` has ``least`` characters.

    Matches are leftmost and don't overlap; one that is too short is dropped, and the
    search goes on behind it.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)

#: Published token formats with a fixed prefix.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

#: True where all texts can match; else a trigram, or ("and" | "or", parts).
Query = bool | str | tuple


def _all(parts: list[Query]) -> Query:
    parts = [p for p in parts if p is not True]
    return ("and", tuple(parts)) if len(parts) > 1 else parts[0] if parts else True


def _any(parts: list[Query]) -> Query:
    return True if True in parts else ("or", tuple(parts)) if len(parts) > 1 else parts[0]


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text must have for the pattern to match in it.

    Runs of fixed characters and of small sets give the strings that must occur, and the
    strings' trigrams are joined by "and". Branches are joined by "or". All else asks for
    nothing, so the query can only let too many texts through, never too few.
    """
    most = 32  # strings that a run may stand for, before its query is closed

    def of_strings(strings: set[str]) -> Query:
        return _any([_all([s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])

    def strings_of(kind, value) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(value).lower()} if value < 128 else None
        if kind is op.IN and all(k is op.LITERAL and v < 128 for k, v in value) and len(value) <= 4:
            return {chr(v).lower() for _, v in value}
        if kind is op.MAX_REPEAT and value[1] == 1 and len(value[2]) == 1:
            inner = strings_of(*value[2][0])
            return inner and inner | ({""} if value[0] == 0 else set())
        return None

    def of(nodes) -> Query:
        parts, run = [], {""}
        for kind, value in nodes:
            more = strings_of(kind, value)
            if more and len(run) * len(more) <= most:
                run = {a + b for a, b in product(run, more)}
                continue
            parts.append(of_strings(run))
            run = more or {""}
            if more:
                continue
            if kind is op.SUBPATTERN:
                parts.append(of(value[3]))
            elif kind is op.BRANCH:
                parts.append(_any([of(x) for x in value[1]]))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
                parts.append(of(value[2]))
        return _all([*parts, of_strings(run)])

    return of(_parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set().union(*map(_trigrams, query[1])) if isinstance(query, tuple) else set()


def _code(trigram: str) -> int:
    a, b, c = trigram.encode("ascii")
    return a << 16 | b << 8 | c


class TrigramIndex:
    """For each trigram that some rule asks for, which texts of a slice have it."""

    def __init__(self, wanted: np.ndarray):
        """``wanted`` marks, of all 2^24 trigrams of bytes, those to be indexed."""
        self._wanted = wanted

    def read(self, texts: pa.Array) -> None:
        data, offsets = utf8(texts)
        low = _LOWER[data].astype(np.uint32)
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        at = np.flatnonzero(self._wanted[codes])
        # one that runs over into the next text only lets the first through to be verified
        owner = np.searchsorted(offsets, at, side="right") - 1
        pairs = np.unique(codes[at].astype(np.int64) << 32 | owner)
        self._n = len(texts)
        self._postings = {int(k): np.flatnonzero(pairs >> 32 == k) for k in np.unique(pairs >> 32)}
        self._texts = pairs & 0xFFFFFFFF

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the texts for which the query holds, in order."""
        if query is True:
            return np.arange(self._n)
        if isinstance(query, str):
            return self._texts[self._postings.get(_code(query), [])]
        join, parts = query
        found = self.candidates(parts[0])
        for part in parts[1:]:
            if join == "or":
                found = np.union1d(found, self.candidates(part))
            elif len(found):
                found = np.intersect1d(found, self.candidates(part), assume_unique=True)
        return found


def _listed(spans: list[tuple[int, int, int]], kinds: Sequence[str]) -> str:
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = FORMAT_RULES, text: str = "text",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Add the credentials found in each whole text: ``BASE_RULES`` and the given ones.

    Each task indexes about a megabyte of texts at a time by the trigrams that the rules'
    expressions can't do without, evaluates each rule's Boolean query on the postings, and
    runs the expression on the remaining candidates. A rule without such trigrams, like
    long hexadecimal numbers, reads all texts.

    Adds ``n_<kind>`` for the base kinds, ``base_sha256`` (a digest of the base spans) and
    ``spans`` (all spans). Spans are ``kind:start:end`` by start, then kind in the rules'
    order, comma-joined; positions count code points, the end is exclusive. A null or empty
    text has no spans; every row comes back once; columns of the same names give way.
    """
    every = [*BASE_RULES, *rules]
    kinds, n_base = [r.kind for r in every], len(BASE_RULES)
    queries = [trigram_query(r.pattern) for r in every]

    def prepare():
        wanted = np.zeros(1 << 24, dtype=bool)
        wanted[[_code(t) for q in queries for t in _trigrams(q)]] = True
        index = TrigramIndex(wanted)
        patterns = [re.compile(r.pattern, re.ASCII) for r in every]

        def scan(texts: pa.Array) -> list[pa.Array]:
            index.read(texts)
            strings = texts.to_pylist()
            spans: list[list[tuple[int, int, int]]] = [[] for _ in strings]
            for k, (rule, pattern, query) in enumerate(zip(every, patterns, queries, strict=True)):
                for i in index.candidates(query).tolist():
                    spans[i] += [(m.start(), k, m.end()) for m in pattern.finditer(strings[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            for found in spans:
                found.sort()
            base = [[x for x in found if x[1] < n_base] for found in spans]
            counts = [[sum(x[1] == k for x in found) for found in base] for k in range(n_base)]
            digests = [hashlib.sha256(_listed(x, kinds).encode()).hexdigest() for x in base]
            return [*(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
                    pa.array([_listed(x, kinds) for x in spans], pa.string())]

        return scan

    fields = [T.StructField(f"n_{r.kind}", T.LongType()) for r in BASE_RULES]
    fields += [T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]
    return with_text_columns(docs, text, fields, prepare, keep=keep)
