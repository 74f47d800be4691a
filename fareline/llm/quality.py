"""Keep or reject documents by statistics of their text and trees trained on labels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.boosting import Forest, fit_forest
from fareline.llm.columns import with_text_columns
from fareline.llm.words import SPACED, Words, covered, sums_of_runs

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Shares that the trees see, and how a higher one may move the quality score: -1 down only.
FEATURES = {"symbols": -1, "repeated_lines": -1, "repeated_words": -1, "exclamations": -1, "capitals": -1,
            "distinct_words": 0, "word_length": 0, "digits": 0, "sentence_ends": 0, "lines": 0}

_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True
_LINE_KEYS = np.arange(1, 257, dtype=np.uint64)


def _marks(values: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(values)] = True
    return found


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array([np.count_nonzero(marks[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], dtype=np.int64)


def _repeats(keys: np.ndarray, owner: np.ndarray, later: bool) -> np.ndarray:
    """Which keys occur more than once in their text; with ``later``, all but the first."""
    order = np.lexsort((keys, owner))
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    found = np.zeros(len(keys), dtype=bool)
    found[order] = same[:-1] if later else same[:-1] | same[1:]
    return found


def statistics(texts: pa.Array, window: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """For each text the numbers named in ``COUNTS``, and the shares named in ``FEATURES``."""
    words = Words(texts)
    data, offsets, n = words.data, words.offsets, words.counts()
    chars = _per_text(SPACED[data] & ((data & 0xC0) != 0x80), offsets)  # code points in words
    symbols = _per_text(_marks(SYMBOLS)[data], offsets)

    # lines with a word
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    line_ends = np.append(starts[1:], len(data))
    line_ends -= data[line_ends - 1] == ord("\n")
    filled = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, starts)
    starts, line_ends = starts[filled], line_ends[filled]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    later = _repeats(sums_of_runs(data, starts, line_ends, _LINE_KEYS), owner, later=True)
    dup_lines = np.bincount(owner[later], minlength=len(texts))
    lines = np.bincount(owner, minlength=len(texts))

    hashes, text_of = words.hashes(), words.text_of_word()
    at, keys = words.windows(window, hashes)
    again = covered(len(words), at[_repeats(keys, text_of[at], later=False)], window)
    repeat_words = np.bincount(text_of[again], minlength=len(texts))
    distinct = np.bincount(text_of[~_repeats(hashes, text_of, later=True)], minlength=len(texts))

    words_or_1, size = np.maximum(n, 1), np.maximum(_per_text(SPACED[data], offsets), 1)
    shares = np.stack([symbols / size, dup_lines / np.maximum(lines, 1), repeat_words / words_or_1,
                       _per_text(data == ord("!"), offsets) / words_or_1, _per_text(_CAPITAL[data], offsets) / size,
                       distinct / np.sqrt(words_or_1), chars / words_or_1,
                       _per_text((data >= 48) & (data < 58), offsets) / size,
                       _per_text(data == ord("."), offsets) / words_or_1, lines / words_or_1], axis=1)
    return np.stack([n, chars, symbols, dup_lines, repeat_words], axis=1).astype(np.int64), shares


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, text: str = "text",
                key: str = "doc_id", label: str = "quality") -> Forest:
    """Train the trees on a sample of at most ``max_rows`` labelled documents.

    The sample is the labels whose keys have the smallest hashes, so it stays the same
    from run to run. Null labels are left out; without any label all documents pass.
    """
    sample = (labels.where(F.col(label).isNotNull()).select(F.col(key).alias("__key"), F.col(label).cast("double").alias("y"))
              .orderBy(F.xxhash64("__key"), "__key", "y").limit(max_rows))
    rows = docs.join(F.broadcast(sample), F.col(key) == F.col("__key")).select("__key", "y", F.col(text).alias("text"))
    field = T.StructField("x", T.ArrayType(T.DoubleType()))

    def prepare():
        return lambda texts: [pa.array(statistics(texts)[1].tolist(), pa.list_(pa.float64()))]

    found = with_text_columns(rows, "text", [field], prepare, keep=["__key", "y"]).toPandas().sort_values("__key")
    if not len(found):
        none = np.zeros((0, 1))
        return Forest(none.astype(int), none, none, 0.0)
    x = np.array(found["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_forest(x, found["y"].to_numpy(dtype=float), np.array([*FEATURES.values()]))


def judge_quality(docs: DataFrame, forest: Forest, least: float = 0.3, text: str = "text",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Add each text's statistics, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of the words in passages of eight
    words that the text has more than once. ``kept``: not failed, and the trees give the
    text a ``score`` of at least ``least``. The counts are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to an earlier
    line) and ``n_repeat_words``. Null and empty texts have no words and fail; repeated rows
    are judged each by itself; input columns of the new names give way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def prepare():
        def judge(texts: pa.Array) -> list[pa.Array]:
            counts, shares = statistics(texts)
            failed = (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])
            score = shared.value.score(shares)
            return [*map(pa.array, counts.T.copy()), pa.array(failed), pa.array(score), pa.array(~failed & (score >= least))]

        return judge

    fields = [T.StructField(n, T.LongType()) for n in COUNTS]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("score", T.DoubleType()),
               T.StructField("kept", T.BooleanType())]
    return with_text_columns(docs, text, fields, prepare, keep=keep)
