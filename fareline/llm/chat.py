"""Recover who said what in plain-text transcripts and render the turns in one format."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.columns import byte_slices, quoted, stored, with_text_columns

ROLES = ("system", "user", "assistant")
#: Each role has a state for the first line of a turn and one for the lines after it.
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))

#: A speaker's name, with or without brackets or other signs around it, and a colon or the like.
_MARKER = re.compile(r"^[\s>*#\[(<|]*+([^\W\d_][\w ]*+)[\])>|*]*\s*(?:[:>|\]]|-(?=\s)|$)[\])>|*]*\s*")


def line_features(line: str, after_blank: bool) -> list[str]:
    """What the model sees of a line: its length and end, what stands before, and its speaker marker.

    Of a marker it sees the name, which may have any length; one that training didn't meet
    leaves the decision to the rest. A line of words without any sign may be a name or just text.
    """
    marker, size = _MARKER.match(line), min(len(line).bit_length(), 8)
    seen = [f"l:{size}{'?' if line.rstrip().endswith('?') else ''}", f"b:{after_blank:d}"]
    if not marker:
        return [*seen, "k:none"]
    name = marker[1].strip()
    return [*seen, *["k:bare"] * (name == line.strip()), f"m:{name.lower()}"]


def _lines(text: str) -> tuple[list[str], list[bool]]:
    """The lines that aren't blank, and whether a blank one stands before each."""
    lines, blank, last = [], [], True
    for line in text.split("\n"):
        if line.strip():
            lines.append(line)
            blank.append(last)
        last = not line.strip()
    return lines, blank


def _opening(line: str, more: bool) -> tuple[str, int]:
    """What may be a speaker marker at the start of a turn, and where it ends.

    A name alone on its line, without any sign, is only one if the turn has ``more`` lines.
    """
    marker = _MARKER.match(line)
    if not marker or not more and marker[1].strip() == line.strip():
        return "", 0
    return marker[0].strip().lower(), marker.end()


def _names(text: str) -> list[str]:
    """What to look up for a transcript: its speaker names (``m:``) and whole markers (``t:``)."""
    found = [m for m in map(_MARKER.match, text.split("\n")) if m]
    return sorted({f"m:{m[1].strip().lower()}" for m in found} | {f"t:{m[0].strip().lower()}" for m in found})


@dataclass
class RoleModel:
    """A hidden Markov model: log probabilities of first states, of steps, and of features.

    ``lines`` are the lines that training saw in each state. ``names`` is the table of all
    speaker names and markers with their counts; it grows with the training data and stays in
    Spark. ``knowing`` adds those that a transcript needs.
    ``markers`` are the speaker markers to be removed from the turns: those that open most
    turns of a role in the transcripts that have them. Other beginnings that look like one
    are text.
    """

    first: np.ndarray
    step: np.ndarray
    features: dict[str, np.ndarray]
    lines: np.ndarray
    names: DataFrame | None
    markers: frozenset[str] = field(default_factory=frozenset)

    @property
    def unseen(self) -> np.ndarray:
        return np.log(0.1 / self.lines)

    def knowing(self, names: dict[str, list[int]]) -> RoleModel:
        """This model with the counts of some names and markers."""
        own = {k: np.log((np.array(n) + 0.1) / self.lines) for k, n in names.items() if k.startswith("m:")}
        return replace(self, features=self.features | own, markers=self.markers | {k[2:] for k in names if k.startswith("t:")})

    def decode(self, lines: list[str], after_blank: list[bool]) -> list[int]:
        """The most likely states of all lines (Viterbi)."""
        score, back, unseen = self.first, [], self.unseen
        for i, (line, blank) in enumerate(zip(lines, after_blank, strict=True)):
            if i:
                ways = score[:, None] + self.step
                back.append(ways.argmax(axis=0))
                score = ways.max(axis=0)
            score = score + sum(self.features.get(f, unseen) for f in line_features(line, blank))
        path = [int(score.argmax())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return path[::-1]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """Role and text of each turn, without the speaker markers."""
        lines, blank = _lines(text)
        turns: list[tuple[str, list[str]]] = []
        states = [STATES[s] for s in self.decode(lines, blank)] if lines else []
        for i, (line, (role, opens)) in enumerate(zip(lines, states, strict=True)):
            if opens or not turns:
                marker, end = _opening(line, i + 1 < len(lines) and not states[i + 1][1])
                if marker in self.markers:
                    line = line[end:]
                turns.append((role, []))
            turns[-1][1].append(line)
        return [(role, "\n".join(own).strip()) for role, own in turns]


def fit_roles(labelled: DataFrame, text: str = "text", roles: str = "roles") -> RoleModel:
    """Count a model from transcripts whose turns are known.

    ``roles`` is an array with, for each line that isn't blank, the role whose turn begins
    there, or an empty string where the turn goes on. All rows are counted, in partial sums.
    Only the counts of steps and line shapes, of which there are some dozens, come back; those of
    speaker names are stored as a table, however rare the name. A marker opens more than half of a role's turns in the transcripts where it
    opens any, however many transcripts there are; a single turn is no evidence. Rows
    without a text, and lines of other roles, count nothing.
    """
    source = labelled.select(F.col(text).alias("text"), F.col(roles).alias("roles")).dropna()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, int], int] = {}
            for given, known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                before, role = "first", None
                lines, blanks = _lines(given)
                openings = [(r, _opening(line, known[i + 1:i + 2] == [""] and i + 1 < len(lines))[0])
                            for i, (line, r) in enumerate(zip(lines, known, strict=False)) if r in ROLES]
                turns = Counter(r for r, _ in openings)
                for (r, marker), n in Counter(openings).items():
                    if marker:
                        for opens, more in ((True, n), (False, turns[r])):
                            key = f"t:{marker}", STATES.index((r, opens))
                            counts[key] = counts.get(key, 0) + more
                for line, blank, opens in zip(lines, blanks, known, strict=False):
                    role = opens or role
                    if role not in ROLES:
                        before = "first"
                        continue
                    state = STATES.index((role, bool(opens)))
                    for name in (before, *line_features(line, blank)):
                        counts[name, state] = counts.get((name, state), 0) + 1
                    before = f"s:{state}"
            names, states = zip(*counts, strict=True) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(states, pa.int32()),
                                              pa.array(counts.values(), pa.int64())], names=["name", "state", "n"])

    summed = source.mapInArrow(run, "name string, state int, n long").groupBy("name").pivot("state", [*range(len(STATES))]).sum("n")
    own = [F.coalesce(F.col(str(i)), F.lit(0)) for i in range(len(STATES))]
    counted = stored(labelled.sparkSession, summed.select("name", F.array(*own).alias("n")), "line-features")
    # For markers, a role's first number has the turns that they open, its second one all turns beside them.
    most = [F.col("n")[i] * 2 > F.col("n")[i + 1] + 1 for i in range(0, len(STATES), 2)]
    name = F.col("name")
    names = counted.where(name.startswith("m:") | name.startswith("t:") & reduce(or_, most))
    table = {r["name"]: np.array(r["n"], dtype=float) for r in counted.where(~name.rlike("^[mt]:")).collect()}
    none = np.zeros(len(STATES))
    step = np.stack([table.get(f"s:{i}", none) for i in range(len(STATES))]) + 0.1
    lines = sum((v for k, v in table.items() if k.startswith("b:")), none) + 10
    first = table.get("first", none) + 0.1
    return RoleModel(np.log(first / first.sum()), np.log(step / step.sum(axis=1, keepdims=True)),
                     {k: np.log((v + 0.1) / lines) for k, v in table.items() if k[:2] in ("k:", "l:", "b:")}, lines, names)


def _with_names(given: DataFrame, model: RoleModel, text: str, frequent: int) -> tuple[DataFrame, RoleModel]:
    """Look up the speaker names of each transcript.

    Names that make up more than one in ``frequent`` of all are fewer than ``frequent``, and go
    into the model for all tasks. The others, none of which is a hot key, are joined in Spark, and each
    transcript gets its own as ``__names``.
    """
    spark = given.sparkSession

    def prepare():
        return lambda texts: [pa.array([_names(t) for t in texts.to_pylist()], pa.list_(pa.string()))]

    found = with_text_columns(given, text, [T.StructField("names", T.ArrayType(T.StringType()))], prepare, keep=["__at"])
    seen = stored(spark, found.select("__at", F.explode("names").alias("name")), "speaker-names")
    most = seen.groupBy("name").count().where(F.col("count") * frequent > seen.count())
    hot = {r["name"]: r["n"] for r in most.join(model.names, "name", "left").select("name", "n").collect()}
    rare = seen.where(~F.col("name").isin(list(hot))).join(model.names, "name")
    own = stored(spark, rare.groupBy("__at").agg(F.collect_list(F.struct("name", "n")).alias("__names")), "rare-names")
    known = replace(model, names=None).knowing({k: n for k, n in hot.items() if n})
    return given.join(own, "__at", "left"), known


def format_transcripts(transcripts: DataFrame, model: RoleModel, text: str = "text",
                       turn: str = "<|{role}|>\n{text}\n<|end|>\n", frequent: int = 1000) -> DataFrame:
    """Add the turns of each transcript, and their canonical rendering.

    Adds ``turns`` (an array of ``role`` and ``text``), ``n_turns`` and ``rendered``, all turns
    put into the format ``turn`` one after the other. A line that opens no turn belongs to
    the one before it. Null, empty and blank texts have no turns and render as an empty
    string; every row comes back once; input columns of the new names give way.

    Every speaker name that training met counts. The ``frequent`` most common ones at most are
    sent to all tasks, the others only to the transcripts that have them; the result is the same.
    """
    fields = [T.StructField("turns", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
              T.StructField("n_turns", T.LongType()), T.StructField("rendered", T.StringType())]
    kept = [c for c in transcripts.columns if c not in {f.name for f in fields}]
    own = transcripts.select(*(F.col(quoted(c)) for c in kept), F.col(quoted(text)).cast("string").alias("__said"),
                             F.monotonically_increasing_id().alias("__at"))
    given, known = _with_names(stored(transcripts.sparkSession, own, "transcripts"), model, "__said", frequent)
    source = given.select(*(F.col(quoted(c)) for c in kept if c != text), "__said", "__names")
    shared = transcripts.sparkSession.sparkContext.broadcast(known)
    schema = T.StructType([T.StructField(c, T.StringType()) if c == text else source.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in byte_slices(batch, batch.column("__said")):
                turns = []
                for said, names in zip(texts.to_pylist(), rows.column("__names").to_pylist(), strict=True):
                    roles = shared.value.knowing({x["name"]: x["n"] for x in names}) if names else shared.value
                    turns.append([{"role": r, "text": t} for r, t in roles.turns(said or "")])
                rendered = ["".join(turn.format(**t) for t in x) for x in turns]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column("__said" if c == text else c) for c in kept),
                     pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                     pa.array([len(x) for x in turns], pa.int64()), pa.array(rendered, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)
