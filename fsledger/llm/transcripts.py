"""Turning plain-text transcripts of chats into turns with roles.

Transcripts mark who speaks in many ways ("User:", "### Assistant", "Q:"), and
sometimes not at all.  A hidden Markov model reads them line by line: its states
are a role's first line and a role's further lines, its observations the line's
marker and a few features.  The model is counted from transcripts whose turns
are known; Viterbi's algorithm finds the likeliest states of others.  Turns are
then written in one canonical form.

A large corpus has more markers than a worker should hold.  Their counts stay in
a table, and each transcript gets those of its own markers by a join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.llm.common import stored

ROLES = ("system", "user", "assistant")
STATES = [(role, first) for role in ROLES for first in (True, False)]
BEGIN = len(STATES)
MARKED = "marker "
MARKER = re.compile(r"[\s>*#<|\[(]*([^\W\d_]{1,15})[\s*|\])]*(?::|>|\]|$)[\s*>]*")
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def observed(lines: list[str]) -> list[tuple[str, str, str]]:
    """By line: its marker (a short word set off at its start), what precedes it, and how it ends."""
    out, before = [], "begin"
    for line in lines:
        marker = MARKER.match(line)
        bare = line.strip()
        out.append((MARKED + marker[1].lower() if marker else "no marker", f"after {before}", "blank" if not bare else "question" if bare.endswith("?") else "other"))
        before = "blank" if not bare else "text"
    return out


def states_of(turns: list[tuple[str, int]]) -> list[int]:
    """The states of a transcript's lines, from each turn's role and number of lines."""
    return [STATES.index((role, i == 0)) for role, lines in turns for i in range(lines)]


@dataclass
class TurnModel:
    """Counts of a state after another (or at the beginning), and of what is observed in a state; one is added to each."""

    follow: np.ndarray
    show: dict[str, np.ndarray]
    total: np.ndarray

    @classmethod
    def counted(cls, rows: list[tuple[str, list[int]]], markers: int) -> TurnModel:
        """From observations other than markers, and ``before N``, with their counts by state; and the number of markers."""
        follow, show = np.ones((BEGIN + 1, BEGIN)), {}
        for what, counts in rows:
            if what.startswith("before "):
                follow[int(what.split()[1])] += counts
            else:
                show[what] = np.array(counts)
        return cls(follow, show, 1 + follow.sum(axis=0) + len(show) + markers)

    def states(self, lines: list[str], markers: dict[str, list[int]]) -> list[int]:
        """The likeliest states, given the counts of the known ones of the lines' ``markers``.

        A further line never follows another role's line.
        """
        follow = np.log(self.follow / self.follow.sum(axis=1, keepdims=True))
        chances = {what: np.log((1 + np.array(counts)) / self.total) for what, counts in (self.show | markers).items()}
        unseen = np.log(1 / self.total)
        best, back = None, []
        for features in observed(lines):
            seen = sum(chances.get(f, unseen) for f in features)
            if best is None:
                best = np.where([first for _, first in STATES], follow[BEGIN], -np.inf) + seen
                continue
            ways = best[:, None] + follow[:BEGIN] + APART
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + seen
        path = [int(best.argmax())] if best is not None else []
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


APART = np.array([[0.0 if first or role == before else -np.inf for role, first in STATES] for before, _ in STATES])


def lines_of(text: str | None) -> list[str]:
    """None for a null or blank transcript."""
    return (text or "").split("\n") if (text or "").strip() else []


def turns(text: str | None, model: TurnModel, markers: dict[str, list[int]]) -> list[dict[str, str]]:
    """Roles and texts, without the markers that are known."""
    lines, out = lines_of(text), []
    for line, state in zip(lines, model.states(lines, markers)):
        role, first = STATES[state]
        if first:
            marker = MARKER.match(line)
            marked = marker and MARKED + marker[1].lower() in markers
            out.append({"role": role, "text": line[marker.end() :] if marked else line})
        else:
            out[-1]["text"] += "\n" + line
    return [t | {"text": t["text"].strip()} for t in out]


def rendered(parsed: list[dict[str, str]]) -> str:
    """One canonical form; what looks like its own marks is broken up within texts."""
    return "".join(f"{OPEN}{t['role']}\n{t['text'].replace('<|', '< |')}{CLOSE}\n" for t in parsed)


def learn(known: DataFrame, least: int = 3) -> tuple[TurnModel, DataFrame]:
    """Counts ``text`` and ``turns`` (array of role and number of lines) of all known transcripts.

    Returns the model and the table of markers that were seen ``least`` times or
    more (``what``, and ``counts`` by state).  Transcripts whose turns don't add
    up to their lines, or name another role, teach nothing; repeated ones count
    each time.  From an empty table every state is as likely as any other.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            what, states = [], []
            for text, own in zip(*(c.to_pylist() for c in batch.columns)):
                lines = (text or "").split("\n")
                pairs = [(t["role"], t["lines"]) for t in own or []]
                if sum(n or 0 for _, n in pairs) != len(lines) or any(r not in ROLES for r, _ in pairs):
                    continue
                before = BEGIN
                for features, state in zip(observed(lines), states_of(pairs)):
                    what += [*features, f"before {before}"]
                    states += [state] * (len(features) + 1)
                    before = state
            yield pa.RecordBatch.from_arrays([pa.array(what, pa.string()), pa.array(states, pa.int32())], ["what", "state"])

    seen = known.select("text", "turns").mapInArrow(count, "what string, state int")
    by_state = F.array(*(F.count_if(F.col("state") == i) for i in range(BEGIN)))
    counts = stored(seen.groupBy("what").agg(F.count("*").alias("many"), by_state.alias("counts")).where(F.col("many") >= least), "observations")
    marked = F.startswith("what", F.lit(MARKED))
    markers = counts.where(marked).select("what", "counts")
    others = counts.where(~marked).collect()  # a few kinds of lines and states
    return TurnModel.counted([(r["what"], r["counts"]) for r in others], markers.count()), markers


def with_turns(transcripts: DataFrame, model: TurnModel, markers: DataFrame, text: str = "text") -> DataFrame:
    """``transcripts`` with a struct ``chat`` of ``turns`` (role and text) and ``rendered``, in place of any column of that name.

    Null and blank transcripts have no turns.  Repeated rows are parsed alike and
    all returned; an empty table gives an empty result.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in transcripts.columns if c != "chat"))
    rows = stored(transcripts.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"), whole.alias("transcript")), "transcripts")

    def marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = ({f[0] for f in observed(lines_of(t.as_py()))} for t in batch)
            yield pa.array([sorted(f for f in own if f.startswith(MARKED)) for own in found], pa.list_(pa.string()))

    own = rows.select("row", F.explode(F.arrow_udf(marks, "array<string>")("text")).alias("what"))
    known = own.join(markers, "what").groupBy("row").agg(F.collect_list(F.struct("what", "counts")).alias("markers"))  # no more than a transcript's lines

    schema = "turns array<struct<role: string, text: string>>, rendered string"
    kind = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("rendered", pa.string())])

    def parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, marked in batches:
            found = [turns(t.as_py(), model, {m["what"]: m["counts"] for m in own.as_py() or []}) for t, own in zip(texts, marked)]
            yield pa.array([{"turns": t, "rendered": rendered(t)} for t in found], kind)

    parsed = F.arrow_udf(parse, schema)("text", "markers").alias("chat")
    return rows.join(known, "row", "left").select("transcript", parsed).select("transcript.*", "chat")
