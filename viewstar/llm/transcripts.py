"""Chat transcripts: recover who speaks and render every turn in one format.

Rows of a conversation say who speaks in their role column, in markers inside
the text (``User:``, ``### Assistant``, ``<|system|>``), or not at all. A row with a
role is one turn, whatever it quotes; any other is cut at its markers. The segments
of a conversation are then the observations of a hidden Markov model whose states
are the roles. Length, question mark, line count and markers speak for a role, and
so do the roles before and after. Viterbi's algorithm finds the likeliest roles,
once with the role column as certain knowledge and once from the texts alone, which
shows how far the column and the texts agree. The model's tables are counted over
all segments whose role is given; how far markers can be trusted is learned from
the rows with a role.

Conversations are sorted by range, so a very long one spreads over many tasks.
Where a task's border cuts a conversation, the best score between every pair of
border roles is worked out first, and the chain of these small tables settles the
role at each border. Then every task decodes its own part.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.session import reliable_checkpoint

ROLES = ("system", "user", "assistant")
# Other names that data sets use for the roles.
ALIASES = {
    "system": 0, "developer": 0, "instruction": 0,
    "user": 1, "human": 1, "prompter": 1, "customer": 1,
    "assistant": 2, "ai": 2, "bot": 2, "gpt": 2, "model": 2, "chatgpt": 2,
}
_NAMES = "|".join(sorted(ALIASES, key=len, reverse=True))
_MARKER = re.compile(
    rf"^[ \t]*(?:\**({_NAMES})\**[ \t]*:\**|#+[ \t]*({_NAMES})[ \t]*:?[ \t]*$|<\|(?:im_start\|>)?({_NAMES})(?:\|>|[ \t]*$))[ \t]*\n?",
    re.IGNORECASE | re.MULTILINE,
)
_START = len(ROLES)
# Chance that a marker names another role than the speaker's, until rows with a role show more.
DOUBT = 1e-6


class Segment(NamedTuple):
    """Text of one speaker: the role that is given for it, if any, and its features."""

    given: int | None
    features: tuple[int, bool, int]
    text: str
    markers: tuple[int, ...] = ()  # roles named by the markers in front of the text or inside it
    lead: str = ""  # what stands between the segment before and the text
    certain: bool = True  # whether the role column gives the role, not a marker


def _features(text: str) -> tuple[int, bool, int]:
    return min(len(text).bit_length(), 16), text.endswith("?"), min(text.count("\n"), 3)


def segments(role: str | None, text: str | None) -> list[Segment]:
    """The row as one segment if it has a role, else cut at its speaker markers; without text it is one empty segment."""
    text = (text or "").replace("<|im_end|>", "")
    given = ALIASES.get((role or "").strip().lower())
    marks = [(m.start(), m.end(), ALIASES[next(g for g in m.groups() if g).lower()]) for m in _MARKER.finditer(text)]
    if given is not None:
        own = marks and marks[0][2] == given and not text[: marks[0][0]].strip()
        body = text[marks[0][1] if own else 0 :].strip()
        return [Segment(given, _features(body), body, tuple(m[2] for m in marks))]
    found, end = [], 0
    for (_, start, named), stop in zip([(0, 0, None), *marks], [*(m[0] for m in marks), len(text)]):
        body = text[start:stop].strip()
        if body or stop == len(text) and not found:
            first = text.index(body, start)
            found.append(Segment(named, _features(body), body, () if named is None else (named,), text[end:first], named is None))
            end = first + len(body)
    return found


class Tables(NamedTuple):
    """Logarithms of the model's chances."""

    moves: list[list[float]]  # from each role, or from the start of a conversation in the last row
    features: dict[tuple, list[float]]
    unseen: list[float]
    markers: list[list[float]] = [[0.0] * len(ROLES)] * len(ROLES)  # from the role that a marker names to the speaker's


def learn(counts: Counter) -> Tables:
    """Smoothed tables from counts of ("move", from, to), ("feature", features, role) and ("marker", named, role)."""
    states = range(len(ROLES))
    moves = []
    for a in range(len(ROLES) + 1):
        total = sum(counts["move", a, b] + 1 for b in states)
        moves.append([math.log((counts["move", a, b] + 1) / total) for b in states])
    kinds = {k[1] for k in counts if k[0] == "feature"}
    totals = [sum(counts["feature", f, s] for f in kinds) + len(kinds) + 1 for s in states]
    features = {f: [math.log((counts["feature", f, s] + 1) / totals[s]) for s in states] for f in kinds}
    marked = [sum(counts["marker", m, s] for m in states) + 1 for s in states]
    expected = [[1 - 2 * DOUBT if m == s else DOUBT for s in states] for m in states]
    markers = [[math.log((counts["marker", m, s] + expected[m][s]) / marked[s]) for s in states] for m in states]
    return Tables(moves, features, [-math.log(t) for t in totals], markers)


def forward(run: list[Segment], tables: Tables, entry: int) -> tuple[list[float], list[list[int]]]:
    """Best score of ending in each role after ``run``, entered from role ``entry``, and the way there."""
    states = range(len(ROLES))
    scores: list[float] = []
    back = []
    for segment in run:
        fit = tables.features.get(segment.features, tables.unseen)
        if segment.given is not None and segment.certain:
            fit = [0.0 if s == segment.given else -1e9 for s in states]
        elif segment.markers:
            fit = [fit[s] + sum(tables.markers[m][s] for m in segment.markers) for s in states]
        if not scores:
            scores = [tables.moves[entry][s] + fit[s] for s in states]
            continue
        best = [max(states, key=lambda a, s=s: scores[a] + tables.moves[a][s]) for s in states]
        scores = [scores[best[s]] + tables.moves[best[s]][s] + fit[s] for s in states]
        back.append(best)
    return scores, back


def viterbi(run: list[Segment], tables: Tables, entry: int = _START, end: int | None = None) -> list[int]:
    """The likeliest roles of ``run``, entered from role ``entry`` and ending in ``end`` if given."""
    scores, back = forward(run, tables, entry)
    path = [max(range(len(ROLES)), key=scores.__getitem__) if end is None else end]
    for best in reversed(back):
        path.append(best[path[-1]])
    return path[::-1]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    """(conversation, its rows) from rows sorted by conversation."""
    current, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[0] != current:
                yield current, rows
                rows = []
            current = row[0]
            rows.append(row)
    if rows:
        yield current, rows


def _run(rows: list[tuple]) -> list[Segment]:
    return [s for row in rows for s in segments(row[2], row[3])]


def _views(run: list[Segment]) -> tuple[list[Segment], list[Segment]]:
    """The segments with the role column as certain knowledge, and without it."""
    return run, [s._replace(given=None) for s in run]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: counts of moves, features and markers among segments with a given role."""
    counts: Counter = Counter()
    for _, rows in _conversations(batches):
        last: int | None = _START
        for segment in _run(rows):
            if segment.given is not None:
                counts["feature", segment.features, segment.given] += 1
                for named in segment.markers if segment.certain else ():
                    counts["marker", named, segment.given] += 1
                if last is not None:
                    counts["move", last, segment.given] += 1
            last = segment.given
    keys = [json.dumps(k) for k in counts]
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(list(counts.values()), pa.int64())], ["key", "n"])


def _borders(tables: Tables):
    """Arrow function: for the first and the last conversation of a task, each view's best scores from and to each role."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found, last = TaskContext.get().partitionId(), [], None
        for number, (conversation, rows) in enumerate(_conversations(batches)):
            last = (number, conversation, rows)
            if number == 0:
                found.append(last)
        if last and last[0]:
            found.append(last)
        entries = range(len(ROLES) + 1)
        scores = [[[x for entry in entries for x in forward(view, tables, entry)[0]] for view in _views(_run(rows))] for _, _, rows in found]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([part] * len(found), pa.int32()),
                pa.array([f[0] for f in found], pa.int32()),
                pa.array([f[1] for f in found], pa.int64()),
                pa.array(scores, pa.list_(pa.list_(pa.float64()))),
            ],
            ["part", "number", "conversation", "scores"],
        )

    return run


def settle_borders(found: list[tuple[int, int, object, list[float]]]) -> dict[tuple[int, int], tuple[int, int | None]]:
    """{(part, number): (role before, role at the end)} for the pieces of conversations that tasks share."""
    settled: dict = {}
    chain: list[tuple] = []
    states = range(len(ROLES))

    def close() -> None:
        if len(chain) < 2:
            return
        scores, back = chain[0][3][_START * len(ROLES) :], []
        for piece in chain[1:]:
            step = [max(states, key=lambda a, s=s: scores[a] + piece[3][a * len(ROLES) + s]) for s in states]
            scores = [scores[step[s]] + piece[3][step[s] * len(ROLES) + s] for s in states]
            back.append(step)
        ends = [max(states, key=scores.__getitem__)]
        for step in reversed(back):
            ends.append(step[ends[-1]])
        ends.reverse()
        for k, piece in enumerate(chain):
            settled[piece[0], piece[1]] = (ends[k - 1] if k else _START, ends[k])

    for piece in sorted(found, key=lambda f: f[:2]):
        if chain and (piece[2] != chain[-1][2] or piece[0] == chain[-1][0]):
            close()
            chain = []
        chain.append(piece)
    close()
    return settled


def _read_key(text: str) -> tuple:
    kind, a, b = json.loads(text)
    return kind, tuple(a) if kind == "feature" else a, b


_TURNS = "conv_id long, turn long, part int, role string, given_role string, recovered_role string, text string, rendered string"


def render(role: str, text: str) -> str:
    """One turn between control marks; marks inside the text are broken up."""
    return f"<|im_start|>{role}\n{text.replace('<|', '< |')}<|im_end|>\n"


def speakers(own: list[Segment], path: list[int], alone: list[int]) -> list[tuple[int, int, str]]:
    """(role, role by the texts alone, text) of each speaker in a row.

    A marker that names another role than the one found is a quotation: it stays
    in the text, which goes on if the speaker is the same.
    """
    parts: list[tuple[int, int, str]] = []
    for segment, role, other in zip(own, path, alone):
        quoted = not segment.certain and segment.given != role
        if quoted and parts and parts[-1][0] == role:
            parts[-1] = (role, parts[-1][1], parts[-1][2] + segment.lead + segment.text)
        else:
            parts.append((role, other, (segment.lead + segment.text).strip() if quoted else segment.text))
    return parts


def _decode(tables: Tables, settled: list[dict]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        out: list[tuple] = []

        def batch() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int32(), *[pa.string()] * 5)
            names = [column.split()[0] for column in _TURNS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], names)

        for number, (conversation, rows) in enumerate(_conversations(batches)):
            cut = [segments(row[2], row[3]) for row in rows]
            views = _views([s for own in cut for s in own])
            path, alone = (viterbi(v, tables, *borders.get((task, number), (_START, None))) for v, borders in zip(views, settled))
            at = 0
            for row, own in zip(rows, cut):
                here = slice(at, at + len(own))
                at += len(own)
                given = ROLES[own[0].given] if own[0].certain and own[0].given is not None else None
                for part, (role, other, text) in enumerate(speakers(own, path[here], alone[here])):
                    out.append((conversation, row[1], part, ROLES[role], given, ROLES[other], text, render(ROLES[role], text)))
            if len(out) >= 2000:
                yield batch()
                out = []
        if out:
            yield batch()

    return run


def format_transcripts(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(conv_id, turn, part, role, given_role, recovered_role, text, rendered): every turn with its role, in canonical form.

    Joined in the order of turn and part, ``rendered`` is the conversation's
    transcript. ``part`` counts the speakers inside one row from 0. ``given_role``
    is what the role column says, ``recovered_role`` the likeliest role by the
    texts alone. ``role`` is the given one or, where there is none, the likeliest
    by the texts and all given roles of the conversation.

    Odd rows: roles that are null or unknown are recovered. A null or empty text
    gives a turn without text. Rows without a conversation are taken as one, and
    a null turn comes first. Turns with the same number follow each other by role
    and text. Repeated rows are repeated turns.
    """
    rows = turns.select(F.col(id_col).cast("long"), F.col(turn_col).cast("long"), F.col(role_col), F.col(text_col)).toDF("c", "t", "r", "x")
    order = ["c", "t", "r", F.xxhash64("x")]
    placed = reliable_checkpoint(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    counted = placed.mapInArrow(_count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    # The kinds of features are few: lengths count by powers of two.
    counts = Counter({_read_key(r["key"]): r["n"] for r in counted.collect()})
    tables = learn(counts)
    borders = placed.mapInArrow(_borders(tables), "part int, number int, conversation long, scores array<array<double>>")
    found = borders.collect()
    settled = [settle_borders([(*r[:3], r["scores"][view]) for r in found]) for view in range(2)]
    return placed.mapInArrow(_decode(tables, settled), _TURNS)
