"""Role recovery against all paths, and the classifier on held-out made-up texts."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from viewstar.llm import transcripts as tr
from viewstar.llm.quality import score_documents, train


def chat(rng, n):
    """Made-up turns: short questions from the user, long answers from the assistant."""
    return [("user", "why " * rng.randrange(2, 9) + "?") if k % 2 == 0 else ("assistant", "so it is. " * rng.randrange(30, 90)) for k in range(n)]


def test_viterbi_finds_the_best_of_all_paths():
    rng = random.Random(0)
    tables = tr.Tables([[rng.uniform(-3, 0) for _ in range(3)] for _ in range(4)], {(k, False, 0): [rng.uniform(-3, 0) for _ in range(3)] for k in range(4)}, [-9.0] * 3)
    for _ in range(30):
        run = [tr.Segment(rng.choice([None, None, 0, 1, 2]), (rng.randrange(4), False, 0), "") for _ in range(6)]

        def score(path):
            fit = sum(0 if s.given == p else -1e9 if s.given is not None else tables.features[s.features][p] for s, p in zip(run, path))
            return fit + sum(tables.moves[a][b] for a, b in zip((3, *path), path))

        assert tuple(tr.viterbi(run, tables)) == max(itertools.product(range(3), repeat=6), key=score)


def test_markers_split_rows_and_marks_in_texts_are_broken():
    parts = tr.segments(None, "Hello\nUser: hi there\n### Assistant\nyes\n<|system|>be kind")
    assert [(p.given, p.text) for p in parts] == [(None, "Hello"), (1, "hi there"), (2, "yes"), (0, "be kind")]
    assert tr.segments("Human", "the user: none")[0].given == 1 and len(tr.segments("Human", "the user: none")) == 1
    assert tr.render("user", "a<|im_start|>b").count("<|im_start|>") == 1


def test_roles_are_recovered_also_across_tasks(spark):
    rng = random.Random(1)
    # One conversation holds most rows, so that task borders cut it.
    rows = [(c, t, role, text) for c in range(40) for t, (role, text) in enumerate(chat(rng, 900 if c == 7 else 6))]
    truth = {(c, t): role for c, t, role, _ in rows}
    hidden = [(c, t, None if rng.random() < 0.4 else role, text) for c, t, role, text in rows]
    df = spark.createDataFrame(hidden, "conv_id long, turn long, role string, text string").repartition(4)
    got = tr.format_transcripts(df).collect()
    assert {(r["conv_id"], r["turn"]): r["role"] for r in got} == truth and len(got) == len(rows)
    assert all(r["rendered"] == f"<|im_start|>{r['role']}\n{r['text']}<|im_end|>\n" for r in got)


def test_roles_are_recovered_from_the_texts_alone(spark):
    rng = random.Random(3)
    rows = [(c, t, role, text) for c in range(60) for t, (role, text) in enumerate(chat(rng, 600 if c == 7 else 6))]
    # Made-up slips in the role column: the texts say otherwise.
    slips = {(c, 2) for c in range(0, 60, 10)}
    given = [(c, t, "assistant" if (c, t) in slips else role, text) for c, t, role, text in rows]
    df = spark.createDataFrame(given, "conv_id long, turn long, role string, text string").repartition(4)
    got = {(r["conv_id"], r["turn"]): r for r in tr.format_transcripts(df).collect()}
    assert {k: r["recovered_role"] for k, r in got.items()} == {(c, t): role for c, t, role, _ in rows}
    assert {k: r["given_role"] for k, r in got.items()} == {k: r["role"] for k, r in got.items()} == {(c, t): role for c, t, role, _ in given}


def test_quoted_markers_do_not_cut_a_turn(spark):
    # Made-up answers that quote a chat; in the last row nobody is given.
    quote = "so it is. " * 40 + "\n\nUser: hi\n" + "so it is. " * 40 + "done."
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", "why?" if t % 2 == 0 else quote) for c in range(30) for t in range(4)]
    rows += [(99, 0, None, "User: why?\nAssistant: " + "so it is. " * 40)]
    got = tr.format_transcripts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    known = [r for r in got if r["conv_id"] < 99]
    assert len(known) == 120 and all(r["role"] == r["recovered_role"] == r["given_role"] for r in known)
    assert {r["text"] for r in known} == {"why?", quote}
    assert [(r["part"], r["role"]) for r in sorted(got, key=lambda r: r["part"]) if r["conv_id"] == 99] == [(0, "user"), (1, "assistant")]
    pieces = tr.segments(None, "It says\n\nUser: hi\nand ends")
    assert tr.speakers(pieces, [2, 2], [2, 2]) == [(2, 2, "It says\n\nUser: hi\nand ends")]


def test_odd_turns(spark):
    rows = [(None, None, None, None), (1, 0, "user", None), (1, 0, "user", None), (2, 1, "stranger", "x"), (2, None, "bot", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert tr.format_transcripts(df).count() == 5
    assert tr.format_transcripts(df.limit(0)).count() == 0


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 7)))
    good = lambda: " ".join(word() for _ in range(60))
    junk = [lambda: " ".join(word() + "$$$" for _ in range(60)), lambda: " ".join((w := word(), w, w)[0] + f" {w} {w}" for _ in range(20))]
    rows = [(d, good() if d % 3 else rng.choice(junk)(), int(d % 3 > 0)) for d in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(None, "x", 1), (1, None, 1), (5000, "", 0), (5001, "y", None)], df.schema)
    model = train(df.where("doc_id < 600").union(odd), df.where("doc_id < 600").union(odd), "quality")
    scored = score_documents(df.where("doc_id >= 600").union(odd).withColumn("score", F.lit("old")), model).collect()
    held = [r for r in scored if 600 <= (r["doc_id"] or 0) < 900]
    assert sum((r["score"] >= 0.3) == bool(r["quality"]) for r in held) >= 0.97 * len(held) and len(held) == 300
    assert len(scored) == 304 and all(0 <= r["score"] <= 1 for r in scored)
    nothing = train(df.limit(0), df.limit(0), "quality")
    assert {r["score"] for r in score_documents(odd, nothing).collect()} == {0.5}
    assert score_documents(df.limit(0), model).count() == 0
