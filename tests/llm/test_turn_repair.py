"""The repair of turn sequences against all possible edits, on made-up conversations."""

import hashlib
import random
import re

import numpy as np

from pitchside.llm import role_grammar as rg
from pitchside.llm import turn_repair
from pitchside.llm.store import Workspace

LEGAL = re.compile(r"(s?(ua)+)?")


def plain_repair(turns):
    """Cost and audit of the cheapest of all edit sequences with at most two insertions in a row."""
    best = []

    def go_on(i, roles, audit, cost, inserted):
        if best and cost > best[0][0]:
            return
        if i == len(turns) and LEGAL.fullmatch(roles):
            best[:] = [min([*best, (cost, audit)])]
        if inserted < 2:
            for role in "ua":
                go_on(i, roles + role, audit + "I", cost + 3, inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            go_on(i + 1, roles, audit + "D", cost + 4, 0)
            if fault in (0, 3):
                go_on(i + 1, roles + role, audit + "K", cost + fault, 0)
                for other in "ua":
                    go_on(i + 1, roles + other, audit + "R", cost + fault + 3, 0)

    go_on(0, "", "", 0, 0)
    return best[0]


def test_repairs_equal_all_possible_edits():
    rng = random.Random(8)
    turns = [[(rng.choice("suuaaa-"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 4))] for _ in range(150)]
    letters = ["".join(rg.turn_symbol(rg.ROLES.index(r), f) for r, f in t) for t in turns]
    found = rg.repairs(letters)
    assert [found[x] for x in letters] == [plain_repair(t) for t in turns]


def test_grammar_expands_to_its_sequences_and_leaves_no_pair_twice():
    rng = np.random.default_rng(9)
    for _ in range(60):
        sequences = [rng.integers(0, 3, rng.integers(0, 50)) for _ in range(rng.integers(0, 6))]
        rules, rest = rg.re_pair(sequences, 3)

        def expand(s):
            return [s] if s < 3 else expand(rules[s - 3][0]) + expand(rules[s - 3][1])

        assert [[x for s in r.tolist() if s >= 0 for x in expand(s)] for r in rest] == [s.tolist() for s in sequences]


def test_ropes_compare_like_strings():
    rng = random.Random(10)
    for _ in range(300):
        texts = ["".join(rng.choice("DIK") for _ in range(rng.randint(0, 9))) for _ in range(4)]
        a, b = (rg.Rope(x) + rg.Rope(y) for x, y in (texts[:2], texts[2:]))
        assert (a < b) == (str(a) < str(b)) and str(a) == texts[0] + texts[1]


def test_conversations_are_counted_edited_and_hashed(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 5, "user", "Hi?"),
        (2, None, None, "Who am I?"), (2, 4, "user", " \t"), (2, 5, "assistant", "You."),
        (3, 1, "assistant", "Yes."),
        (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ]
    rows += [(9, i, "ua"[i % 2] + "x", f"{i}.") for i in range(30_000)]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, audit int").repartition(4)
    space = Workspace(spark, "turn-repair-test")
    ordered = turn_repair.ordered_turns(space, turns)
    found = space.saved(turn_repair.find_repairs(ordered))
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    # The last question repeats the first one; in the next conversation, the missing role becomes the user's.
    assert got[1] == (2, 0, 2, 0, 1, 8, "KKKDD")
    assert got[2] == (0, 1, 0, 0, 1, 7, "RDK")
    assert got[3] == (0, 0, 0, 0, 0, 3, "IK")
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[9] == (0, 0, 0, 0, 0, 0, "K" * 30_000)
    repaired = turn_repair.apply_repairs(ordered, found)
    kept = [(r.edit, r.role, r.text) for r in repaired.where("conv_id = 2").orderBy("place").collect()]
    assert kept == [("R", "user", "Who am I?"), ("K", "assistant", "You.")]
    digests = {r.conv_id: r.sha256 for r in turn_repair.digests(repaired).collect()}
    assert digests[3] == hashlib.sha256(b"user:\nassistant:Yes.").hexdigest()
    assert digests[9] == hashlib.sha256("\n".join(f"{'ua'[i % 2]}x:{i}." for i in range(30_000)).encode()).hexdigest()
    assert turn_repair.find_repairs(ordered.limit(0)).count() == 0
