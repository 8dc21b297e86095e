"""Repair of conversations against a search of all edits. All turns are made up."""

import random
from functools import cache
from hashlib import sha256

from tillwright.llm.turn_repair import TURNS, cheapest_edits, conversation_hashes, repair_turns


def _searched(turns: str) -> tuple[int, str]:
    """The least (cost, edits) over all ways to end as an optional s and pairs of u and a."""
    moves = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(at: int, last: str, inserts: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def then(cost: int, edit: str, *rest) -> None:
            more = best(*rest)
            found.append((cost + more[0], edit + more[1]))

        for role in "ua":
            if (last, role) in moves and inserts < 2:
                then(5, "I", at, role, inserts + 1)
        if at < len(turns):
            turn = turns[at]
            then(2, "D", at + 1, last, 0)
            if turn != "x":
                extra = 5 if turn.isupper() else 0
                if (last, turn.lower()) in moves:
                    then(extra, "K", at + 1, turn.lower(), 0)
                for role in "ua":
                    if (last, role) in moves:
                        then(1 + extra, "R", at + 1, role, 0)
        return min(found, default=(10**6, ""))

    return best(0, "", 0)


def test_cheapest_edits_match_a_search():
    rng = random.Random(5)
    cases = ["", *TURNS] + ["".join(rng.choices(TURNS, k=rng.randint(2, 14))) for _ in range(3000)]
    for turns in cases:
        assert cheapest_edits(turns) == _searched(turns), turns


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "user", "Well?"), (2, 0, "user", "Well?"), (2, 3, "assistant", " \t"), (2, 4, "assistant", "no end"), (2, 5, "assistant", "Yes. \n"),
        (3, None, None, "Who?"), (3, 7, "assistant", None),
        (4, 0, "system", "Be brief."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, step string")
    summary, repaired = repair_turns(turns)
    found = {r.conv_id: tuple(r)[1:] for r in summary.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 1, 1, 1, 3, 6, "KDDDK"),
        3: (0, 1, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 0, 0, 2, "D"),
    }
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.step)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {1: ["user:Hello.", "assistant:Hi!"], 2: ["user:Well?", "assistant:Yes. \n"]}
    hashes = {r.conv_id: r.repaired_sha256 for r in conversation_hashes(repaired).collect()}
    assert hashes == {c: sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_a_long_conversation(spark):
    # Longer than the stretches that tasks put together.
    turns = spark.range(9001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Line ', id, '.') text")
    summary, repaired = repair_turns(turns)
    (row,) = summary.collect()
    assert (row.cost, row.audit, row.illegal) == (2, "K" * 9000 + "D", 0) and repaired.count() == 9000


def test_no_conversations(spark):
    summary, repaired = repair_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert summary.count() == 0 and repaired.count() == 0 and conversation_hashes(repaired).count() == 0
