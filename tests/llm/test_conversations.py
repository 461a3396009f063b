import hashlib
import heapq
import random

import pytest

from ferrule.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(rows):
    """The result of one conversation by a search over all edits, cheapest and least by letter first."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    fits = lambda last, role: role[:1] in {"": "su", "s": "u", "u": "a", "a": "u"}[last] and role != ""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())
        options = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                options += [(extra, "K", 1, role, text)] + [(2 + extra, "R", 1, other, text) for other in ("user", "assistant")]
        for price, letter, step, role, text in options:
            if fits(last, role):
                heapq.heappush(queue, (cost + price, audit + letter, at + step, role[:1], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("part_turns", [1, 3, 4096])
def test_repairs_equal_a_search_over_all_edits(spark, part_turns):
    # Made-up turns: mostly in turn, with lost, repeated, empty, unfinished and mislabelled ones, and two long conversations.
    chance = random.Random(part_turns)
    rows = []
    for conversation in (None, *range(40)):
        for turn in range(chance.choice([1, 2, 5, 9]) if conversation not in (3, 4) else 150):
            role = chance.choice(["user", "assistant"][turn % 2 :] * 3 + ["system", "tool", "", None, "user"]) if turn else "system"
            text = chance.choice([f"Text {turn}.", f"text {turn}", "Yes!", " \n", "", None, f"Why {turn}?  "])
            rows += [(conversation, chance.choice([turn, turn, turn, None, 3]), role, text, "x")] * chance.choice([1, 1, 1, 1, 2])
    expected = {c: cheapest([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    found = conversations.repair(spark.createDataFrame(rows, COLUMNS).repartition(5), part_turns)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected


def test_no_turns_and_very_long_ones(spark):
    # Made-up turns.
    long = [(1, 0, "user", "x" * 3_000_000, None), (1, 1, "assistant", "y" * 3_000_000 + ".", None), (1, 2, "user", "Thanks.", None)]
    found = conversations.repair(spark.createDataFrame(long, COLUMNS)).first()
    assert (found["truncated"], found["cost"], found["audit"]) == (1, 3, "KKKI")
    assert conversations.repair(spark.createDataFrame([], COLUMNS)).count() == 0


def test_a_guess_is_corrected_until_both_runs_meet():
    turns = [conversations.Kind(initial, "") for initial in "uauauauuauaua"]
    for real in ((0, 4, 2, 0), (2, 0, 0, 2), (0, 0, 0, 0), (3, 1, 0, 2)):
        for guess in ((0, 4, 2, 0), (0, 0, 0, 0)):
            assert conversations.rerun(turns, conversations.costs_ahead(turns, guess), guess, real) == conversations.costs_ahead(turns, real)
