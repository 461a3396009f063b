import json
from datetime import timedelta

import pytest

from ferrule.plans import results
from ferrule.plans.sql import compose
from models import table
from oracle import assert_same


def _loads(text):
    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _replay(base):
    """Apply every change one by one in seq order (the plain definition of the merge)."""
    changes = {r["seq"]: r for r in table(base, "result_changes")}
    as_of = max(r["received_at"] for r in changes.values())
    lists, last = {}, {}
    for seq in sorted(changes):
        c = changes[seq]
        job = c["job_id"]
        last[job] = c
        cur = lists.setdefault(job, [])
        if c["op"] == "clear":
            lists[job] = []
        elif c["op"] == "put_all":
            items = (_loads(c["payload"]) or {}).get("results") or []
            lists[job] = [(e.get("rowIndex"), seq, i, e) for i, e in enumerate(items)]
        else:
            e = _loads(c["payload"]) or {}
            if c["row_index"] is not None:
                for i, old in enumerate(cur):
                    if old[0] == c["row_index"]:
                        cur[i] = (c["row_index"], seq, 0, e)
                        break
                else:
                    cur.append((c["row_index"], seq, 0, e))
            else:
                cur.append((None, seq, 0, e))
    out = set()
    for job, items in lists.items():
        c = last[job]
        ttl = c["ttl_s"] if c["ttl_s"] is not None else 86400
        if c["received_at"] + timedelta(seconds=ttl) < as_of:
            continue
        items = sorted(items, key=lambda x: (x[0] if x[0] is not None else 999999, x[1], x[2]))
        for pos, (ri, seq, _, e) in enumerate(items, 1):
            matched = e.get("matched") is True or e.get("bestMatch") is not None
            out.add((job, pos, ri, seq, matched))
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_results_merge_equals_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {tuple(r) for r in results.q_job_results_merge(spark, base).collect()}
    assert got == _replay(base)


def test_job_summary(spark, sf01):
    per_job = {}
    for job, _, _, _, matched in _replay(sf01):
        t, m = per_job.get(job, (0, 0))
        per_job[job] = (t + 1, m + int(matched))
    expected = {(j, t, m, t - m) for j, (t, m) in per_job.items()}
    assert {tuple(r) for r in results.q_job_summary(spark, sf01).collect()} == expected


def test_job_results_read(spark, sf01):
    merged = _replay(sf01)
    asked = {r["job_id"] for r in table(sf01, "search_requests")}
    have = {j for j, *_ in merged}
    got = results.q_job_results_read(spark, sf01).collect()
    assert {r.job_id for r in got} == asked
    for r in got:
        assert r.found == (r.job_id in have)
        assert (r.position == 0) == (not r.found)


@pytest.mark.parametrize("name,fn", [("cache_state", results.q_cache_state), ("cache_prefix_listing", results.q_cache_prefix_listing)])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_cache_matches_sql(spark, request, folder, name, fn):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), base, compose(name))
