"""Captures are judged by the entries active at fetch time, as brute force does."""

from __future__ import annotations

import datetime as dt
import random

from blotter.llm import url_lists

CHANGES = "list_name string, entry string, changed_at timestamp_ntz, listed boolean, page_id string"
CAPTURES = "page_id bigint, url string, fetched_at timestamp_ntz, entry string, list_name string"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def covers(entry, host, path):
    if "/" in entry:
        return f"{host}/{path}/".startswith(entry + "/")
    return host == entry or host.endswith("." + entry)


def test_against_brute_force(spark):
    draw = random.Random(2)
    hosts = ["a.example.com", "b.a.example.com", "example.com", "badexample.com", "c.example.org"]
    entries = [*hosts, "com", "example.org/en", "c.example.org/en", "a.example.com/en/1"]
    changes = [(draw.choice("xy"), draw.choice(entries), day(draw.randrange(30)), draw.random() < 0.6, "") for _ in range(120)]
    captures = [(i, draw.choice(hosts), draw.choice(["", "en", "en/1", "en/12", "english"]), day(draw.randrange(-2, 32)))
                for i in range(400)]
    rows = [(i, f"https://www.{h}:8080/{p}?q=1#top", t, "", "") for i, h, p, t in captures]
    got = url_lists.judge_captures(spark.createDataFrame(rows + rows[:5], CAPTURES), spark.createDataFrame(changes, CHANGES))
    got = {r.page_id: r for r in got.collect()}
    assert len(got) == len(rows)
    for i, host, path, at in captures:
        active = set()
        for name, entry in {(c[0], c[1]) for c in changes}:
            past = [(c[2], c[3]) for c in changes if c[:2] == (name, entry) and c[2] <= at]
            if past and max(past)[1] and covers(entry, host, path):
                active.add((name, entry))
        assert got[i].lists == sorted({n for n, _ in active}) and got[i].entries == len(active), (host, path, at)
        assert got[i].blocked == bool(active)


def test_nulls_and_empty_tables(spark):
    changes = spark.createDataFrame([("x", None, day(1), True, ""), (None, "HTTP://A.b/", day(1), True, "")], CHANGES)
    captures = spark.createDataFrame([(1, None, day(2), "", ""), (2, "http://a.b", None, "", ""), (3, "http://a.b/c", day(2), "", "")],
                                     CAPTURES)
    got = {r.page_id: r.blocked for r in url_lists.judge_captures(captures, changes).collect()}
    assert got == {1: False, 2: False, 3: False}
    assert not url_lists.judge_captures(captures.limit(0), changes).count()
    assert url_lists.judge_captures(captures, changes.limit(0)).where("not blocked").count() == 3
