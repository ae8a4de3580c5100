"""Visits from a stream of events equal those found by going through the events one by one."""

from __future__ import annotations

import datetime as dt
import random

from starwright.sources import runs
from starwright.streaming.event_sessions import EVENT_SCHEMA, ingest_events, sessions

START = dt.datetime(2024, 3, 31, 0, 30)


def event(number, minutes, user, kind="view", value=None):
    return (number, None if minutes is None else START + dt.timedelta(minutes=minutes), user, kind, value, None)


def visits(events, gap=30):
    """Brute force: sort a user's different events and cut where they are far apart."""
    out = []
    for user in {e[2] for e in events} - {None}:
        group = []
        for e in sorted((e for e in set(events) if e[2] == user and e[1]), key=lambda e: e[1]):
            if group and e[1] - group[-1][1] >= dt.timedelta(minutes=gap):
                out.append(group)
                group = []
            group.append(e)
        if group:
            out.append(group)
    bought = [[e[4] or 0 for e in g if e[3] == "purchase"] for g in out]
    return sorted((g[0][2], g[0][1], g[-1][1], len(g), len(b), float(sum(b))) for g, b in zip(out, bought, strict=True))


def test_visits_count_late_and_repeated_events_once(spark):
    rng = random.Random(11)
    kinds = ["view", "purchase", "Purchase", None]
    # Whole minutes make gaps of exactly 30 minutes common; user 1 has most of the events.
    events = [event(i, rng.randrange(0, 3000), rng.choice([1, 1, 1, 2, 3]), rng.choice(kinds), rng.choice([None, 2.5, 7.0])) for i in range(250)]
    events += [event(900, 5000, 4), event(901, 5030, 4), event(902, 5059, 4)]
    events += [event(903, None, 4), event(904, 10, None), event(900, 5001, 4)]
    arriving = events + events[::5]
    rng.shuffle(arriving)

    root = runs.scratch_root(spark, "events-test")
    found = None
    # Three deliveries, each followed by a run that starts from the stored progress.
    for start in range(3):
        spark.createDataFrame(arriving[start::3], EVENT_SCHEMA).repartition(2).write.mode("append").parquet(f"{root}/incoming")
        found = ingest_events(spark, f"{root}/incoming", f"{root}/events", f"{root}/progress", files_per_batch=1)
    assert found.count() == len(arriving)
    assert {r["event_id"] for r in found.where("quarantined").collect()} == {903, 904}
    assert sorted(tuple(r) for r in sessions(found).collect()) == visits(events)
    assert sorted(tuple(r) for r in sessions(found, gap_minutes=7).collect()) == visits(events, gap=7)
    assert sessions(found.where("false")).collect() == []
