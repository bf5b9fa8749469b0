"""What the streams keep for each key, against versions that look at all rows again; all rows are made up."""

from __future__ import annotations

import math
import random

import pytest
from opsmill.streaming.conditions import HOUR, LOOKBACK, STEP, Timeline, merged
from opsmill.streaming.failures import ProbeHistory


def in_batches(rng: random.Random, rows: list, late: int) -> list[list]:
    """Rows mostly in order of their first field, some later by ``late``, in up to six batches."""
    order = sorted(rows, key=lambda r: r[0] + rng.choice([0, 0, 0, 0, late]))
    n = rng.randint(1, 6)
    return [order[len(rows) * i // n:len(rows) * (i + 1) // n] for i in range(n)]


def by_hour(rows: list) -> dict[int, list]:
    hours: dict[int, list] = {}
    for row in rows:
        hours.setdefault(row[0] // HOUR, []).append(row)
    return hours


def whole_timeline(samples: list, now: int) -> dict:
    rows, since = {}, None
    samples = merged([], samples)
    for t in range(-(-samples[0][0] // STEP) * STEP, now + 1, STEP):
        last = max((s for s in samples if s[0] <= t), key=lambda s: s[0])
        if last[2] and t - last[0] < LOOKBACK:
            since = t if since is None else since
            rows[t] = last[1], since
        else:
            since = None
    return rows


@pytest.mark.parametrize("seed", range(60))
def test_timeline_with_late_samples_and_timers(seed):
    rng = random.Random(seed)
    start, minutes = 1000 * HOUR, rng.choice([30, 200, 400])
    times = [start + rng.randrange(minutes * 60) * 1_000_000 for _ in range(rng.choice([4, 40, minutes]))]
    samples = [(t, v := float(rng.randrange(4)), v > 0) for t in times]
    hours, timers, rows, seen, now = {}, set(), {}, [], -STEP

    def advance(new):
        changes, later = Timeline(hours).advance(new, now)
        timers.update(later)
        for t, row in changes.items():
            rows[t] = row
            if row is None:
                del rows[t]

    for batch in in_batches(rng, samples, 3 * HOUR):
        seen += batch
        advance(by_hour(batch))
        assert not batch or rows == whole_timeline(seen, now)
        now = max((s[0] for s in seen), default=now) // STEP * STEP
        while due := [t for t in timers if t <= now]:
            timers.discard(min(due))
            advance({min(due) // HOUR: []})
        assert not seen or rows == whole_timeline(seen, now)


def test_alert_ends_by_timer_alone():
    hours: dict = {}
    start = 5000 * HOUR
    changes, later = Timeline(hours).advance({5000: [(start, 1.0, True)]}, start)
    assert changes == {start: (1.0, start)} and later == {start + STEP}
    changes, later = Timeline(hours).advance({5000: []}, start + 20 * STEP)
    assert sorted(changes) == [start + i * STEP for i in range(1, 5)] and not later


def test_of_samples_with_equal_time_the_greatest_counts():
    assert merged([(1, 2.0, False)], [(1, 1.0, False), (1, math.nan, True), (1, 9.0, False)])[0][2] is True


@pytest.mark.parametrize("seed", range(60))
def test_probe_history_with_late_probes(seed):
    rng = random.Random(seed)
    hours, window = rng.choice([2, 10, 5000]), 360_000_000
    probes = [(HOUR * 9000 + rng.randrange(hours * 3600) * 1_000_000, i, rng.random() < rng.choice([0.3, 0.97]))
              for i in range(rng.choice([5, 40, 120]))]
    kept, nodes, figures, seen = {}, {}, {}, []
    for batch in in_batches(rng, probes, 5 * HOUR):
        figures.update(ProbeHistory(kept, nodes, window).add(by_hour(batch)))
        seen = sorted(seen + batch)
        run, want = 0, {}
        for t, i, failed in seen:
            run = run + 1 if failed else 0
            want[t, i] = failed, run, sum(x for u, _, x in seen if t - window < u <= t)
        assert figures == want
