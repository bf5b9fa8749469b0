"""How long a condition on a series has held, kept current while samples arrive.

A series is evaluated at every multiple of ``STEP``: its value there is its latest
sample, unless that is ``LOOKBACK`` old.  Samples are kept by the hour.  A late
sample changes the times it reaches and those behind them whose run it breaks,
joins or moves; only they are evaluated again.
"""

from __future__ import annotations

import math
from bisect import bisect_right

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor

from opsmill.streaming.kept import KeptMap

#: Microseconds.
STEP, LOOKBACK, HOUR = 60_000_000, 300_000_000, 3_600_000_000

HOUR_STATE = "times array<long>, figures array<double>, holds array<boolean>, done long, since long"
OUTPUT = "t long, value double, active_at long, gone boolean"


def later_of(a: tuple, b: tuple) -> tuple:
    """Of two (time, value, holds) with the same time the one with the greater value; NaN is the greatest."""
    return a if math.isnan(a[1]) or a[1] >= b[1] else b


def merged(samples: list[tuple], new: list[tuple]) -> list[tuple]:
    """Samples by time, one for each time."""
    by_time = {s[0]: s for s in samples}
    for s in new:
        by_time[s[0]] = later_of(s, by_time[s[0]]) if s[0] in by_time else s
    return sorted(by_time.values(), key=lambda s: s[0])


class Timeline:
    """Rows of one series and condition: the times at which it holds, and since when it has held without a miss.

    ``hours`` maps an hour to (samples, last time evaluated, start of the run that
    holds then); it can be a dictionary or a mapping kept in a stream's state.
    """

    def __init__(self, hours):
        self.hours = hours

    def _at(self, hour: int) -> tuple:
        return self.hours.get(hour) or ([], hour * HOUR - STEP, None)

    def _tail(self, hour: int) -> tuple:
        """What the hour hands on: its last sample, and the run that holds at its last time."""
        samples, done, since = self._at(hour)
        return (samples[-1] if samples else None), (since if done == (hour + 1) * HOUR - STEP else None)

    @staticmethod
    def _evaluate(samples: list, tail: tuple, hour: int, until: int) -> tuple[dict, int | None]:
        """Rows by time up to ``until``, and the start of the run that holds at the last time."""
        last, since = tail
        rows, at = {}, 0
        for t in range(hour * HOUR, until + 1, STEP):
            while at < len(samples) and samples[at][0] <= t:
                last = samples[at]
                at += 1
            if last and last[2] and t - last[0] < LOOKBACK:
                since = t if since is None else since
                rows[t] = (last[1], since)
            else:
                since = None
        return rows, since

    def advance(self, new: dict[int, list], now: int) -> tuple[dict, set[int]]:
        """Take in samples by hour and evaluate all times up to ``now``.

        Returns the rows that are new or changed by time, None for those that no
        longer hold, and the times at which the series must be looked at again
        if nothing arrives.
        """
        changes, later = {}, set()
        waiting, hour = sorted(new), None
        old = tail = (None, None)
        while waiting or hour is not None:
            if hour is None:
                hour = waiting[0]
                old = tail = self._tail(hour - 1)
            if waiting and waiting[0] == hour:
                waiting.pop(0)
            samples, done, since = self._at(hour)
            own = merged(samples, new.get(hour, []))
            end = (hour + 1) * HOUR - STEP
            until = max(done, min(end, now))
            before, _ = self._evaluate(samples, old, hour, done)
            after, run = self._evaluate(own, tail, hour, until)
            changes.update({t: after.get(t) for t in {**before, **after} if before.get(t) != after.get(t)})
            self.hours[hour] = (own, until, run)
            if until < end:
                upcoming = self._next(own, tail[0], run, until)
                if upcoming is not None and upcoming <= end:
                    later.add(upcoming)
            # The next hour depends on the last sample, while it is fresh, and on the run that reaches it.
            old = self._reaching(samples[-1] if samples else old[0], since if done == end else None, hour + 1)
            tail = self._reaching(own[-1] if own else tail[0], run if until == end else None, hour + 1)
            if tail != (None, None) and (hour + 1) * HOUR > now:
                if tail[0] and tail[0][2]:
                    later.add((hour + 1) * HOUR)
                hour = None
            elif old != tail or (waiting and waiting[0] == hour + 1):
                hour += 1
            else:
                hour = None
        return changes, later

    @staticmethod
    def _reaching(last: tuple | None, since: int | None, hour: int) -> tuple:
        return (last if last and hour * HOUR - last[0] < LOOKBACK else None), since

    @staticmethod
    def _next(samples: list, last: tuple | None, run: int | None, done: int) -> int | None:
        """The next time at which the condition can start, go on or end."""
        if run is not None:
            return done + STEP
        at = bisect_right(samples, done, key=lambda s: s[0])
        return next((-(-s[0] // STEP) * STEP for s in samples[at:] if s[2]), None)


class ConditionRuns(StatefulProcessor):
    """Rows ``tsu``, ``value``, ``holds`` of one series and condition to changes of its timeline.

    A timer wakes the series when the clock reaches the next time at which its
    condition can go on, so an alert whose samples stop ends without any input.
    """

    def __init__(self, keys: list[str]):
        self.row = Row(*keys, "t", "value", "active_at", "gone")

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getMapState("hours", "hour long", HOUR_STATE)

    def _advance(self, key, new: dict[int, list], clock: int):
        hours = KeptMap(self.state, lambda v: ([s[0] for s in v[0]], [s[1] for s in v[0]], [s[2] for s in v[0]], *v[1:]),
                        lambda r: (list(zip(r[0], r[1], r[2])), r[3], r[4]))
        changes, later = Timeline(hours).advance(new, clock // STEP * STEP)
        hours.save()
        for t in later:
            self.handle.registerTimer(t // 1000)
        for t, row in changes.items():
            yield self.row(*key, t, *(row or (None, None)), row is None)

    def handleInputRows(self, key, rows, timerValues):
        new: dict[int, list] = {}
        for r in rows:
            new.setdefault(r.tsu // HOUR, []).append((r.tsu, r.value, r.holds))
        # The stream's clock is at least at the series' newest sample, so all times up to it are evaluated now.
        newest = max(s[0] for s in new[max(new)])
        yield from self._advance(key, new, max(newest, timerValues.getCurrentWatermarkInMs() * 1000))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        hour = expiredTimerInfo.getExpiryTimeInMs() * 1000 // HOUR
        yield from self._advance(key, {hour: []}, timerValues.getCurrentWatermarkInMs() * 1000)

    def close(self) -> None:
        pass
