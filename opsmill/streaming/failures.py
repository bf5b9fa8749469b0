"""Failure runs and recent failures of each probe, kept current while probes arrive in any order."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor

from opsmill.streaming import kept
from opsmill.streaming.run_tree import RunTree, summary

#: Microseconds.
HOUR = 3_600_000_000

HOUR_STATE = "times array<long>, ids array<long>, failed array<boolean>"
OUTPUT = "target string, probe_id long, tu long, failed boolean, consecutive_failures long, window_failures long"


class ProbeHistory:
    """The probes of one target by the hour, (time, id, failed) in order.

    A run of failures that reaches an hour from before is looked up in a tree of
    summaries, so a late probe costs its own hour, the hours whose figures it
    changes, and a few steps of the tree, however long the history is.
    """

    def __init__(self, hours, nodes, window_us: int):
        self.hours, self.tree, self.window = hours, RunTree(nodes), window_us

    def _recent(self, probes: list, hour: int) -> list[int]:
        """Times of the failures that still count in the next hour."""
        return [t for t, _, failed in probes if failed and t + self.window > (hour + 1) * HOUR]

    def _figures(self, probes: list, run: int, recent: list[int]) -> tuple[dict, int]:
        """Run and recent failures of each probe, and the run that the hour hands on."""
        times = recent + [t for t, _, failed in probes if failed]
        figures = {}
        for t, i, failed in probes:
            run = run + 1 if failed else 0
            figures[t, i] = failed, run, bisect_right(times, t) - bisect_left(times, t - self.window + 1)
        return figures, run

    def add(self, new: dict[int, list]) -> dict[tuple[int, int], tuple]:
        """Take in probes by hour; returns the figures that are new or changed, by time and id."""
        changes, waiting, hour = {}, sorted(new), None
        while waiting or hour is not None:
            if hour is None:
                hour = waiting[0]
                old_run = run = self.tree.marked_before(hour)
                old_recent = recent = self._recent(self.hours.get(hour - 1, []), hour - 1)
            if waiting and waiting[0] == hour:
                waiting.pop(0)
            probes = self.hours.get(hour, [])
            own = sorted(probes + new.get(hour, []))
            before, old_run = self._figures(probes, old_run, old_recent)
            after, run = self._figures(own, run, recent)
            changes.update({k: v for k, v in after.items() if before.get(k) != v})
            if len(own) > len(probes):
                self.hours[hour] = own
                self.tree.put(hour, summary([p[2] for p in own]))
            old_recent, recent = self._recent(probes, hour), self._recent(own, hour)
            following = self.tree.neighbour(hour, 1)
            if old_recent != recent and following == hour + 1 or waiting and waiting[0] == hour + 1:
                hour += 1
            elif old_run != run and following is not None and not (waiting and waiting[0] <= following):
                hour, old_recent = following, self._recent(self.hours.get(following - 1, []), following - 1)
                recent = old_recent
            elif old_run != run and waiting:
                hour, old_recent = waiting[0], self._recent(self.hours.get(waiting[0] - 1, []), waiting[0] - 1)
                recent = old_recent
            else:
                hour = None
        return changes


class FailureRuns(StatefulProcessor):
    """Rows ``probe_id``, ``tu``, ``failed`` of one target to the figures that they set or change."""

    row = Row(*(field.split()[0] for field in OUTPUT.split(", ")))

    def __init__(self, window_seconds: int):
        self.window = window_seconds * 1_000_000

    def init(self, handle) -> None:
        self.hours = handle.getMapState("hours", "hour long", HOUR_STATE)
        self.nodes = handle.getMapState("nodes", kept.NODE_KEY, kept.NODE)

    def handleInputRows(self, key, rows, timerValues):
        hours = kept.KeptMap(self.hours, lambda probes: tuple(map(list, zip(*probes))), lambda r: list(zip(*r)))
        nodes = kept.KeptMap(self.nodes, kept.pack_node, kept.unpack_node)
        new: dict[int, list] = {}
        for r in rows:
            new.setdefault(r.tu // HOUR, []).append((r.tu, r.probe_id, r.failed))
        changes = ProbeHistory(hours, nodes, self.window).add(new)
        hours.save()
        nodes.save()
        for (t, i), figures in changes.items():
            yield self.row(key[0], i, t, *figures)

    def close(self) -> None:
        pass
