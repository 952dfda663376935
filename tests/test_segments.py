"""Tables changed by single commits: whole old or whole new stretches, also after a stop."""

import random

import pytest

from gavel.plans import exports
from gavel.sources import segments as seg
from tests.test_exports import START, events, multiset

SCHEMA = "position bigint, value string"


def rows(spark, positions, value):
    return spark.createDataFrame([(p, value) for p in positions], SCHEMA)


def held(spark, path, spans=None):
    return sorted((r.position, r.value) for r in seg.read_segments(spark, path, "position", SCHEMA, spans).collect())


def test_replaced_spans_equal_a_plain_dictionary(spark, scratch):
    random.seed(3)
    want = {}
    for run in range(8):
        lo, hi = sorted(random.sample(range(40), 2))
        spans = [(lo, hi)] if run % 3 else [(lo, (lo + hi) // 2), ((lo + hi) // 2 + 1, hi + 1)]
        inside = [p for p in range(42) if any(a <= p < b for a, b in spans)]
        new = [p for p in inside if random.random() < 0.5]
        seg.replace_spans(rows(spark, new, f"run {run}"), scratch, spans)
        want = {p: v for p, v in want.items() if p not in inside} | dict.fromkeys(new, f"run {run}")
        assert held(spark, scratch) == sorted(want.items())
    assert held(spark, scratch, [(5, 9), (20, 21)]) == sorted((p, v) for p, v in want.items() if 5 <= p < 9 or p == 20)
    seg.merge_segments(spark, scratch, "position", {seg.ROWS: SCHEMA}, 0, 50)
    assert len({s.folder for s in seg.segments(spark, scratch)}) == 1
    assert held(spark, scratch) == sorted(want.items())
    assert seg.remove_unused(spark, scratch) == []
    assert held(spark, scratch) == sorted(want.items())


def test_folders_of_other_processes_are_never_removed(spark, scratch, monkeypatch):
    for value in "ab":
        seg.replace_spans(rows(spark, [1], value), scratch, [(0, 2)])
    monkeypatch.setattr(seg, "_made", set())
    unused = seg.remove_unused(spark, scratch)
    assert len(unused) == 2 and unused == seg.remove_unused(spark, scratch)
    assert held(spark, scratch) == [(1, "b")]


def test_gaps_and_missing_intervals(spark, scratch):
    listed = [seg.Segment(2, 4, "a"), seg.Segment(6, 8, "b")]
    assert seg.gaps(listed, 0, 10) == [(0, 2), (4, 6), (8, 10)]
    assert seg.gaps(listed, 3, 7) == [(4, 6)]
    assert seg.gaps([], 3, 7) == [(3, 7)]
    assert exports.missing_spans(spark, scratch, START, START + 240_000) == [(START, START + 240_000)]
    exports.export_events_interval(events(spark), exports.DEFAULT_EXECUTION_TIME, scratch, f"{scratch}_staging")
    span = (START - 120_000, START + 360_000)
    assert exports.missing_spans(spark, scratch, *span) == [(START - 120_000, START), (START + 120_000, START + 360_000)]


@pytest.mark.parametrize("stop_at", ["rows", "counts", "commit"])
def test_a_stopped_reload_leaves_the_old_span(spark, scratch, monkeypatch, stop_at):
    span = (START - 120_000, START + 5 * 120_000)
    exports.backfill_events(events(spark), scratch, *span)
    before, counts = multiset(exports.events_table(spark, scratch)), multiset(exports.load_counts(spark, scratch))
    corrected = events(spark).where("distinct_id NOT IN ('u1', 'u4')")
    day = (START, START + 4 * 120_000)

    write, commit = seg.Load.write, seg.Load.commit

    def stopping_write(self, found, table=seg.ROWS):
        done = write(self, found, table)
        if table == stop_at:
            raise KeyboardInterrupt
        return done

    def stopping_commit(self):
        if stop_at == "commit":
            raise KeyboardInterrupt
        commit(self)

    with monkeypatch.context() as patch:
        patch.setattr(seg.Load, "write", stopping_write)
        patch.setattr(seg.Load, "commit", stopping_commit)
        with pytest.raises(KeyboardInterrupt):
            exports.backfill_events(corrected, scratch, *day)
    assert multiset(exports.events_table(spark, scratch)) == before
    assert multiset(exports.load_counts(spark, scratch)) == counts

    for _ in range(2):
        exports.backfill_events(corrected, scratch, *day)
        left = multiset(exports.events_table(spark, scratch))
        assert left == [r for r in before if not (day[0] <= r[6] < day[1] and r[2] in ("u1", "u4"))]
    rows_of = {r["interval_start"] - START: r["rows"] for r in exports.load_counts(spark, scratch).collect()}
    assert rows_of == {-120_000: 1, 0: 3, 120_000: 0, 240_000: 0, 360_000: 1, 480_000: 0}  # u4 was alone in its interval


def test_compacting_keeps_rows_and_counts(spark, scratch):
    span = (START - 120_000, START + 360_000)
    exports.backfill_events(events(spark), scratch, span[0], START)
    exports.export_events_interval(events(spark), exports.DEFAULT_EXECUTION_TIME, scratch, f"{scratch}_staging")
    exports.catch_up_events(events(spark), scratch, *span)
    before = multiset(exports.events_table(spark, scratch)), multiset(exports.load_counts(spark, scratch))
    exports.compact_table(spark, scratch, exports.EVENTS, *span)
    assert len(seg.segments(spark, scratch)) == 1
    assert (multiset(exports.events_table(spark, scratch)), multiset(exports.load_counts(spark, scratch))) == before
    assert exports.missing_spans(spark, scratch, *span) == []
