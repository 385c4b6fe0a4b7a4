"""Patterns, change points and distinct records against plain versions of them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

from clusterwatch import jobs
from clusterwatch.operators.alarms import CATEGORIES
from clusterwatch.operators.scoring import score_frame
from clusterwatch.schema import CATEGORICAL_COLUMNS, NUMERIC_FEATURES
from clusterwatch.sources.detector import load_detector
from clusterwatch.sources.tables import read_table


def scored(spark, folder, keep):
    return score_frame(read_table(spark, folder, "conn_records"), load_detector(spark, folder, 101), keep).collect()


def clean(value):
    return None if value is None else value.strip(" ").lower()


def test_patterns_match_all_combinations(spark, sf0001):
    flagged, total = Counter(), Counter()
    rows = scored(spark, sf0001, CATEGORIES)
    for r in rows:
        items = [f"{name}={clean(r[name])}" for name in CATEGORIES if r[name] is not None]
        for n in range(1, len(items) + 1):
            for pattern in combinations(items, n):
                total[pattern] += 1
                flagged[pattern] += r.flagged
    least = sum(r.flagged for r in rows) / 20
    want = {(" & ".join(p), len(p), n, total[p], n / total[p]) for p, n in flagged.items() if n >= least and n}
    got = jobs.flag_patterns(spark, sf0001).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 10


def plain_stretches(hours, limit):
    """``hours`` lists (hour, records, flagged)."""
    total, marked = sum(n for _, n, _ in hours), sum(g for *_, g in hours)
    best, place, n, g = -1, None, 0, 0
    for i, (_, records, flagged) in enumerate(hours[:-1]):
        n, g = n + records, g + flagged
        if abs(total * g - marked * n) > best:
            best, place = abs(total * g - marked * n), i + 1
    if place and best > limit * math.sqrt(total * marked * (total - marked)):
        return plain_stretches(hours[:place], limit) + plain_stretches(hours[place:], limit)
    return [(hours[0][0], hours[-1][0], total, marked, marked / total)]


def test_change_points_match_a_plain_loop(spark, sf001):
    hours = defaultdict(Counter)
    for r in scored(spark, sf001, ["service", "captured_at"]):
        hours[clean(r.service)][r.captured_at.replace(minute=0, second=0, microsecond=0), r.flagged] += 1
    want = set()
    for service, counts in hours.items():
        history = [(at, counts[at, True] + counts[at, False], counts[at, True]) for at in sorted({at for at, _ in counts})]
        want |= {(service, *stretch) for stretch in plain_stretches(history, 1.36)}
    got = jobs.change_points(spark, sf001).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > len(hours)


def test_distinct_records(spark, sf0001):
    parsed = {r.conn_id: r for r in read_table(spark, sf0001, "conn_records").selectExpr(
        "conn_id", "label", *CATEGORICAL_COLUMNS, *[f"try_cast({name} as double) {name}" for name in NUMERIC_FEATURES]).collect()}
    sets = defaultdict(list)
    for r in parsed.values():
        key = [clean(r[name]) for name in CATEGORICAL_COLUMNS]
        key += ["nan" if r[name] is not None and math.isnan(r[name]) else r[name] for name in NUMERIC_FEATURES]
        sets[tuple(key)].append(r)
    want = set()
    for rows in sets.values():
        normal, unlabelled = sum(r.label == "normal." for r in rows), sum(r.label is None for r in rows)
        other = len(rows) - normal - unlabelled
        want.add((min(r.conn_id for r in rows), len(rows), normal, other, unlabelled, normal > 0 < other))
    got = jobs.distinct_records(spark, sf0001).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) < len(parsed)
