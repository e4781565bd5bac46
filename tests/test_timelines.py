"""Tests that sessions and as-of joins match a reference, even with hot keys split into ranges."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import groupby, pairwise

import pytest

from metricrank.operators import sessions
from metricrank.operators.timeline import Timeline, asof_join
from metricrank.runtime import GROUP_ROWS_KEY, TASK_ROWS_KEY, create_small_df
from metricrank.sources.tables import SCHEMAS
from tests.helpers import sorted_rows
from tests.test_skew import max_partition_rows, get_executed_plan

START = datetime(1969, 12, 31, 20, tzinfo=timezone.utc)
GAP = timedelta(minutes=30)


def make_usage_rows():
    """Generate usage rows: user -1 has one long session, 0 many short ones, 1 many duplicates."""
    rng = random.Random(5)
    rows = [(1, 7, START)] * 500
    gaps = [timedelta(0), timedelta(minutes=7), GAP, GAP + timedelta(microseconds=1)]
    for user, n_rows in {-1: 700, 0: 600, 1: 5, 2: 1, 3: 40}.items():
        time = START
        for _ in range(n_rows):
            time += rng.choice(gaps[:3] if user == -1 else gaps)
            rows.append((user, rng.randrange(9), time))
    rng.shuffle(rows)
    return rows


ROWS = make_usage_rows()


def reference_sessions():
    """Return the expected sessions as ``{(user, session_no): [(time, item), ...]}``."""
    events_by_session = {}
    for user, events in groupby(
        sorted((u, t, i) for u, i, t in ROWS), key=lambda row: row[0]
    ):
        session_no, previous_time = 0, None
        for _, time, item in events:
            session_no += previous_time is None or time - previous_time > GAP
            events_by_session.setdefault((user, session_no), []).append((time, item))
            previous_time = time
    return events_by_session


def make_usage_df(spark):
    rows_with_nulls = [(None, 1, START), (3, None, START), (3, 1, None)]
    return create_small_df(spark, ROWS + rows_with_nulls, SCHEMAS["usage_holdout"])


def collect_sorted_tuples(df):
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


def test_sessions_are_merged_across_range_boundaries(session):
    assert collect_sorted_tuples(sessions.sessionize(make_usage_df(session))) == [
        (
            *key,
            events[0][0],
            events[-1][0],
            events[0][1],
            events[-1][1],
            len(events),
            len({i for _, i in events}),
        )
        for key, events in reference_sessions().items()
    ]
    assert len(reference_sessions()[-1, 1]) == 700


def test_transitions_are_counted_across_range_boundaries(cramped):
    transitions = [
        (from_item, to_item, user)
        for (user, _), events in reference_sessions().items()
        for (_, from_item), (_, to_item) in pairwise(events)
        if from_item != to_item
    ]
    pair_counts, user_counts = (
        Counter(row[:2] for row in rows) for rows in (transitions, set(transitions))
    )
    totals = Counter(row[0] for row in transitions)
    assert collect_sorted_tuples(sessions.item_transitions(make_usage_df(cramped))) == [
        (*pair, n, user_counts[pair], n / totals[pair[0]])
        for pair, n in sorted(pair_counts.items())
    ]


def test_sessionize_shuffles_once_without_hot_keys(spark):
    assert (
        get_executed_plan(sessions.sessionize(make_usage_df(spark))).count("Exchange")
        == 1
    )


def make_short_sessions(spark, n_rows):
    """Return usage with two rows per user, in a Spark session limited to 200 rows per task."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, "200")
    columns = "id DIV 2 AS user_id", "7L AS item_id", "timestamp_seconds(id) AS used_at"
    return session.range(n_rows).selectExpr(*columns)


@pytest.mark.parametrize("n_rows", [2000, 8000])
def test_sessionize_partition_size_stays_bounded_as_input_grows(spark, n_rows):
    sessions_df = sessions.sessionize(make_short_sessions(spark, n_rows))
    assert get_executed_plan(sessions_df).count("Exchange") == 1
    assert sessions_df.count() == n_rows / 2 and max_partition_rows(sessions_df) < 150


def test_pair_counts_have_bounded_partition_size(spark):
    counts_df = sessions.count_sessions_per_pair(make_short_sessions(spark, 4000))
    assert collect_sorted_tuples(counts_df) == [(user, 7, 2, 1) for user in range(2000)]
    assert max_partition_rows(counts_df) < 150


def test_hot_user_pair_counts_have_bounded_partition_size(spark):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_KEY, "100")
    session.conf.set(TASK_ROWS_KEY, "200")
    columns = (
        "id % 2 AS user_id",
        "id % 2000 AS item_id",
        "timestamp_seconds(id * 999) AS used_at",
    )
    counts_df = sessions.count_sessions_per_pair(
        session.range(4000).selectExpr(*columns)
    )
    assert collect_sorted_tuples(counts_df) == sorted(
        (item % 2, item, 2, 2) for item in range(2000)
    )
    assert max_partition_rows(counts_df) < 150


def test_hot_user_sessions_are_independent_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_KEY, "100")
    session.conf.set(TASK_ROWS_KEY, "40")
    expected, actual = (
        collect_sorted_tuples(sessions.sessionize(make_usage_df(s)))
        for s in (spark, session)
    )
    assert actual == expected


@pytest.mark.parametrize("time", ["id", "0"])
def test_hot_key_is_split_across_partitions_even_with_identical_rows(cramped, time):
    df = cramped.range(4000, numPartitions=8).selectExpr("7 AS key", f"{time} AS time")
    lagged_df = Timeline.of(df, "key", ["time"]).with_previous("before", "time").rows()
    assert lagged_df.filter("before IS NULL").count() == 1
    assert max_partition_rows(lagged_df.filter("before IS NOT NULL")) < 2100


def test_asof_join_matches_brute_force_search(session):
    rng = random.Random(2)
    keys = [None, 1, 2, 3, *[7] * 6, *[8] * 3]
    rows = [
        (rng.choice(keys), rng.choice([None, *range(60)]), n % 50) for n in range(1500)
    ]
    versions = [
        (rng.choice([None, 1, 2, 7, 7]), rng.randrange(10, 70), n, -n)
        for n in range(200)
    ]
    # Hot key 8 has a single, null-valued version that must carry forward across all its ranges.
    versions += [(8, 2, 900, None), (1, None, 901, 5)] + versions[:20]

    def find_effective_version(key, time):
        key_versions = [v[1:] for v in versions if key is not None and v[0] == key]
        candidates = [
            v for v in key_versions if v[0] is None or time is not None and v[0] <= time
        ]
        return max(candidates, key=lambda v: (v[0] or 0, v[1]), default=(None,) * 3)

    joined_df = asof_join(
        create_small_df(session, rows, "key INT, time INT, row INT"),
        create_small_df(session, versions, "key INT, since INT, tie INT, version INT"),
        *("key", "time", "since", "tie"),
    )
    assert Counter(sorted_rows(joined_df)) == Counter(
        (*row, *find_effective_version(*row[:2])) for row in rows
    )
