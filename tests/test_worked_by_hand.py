"""Test the built-in jobs against hand-computed results on data with ties, duplicates and nulls.

All vectors lie on one axis. Items 11 and 12 have the same vector, item 99 and user 4 have no
vector, and user 3 has no usage. The malformed lines are synthetic.
"""

import math
from datetime import datetime, timedelta, timezone

import pytest

from metricrank.plans import storage
from metricrank.sources.versions import publish, read_published
from tests.helpers import sorted_rows
from tests.odd_tables import write_tables

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
DAY, HOUR = timedelta(days=1), timedelta(hours=1)


def at(position):
    return [float(position)] + [0.0] * 9


ON_TIME_PAIRS = [(1, 10)] * 10 + [
    (4, 10),
    (4, 12),
    (4, 13),
    (4, 13),
    (None, 10),
    (1, None),
]
HELD_OUT = [(1, 11), (1, 11), (1, 10), (1, 14), (2, 12), (3, 10), (None, 11)]
SCORING_REQUESTS = [
    (7, 1, 12),
    (7, 1, 11),
    (7, 1, 11),
    (7, 1, 99),
    (7, None, 10),
    (8, 4, 13),
    (8, 4, 10),
]
EVAL_SET_LINES = [
    "1|10|11,11,14",
    "1|10|11,11,14",
    "1|10|99",
    "4|10|11",
    "2|13|14",
    "2|13",
]
USAGE_LINES = ["t|1|2", "", "t| 1|2", "t|1|", "t|1|2"]
TABLES = {
    "user_factors": [
        (user, at(position), 0.0) for user, position in {1: 0, 2: 3, 3: 1}.items()
    ],
    "item_factors": [
        (10 + n, at(position), 0.0) for n, position in enumerate([0, 1, 1, 3, 5])
    ],
    "usage_log": [(*pair, NOON, NOON) for pair in ON_TIME_PAIRS]
    + [
        (2, 10, NOON, NOON + DAY),
        (2, 13, NOON, NOON + DAY + HOUR),
        (2, 99, None, NOON),
    ],
    "usage_holdout": [(*pair, NOON) for pair in HELD_OUT],
    "score_requests": [(*request, NOON) for request in SCORING_REQUESTS],
    "checkpoint_lines": [("valid", line) for line in EVAL_SET_LINES],
    "usage_lines": [("a", n, line) for n, line in enumerate(USAGE_LINES, 1)]
    + [("b", 1, "|-1|+2|x")],
    "factor_updates": [(1, 1, at(9), 0.0, NOON), (3, 1, [1.0], 0.0, NOON + HOUR)]
    + [(2, 1, at(5), 0.0, NOON)] * 2,
}

# For user 1, item 11 (held out twice) has rank 1, behind the tied item 12, and item 14 has rank 2.
# For user 2, item 12 has rank 2.
FIRST_SCORE = (2 / math.log2(3) + 0.5) / 3
SUPPORT_THRESHOLDS = (1, 5, 10, 25, 50)
RETAINED_COUNTS = {(user, item): (10, 1, 1) for user in (5, 10) for item in (1, 5, 10)}
RETAINED_COUNTS |= {(1, 1): (17, 3, 4), (1, 5): (12, 3, 1), (1, 10): (12, 3, 1)}
UNSEEN_ITEM_DISTANCES = {
    1: {11: 1, 12: 1, 13: 9, 14: 25},
    2: {11: 4, 12: 4, 14: 4},
    3: {10: 1, 11: 0, 12: 0, 13: 4, 14: 16},
}
NEIGHBOURS = {
    10: [(11, 1), (12, 1), (13, 9), (14, 25)],
    11: [(12, 0), (10, 1), (13, 4), (14, 16)],
    12: [(11, 0), (10, 1), (13, 4), (14, 16)],
    13: [(11, 4), (12, 4), (14, 4), (10, 9)],
    14: [(13, 4), (11, 16), (12, 16), (10, 25)],
}


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("world"), TABLES)


def test_invalid_updates_are_quarantined(spark, world, folder, monkeypatch):
    monkeypatch.setattr(storage, "run_folder", lambda spark, job: folder)
    storage.validate_factor_updates(spark, world)
    rejected_df = read_published(spark, folder).select("update_id", "verdict")
    assert sorted_rows(rejected_df) == [(3, "wrong_length")]
