"""Generate a small synthetic dataset covering the edge cases of the input tables.

Includes nulls, duplicates, min and max 64-bit ids, pre-epoch timestamps, many identical vectors
and tied distances, deliberately malformed lines, and hot keys that make up a third of their table.
"""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from metricrank.sources.tables import SCHEMAS

LEAST, GREATEST = -(2**63), 2**63 - 1
USERS = [
    -1,
    0,
    LEAST,
    GREATEST,
    -257,
    255,
    511,
    *range(1, 40),
    *range(256, 256 * 120, 256),
]
ITEMS = [7, 0, -1, LEAST, GREATEST, *range(100, 135)]
HOT_USER, HOT_ITEM, USER_OF_EVERYTHING = -1, 7, 1

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
    "ARRAY<INT>": pa.list_(pa.int32()),
}


def _random_timestamp(rng, hours=400):
    return datetime(1969, 12, 24, tzinfo=timezone.utc) + timedelta(
        hours=rng.randrange(hours)
    )


def _random_vector(rng):
    if rng.random() < 0.3:
        return [0.0] * 10
    return [rng.choice([-0.5, 0.0, 0.0, 0.25, 0.5]) for _ in range(10)]


def _random_dropped_dims(rng):
    return rng.sample(range(10), rng.choice([0, 0, 0, 1, 3, 10]))


def _make_skewed_pairs(rng, n):
    """Return ``n`` user-item pairs: a third identical, the rest skewed to a hot user and item."""
    users = [None, *USERS[:46], *[HOT_USER] * 10]
    items = [None, *ITEMS, *[HOT_ITEM] * 10]
    pairs = [(HOT_USER, HOT_ITEM)] * (n // 3)
    return pairs + [
        (rng.choice(users), rng.choice(items)) for _ in range(n - len(pairs))
    ]


def _make_usage_log(rng):
    pairs = _make_skewed_pairs(rng, 1100)
    pairs += [(USER_OF_EVERYTHING, item) for item in ITEMS]
    pairs += [(2, item) for item in ITEMS[6:]]
    pairs += [(HOT_USER, rare_item) for rare_item in range(1000, 1150)]
    pairs += [(256, 2000), (512, None)]
    rows = []
    for user, item in pairs:
        event_time = _random_timestamp(rng)
        delay = timedelta(
            hours=rng.choice([-3, 0, 24, 24, 90]), microseconds=rng.choice([0, 1])
        )
        rows.append(
            (user, item, None if rng.random() < 0.1 else event_time, event_time + delay)
        )
    return rows


def _make_usage_lines(rng):
    regular_lines = [f"t|{user}|{item}" for user, item in _make_skewed_pairs(rng, 900)]
    edge_cases = [
        *(
            "",
            " ",
            "|",
            "||",
            "t|1",
            "t|1|",
            "t||1",
            "t| 1|2",
            "t|1|2 ",
            "t|1|2\t",
            "t|1.0|2",
        ),
        *(
            't|"1"|2',
            "t|1e3|2",
            "t|-|2",
            "t|+-1|2",
            "t|1-|2",
            "t|١|2",
            "t｜1｜2",
            "t,1,2",
        ),
        *("t|9223372036854775808|1", "t|1|-9223372036854775809", "t|1|2 ", "t|1L|2"),
        *(
            '"t|+01|-0',
            "|1|2|||",
            "#|1|2|é 天",
            f"t|{'0' * 40}5|6",
            f"t|5|6|{'x' * 9000}",
        ),
    ]
    rows = [
        (rng.choice(["a.txt", "A.txt", "b/c d.txt"]), line)
        for line in regular_lines + edge_cases + edge_cases
    ]
    rows += [("clean.txt", "t|1|2"), ("", "")]
    return [
        (file_name, line_number, line)
        for line_number, (file_name, line) in enumerate(rows, start=1)
    ]


def _make_factor_updates(rng):
    nan, inf = float("nan"), float("inf")
    states = [(_random_vector(rng), rng.choice([0.0, 2.5])) for _ in range(200)]
    states += [
        (None, 1.0),
        ([], 1.0),
        ([0.5] * 9, 1.0),
        ([0.5] * 11, None),
        ([1e6] * 10, 1.0),
    ]
    states += [([0.5] * 9 + [value], 1.0) for value in (None, nan, inf, -inf)]
    states += [([0.5] * 10, value) for value in (None, nan, inf, -1.0, -0.0)]
    users = [None, 9999, *USERS[:30], *[HOT_USER] * 30]
    rows = [
        (n - 50, rng.choice(users), *state, _random_timestamp(rng, 4))
        for n, state in enumerate(states)
    ]
    return rows + rows[::5]


def _make_checkpoint_lines(rng):
    users = USERS[:12] + USERS[46:]
    lines = [("Usage", f"{user},{rng.choice(ITEMS)}") for user in users * 2]
    lines += [("Usage", text) for text in ("", "77", "77,", "77,1,2", " 77,1", "+0,1")]
    lines += [("usage", "78,1"), ("valid ", "1|2|3"), ("other", "x")]
    for block, index in [(0, n) for n in range(125)] + [(255, n) for n in range(6)]:
        factors = ",".join(
            rng.choice(["4.2E-4", "-1.5", "0.0", "3", "+1e2"]) for _ in range(10)
        )
        lines += [("userFactors", f"{block}|{index}|{factors}")] * rng.choice(
            [0, 1, 1, 2]
        )
        grad_sums = [
            rng.choice(["1.500000", "1.500000", "1.5"])
            for _ in range(rng.choice([0, 1, 2]))
        ]
        lines += [
            ("userGrads", f"{block}|{index}|{grad_sum}") for grad_sum in grad_sums
        ]
    prefix = ",".join(["1.0"] * 9)
    for last_value in (
        "",
        "NaN",
        "1e999",
        "1d",
        " 1",
        "0x1p3",
        "1,1",
        "1|",
        "-",
        "1e",
        "1.2.3",
    ):
        lines += [
            ("userFactors", f"1|0|{prefix},{last_value}"),
            ("userGrads", f"1|0|{last_value}"),
        ]
    lines += [
        ("userFactors", f"2|0|{prefix},{last_value}") for last_value in ("1", "2")
    ]
    lines += [
        ("userFactors", f"+03|00|{prefix},1"),
        ("userGrads", "-1|0|1"),
        ("userGrads", "3|0|-2"),
    ]
    long_list = ",".join(str(rng.choice(ITEMS[:20])) for _ in range(20_000))
    validation_sets = [
        f"{user}|7,7,100|{rng.choice(ITEMS)},101,101" for user in USERS[:46]
    ]
    validation_sets += [
        "2|100|100,102",
        "2|+100|100,102",
        "3|7|5555",
        f"4|{long_list}|130",
        "9999|7|100",
    ]
    validation_sets += [
        "",
        "5",
        "5|7",
        "5|7|",
        "5||7",
        "5|7,|8",
        "5|7|8|",
        "5|7|8,x",
        f"5|7|{2**63}",
    ]
    return lines + [("valid", line) for line in validation_sets + validation_sets[::4]]


def make_edge_case_rows():
    """Return the rows for every table, keyed by table name."""
    rng = random.Random(7)
    samples = [pair for pair in _make_skewed_pairs(rng, 330) if None not in pair]
    draws = [(n, draw) for n in range(-2, len(samples) - 5) for draw in range(4)]
    draws += [(3, draw) for draw in range(4, 600)]
    requests = [
        (rng.randrange(6), *pair, _random_timestamp(rng))
        for pair in _make_skewed_pairs(rng, 400)
    ]
    requests += [
        (9, HOT_USER, item, _random_timestamp(rng))
        for item in ITEMS + list(range(1000, 1150))
    ]
    holdout = _make_skewed_pairs(rng, 500) + [
        (256, 100),
        (512, 100),
        (9999, 100),
        *[(3, 3000)] * 120,
    ]
    stored_users = USERS[:38] + USERS[46:]
    tables = {
        "usage_log": _make_usage_log(rng),
        "usage_holdout": [
            (*pair, rng.choice([None, _random_timestamp(rng)])) for pair in holdout
        ],
        "usage_lines": _make_usage_lines(rng),
        "user_factors": [
            (u, _random_vector(rng), rng.choice([0, 1 / 3])) for u in stored_users
        ],
        "item_factors": [
            (i, _random_vector(rng), rng.choice([0, 4.0])) for i in ITEMS[:-3] + [3000]
        ],
        "factor_updates": _make_factor_updates(rng),
        "batch_samples": [
            (n, rng.choice([-1, 2, 10]), *pair, _random_dropped_dims(rng))
            for n, pair in enumerate(samples)
        ],
        "batch_candidates": [
            (*draw, rng.choice(ITEMS), _random_dropped_dims(rng)) for draw in draws
        ],
        "score_requests": requests,
        "checkpoint_lines": _make_checkpoint_lines(rng),
        "run_configs": [(-1, "<c><rank>3</rank></c>"), (2, "<c><rank>3</c>"), (3, "")],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(output_dir, tables):
    for name, schema_ddl in SCHEMAS.items():
        fields = (column.split() for column in schema_ddl.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir):
    return write_tables(output_dir, make_edge_case_rows())


def write_empty_tables(output_dir):
    return write_tables(output_dir, {"run_configs": [(1, "<c/>")]})
