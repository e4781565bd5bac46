"""Helpers for building test DataFrames, inspecting query plans and comparing results."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from metricrank import Factors
from metricrank.runtime import create_small_df
from metricrank.sources.tables import SCHEMAS


def make_pairs_df(spark, pairs):
    return create_small_df(spark, pairs, "user_id BIGINT, item_id BIGINT")


def make_factors(spark, users, items, sums=0.0):
    """Build a ``Factors`` model from dicts of user and item vectors."""
    factor_dfs = [
        create_small_df(
            spark,
            [
                (key, [float(x) for x in vector], sums)
                for key, vector in vectors.items()
            ],
            SCHEMAS[name],
        )
        for name, vectors in (("user_factors", users), ("item_factors", items))
    ]
    return Factors(*factor_dfs, rank=len(next(iter(items.values()))))


def sorted_rows(frame):
    return sorted(
        map(tuple, frame.collect()), key=lambda row: [(x is None, x) for x in row]
    )


def find_shuffled_scans(frame):
    """Return the names of the physical plan's leaf nodes whose rows are shuffled."""

    def visit(plan, has_exchange_ancestor):
        children = plan.children()
        if has_exchange_ancestor and not children.size():
            yield plan.nodeName()
        for n in range(children.size()):
            yield from visit(
                children.apply(n),
                has_exchange_ancestor or plan.nodeName() == "Exchange",
            )

    return list(visit(frame._jdf.queryExecution().executedPlan().initialPlan(), False))


def find_plan_nodes(frame, name, below=None):
    """Return the plan nodes called ``name``, optionally only those under a ``below`` node."""

    def visit(plan, in_scope):
        if in_scope and plan.nodeName() == name:
            yield plan
        children = plan.children()
        for n in range(children.size()):
            yield from visit(children.apply(n), in_scope or plan.nodeName() == below)

    return list(
        visit(frame._jdf.queryExecution().executedPlan().initialPlan(), below is None)
    )


def collect_state(stacked_df):
    """Collect a stacked model into ``{(side, id): (vector, grad_sq_sum)}``."""
    return {
        (r.side, r.id): (np.array(r.features), r.grad_sq_sum)
        for r in stacked_df.collect()
    }


def assert_same_state(actual, expected, tolerance=0.0):
    assert actual.keys() == expected.keys()
    for key, (vector, grad_sq_sum) in expected.items():
        np.testing.assert_allclose(
            actual[key][0], vector, rtol=0, atol=tolerance, err_msg=str(key)
        )
        np.testing.assert_allclose(
            actual[key][1], grad_sq_sum, rtol=tolerance, atol=tolerance
        )


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_pairs(data_dir, table_name):
    pairs = (
        (row["user_id"], row["item_id"]) for row in read_rows(data_dir, table_name)
    )
    return [pair for pair in pairs if None not in pair]


def read_state(data_dir):
    return {
        (side, row[f"{side}_id"]): (np.array(row["features"]), row["grad_sq_sum"])
        for side in ("user", "item")
        for row in read_rows(data_dir, f"{side}_factors")
    }


def split_state_by_side(state):
    """Split a state into a dict of user vectors and a dict of item vectors."""
    return [
        {
            key: vector
            for (entry_side, key), (vector, _) in state.items()
            if entry_side == side
        }
        for side in ("user", "item")
    ]


def state_from_coordinates(rows, rank=10):
    """Build a state from long-format result rows, one row per vector coordinate."""
    state = {}
    for row in rows:
        key = (row["side"], row["id"]) if "side" in row else ("user", row["user_id"])
        vector, _ = state.setdefault(
            key, (np.full(rank, np.nan), row.get("grad_sq_sum"))
        )
        vector[row["dim"]] = row["value"]
    assert len(rows) == rank * len(state)
    return state


def run_concurrently(callables, max_workers=6):
    """Run named callables in a thread pool and return their futures by name.

    Small Spark jobs spend most of their time waiting, so overlapping them saves time.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        return {name: pool.submit(func) for name, func in callables.items()}


def assert_matches_sql(actual, sql, data_dir):
    """Assert that an Arrow table matches the result of a DuckDB query, ignoring row order."""
    with duckdb.connect() as db:
        for name in SCHEMAS:
            db.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = db.sql(sql)
        assert actual.column_names == expected.columns
        fields = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        order_by = ", ".join(f'"{field.name}"' for field in fields)
        expected = expected.order(order_by).to_arrow_table()
        actual = db.from_arrow(actual).order(order_by).to_arrow_table()
    assert len(actual) == len(expected)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-10, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name
