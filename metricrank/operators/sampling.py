"""Training sample generation: a user, one of their rows, and candidates from the full catalogue.

Sampling never materializes a list to choose from. Users, each user's rows, and items are indexed
from 0, and each draw is a hash-derived index that is resolved with an equi-join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricrank.functions.draws import keyed_hash, uniform_index
from metricrank.functions.vectors import array
from metricrank.operators.interactions import PAIR_KEYS, count_rows
from metricrank.operators.numbering import (
    add_group_index,
    add_group_index_with_duplicates,
)
from metricrank.operators.skew import (
    split_into_runs,
    join_with_hot_keys,
    lookup_join,
    estimate_row_bytes,
    salted_join,
    settle,
)
from metricrank.runtime import (
    cut_lineage,
    get_hot_key_threshold,
    repartition_by_row_count,
    get_parallelism,
    num_partitions_for,
)

_MIN_SAMPLES_PER_TASK = 20_000
_MAX_SAMPLES_PER_TASK = 4_000_000
_MAX_RUN_LENGTH = 1024
_PAGE_ROWS = 4096
_RUN_HASH = "hash(user_id, item_id, first_copy)"


def _n_tasks(spark: SparkSession, n_samples: int) -> int:
    """Return the default parallelism, clamped so that tasks are neither too small nor too large."""
    min_tasks = math.ceil(n_samples / _MAX_SAMPLES_PER_TASK)
    max_tasks = math.ceil(n_samples / _MIN_SAMPLES_PER_TASK)
    return max(1, min_tasks, min(max_tasks, spark.sparkContext.defaultParallelism))


def pack_samples(samples: DataFrame, batch_size: int) -> DataFrame:
    """Run-length encode ``(step, user_id, item_id)``, adding ``first_copy`` and ``n_copies``.

    A sample is then identified by its step, its pair and its copy number within the pair. Each
    step has about ``batch_size`` samples, and its runs are spread over a task count to match.
    """
    spark = samples.sparkSession
    runs = _run_length_encode(samples)
    tasks_per_step = _n_tasks(spark, batch_size)
    n_partitions = max(tasks_per_step, spark.sparkContext.defaultParallelism)
    task_id = f"bigint(step) * {tasks_per_step} + pmod({_RUN_HASH}, {tasks_per_step})"
    return runs.repartitionById(
        n_partitions, expr(f"int(pmod({task_id}, {n_partitions}))")
    )


def pack_samples_by_user(samples: DataFrame, n_samples: int) -> DataFrame:
    """Like ``pack_samples``, but partition by user into tasks of bounded size.

    The task count is a multiple of the default bucket count, so each task holds users from a
    single bucket.
    """
    n_buckets = get_parallelism(samples.sparkSession)
    n_tasks = n_buckets * math.ceil(
        num_partitions_for(samples.sparkSession, n_samples) / n_buckets
    )
    return _run_length_encode(samples.repartition(n_tasks, "user_id"))


def _run_length_encode(samples: DataFrame) -> DataFrame:
    return split_into_runs(
        count_rows(samples, "step", *PAIR_KEYS), "n_rows", _MAX_RUN_LENGTH
    )


def run_block_expr(
    spark: SparkSession, batch_size: int, block_samples: int
) -> tuple[str, int]:
    """Return the SQL expression that assigns a step's runs to blocks, and the number of blocks.

    A block has up to about ``block_samples`` samples, all from one task of ``pack_samples``.
    """
    n_tasks = _n_tasks(spark, batch_size)
    n_blocks = n_tasks * max(1, math.ceil(batch_size / (n_tasks * block_samples)))
    return f"pmod({_RUN_HASH}, {n_blocks})", n_blocks


def index_user_histories(rows: DataFrame, n_rows: int = 0) -> DataFrame:
    """Add each row's zero-based ``position`` in its user's history, ordered by item."""
    return add_group_index_with_duplicates(
        rows.select(*PAIR_KEYS), "position", ["user_id"], ["item_id"], n_rows
    )


def lookup_sampled_items(
    draws: DataFrame, histories: DataFrame, n_rows: int
) -> DataFrame:
    """Resolve each sampled ``position`` to its item, returning ``(step, user_id, item_id)``.

    ``histories`` comes from ``index_user_histories``, and ``n_rows`` is the combined row count of
    both inputs. No user may be a hot key in ``draws``. Histories are ordered by item, so positions
    are dropped before the shuffle and recovered by sorting the items within each page.
    """
    join_keys = ["user_id", "page"]
    page_expr = f"position DIV {_PAGE_ROWS} AS page"
    paged_draws = draws.selectExpr(
        "step", "user_id", page_expr, f"int(position % {_PAGE_ROWS}) AS line"
    )
    pages = (
        repartition_by_row_count(
            histories.selectExpr("user_id", page_expr, "item_id"), n_rows, *join_keys
        )
        .groupBy(join_keys)
        .agg(expr("sort_array(collect_list(item_id)) AS items"))
    )
    joined = repartition_by_row_count(paged_draws, n_rows, *join_keys).join(
        pages.hint("shuffle_hash"), join_keys
    )
    return joined.selectExpr("step", "user_id", "items[line] AS item_id")


@dataclass(frozen=True)
class Strata:
    """Users stratified by id modulo ``n_strata``, and indexed within each stratum.

    Attributes:
        users: ``(seat, user_id, n_rows)``, where ``seat`` is the unique user index
            ``number * n_strata + stratum``.
        sizes: The number of users in each non-empty stratum.
        n_strata: The number of strata, used as the modulus.
        n_rows: The total row count across all users.
    """

    users: DataFrame
    sizes: dict[int, int]
    n_strata: int
    n_rows: int

    @classmethod
    def of(cls, rows: DataFrame, n_strata: int) -> Strata:
        """Build the user strata from interaction rows."""
        users = settle(count_rows(rows, "user_id")).selectExpr(
            "*", f"pmod(user_id, {n_strata}) AS stratum"
        )
        indexed_users = cut_lineage(
            add_group_index(users, "number", ["stratum"], ["user_id"]).selectExpr(
                f"number * {n_strata} + stratum AS seat", "user_id", "n_rows"
            )
        )
        totals = (
            indexed_users.groupBy(expr(f"seat % {n_strata} AS stratum"))
            .agg(expr("count(*) AS n_users"), expr("sum(n_rows) AS n_rows"))
            .collect()
        )
        sizes = {row.stratum: row.n_users for row in sorted(totals)}
        return cls(indexed_users, sizes, n_strata, sum(row.n_rows for row in totals))

    @property
    def n_users(self) -> int:
        """The total number of users across all strata."""
        return sum(self.sizes.values())

    def has_hot_user(self, n_samples: int) -> bool:
        """Return whether ``n_samples`` draws per stratum would make any user a hot key."""
        return n_samples > get_hot_key_threshold(self.users.sparkSession) * min(
            self.sizes.values(), default=1
        )

    def draw(
        self, n_samples: int, seed: int, steps: range, shuffle: bool = False
    ) -> DataFrame:
        """Sample one batch per step, as ``(step, stratum, sample_no, user_id, position)``.

        ``steps`` must be consecutive. Each stratum samples ``n_samples`` users uniformly with
        replacement, then a uniform position in each user's history, so heavy users are sampled no
        more often than light ones. ``shuffle`` forces a shuffle join instead of broadcasting the
        users, and is intended for draws without a hot user.
        """
        spark = self.users.sparkSession
        n_nonempty_strata = max(1, len(self.sizes))
        n_draws = len(self.sizes) * n_samples * len(steps)
        stratum_idx = f"int(id DIV {n_samples} % {n_nonempty_strata})"
        sample_keys = ("step", "stratum", "sample_no")
        user_idx = uniform_index(keyed_hash(seed, "user", *sample_keys), "n_users")
        draws = (
            spark.range(0, n_draws, numPartitions=_n_tasks(spark, n_draws))
            .selectExpr(
                f"int({steps.start} + id DIV {n_nonempty_strata * n_samples}) AS step",
                f"int({array(map(str, self.sizes))}[{stratum_idx}]) AS stratum",
                f"int(id % {n_samples}) AS sample_no",
                f"bigint({array(map(str, self.sizes.values()))}[{stratum_idx}]) AS n_users",
            )
            .selectExpr(*sample_keys, f"{user_idx} * {self.n_strata} + stratum AS seat")
        )
        if shuffle:
            sampled_users = join_with_hot_keys(
                None, draws, self.users, ["seat"], n_rows=n_draws + self.n_users
            )
        else:
            sampled_users = lookup_join(
                draws,
                self.users,
                ["seat"],
                table_bytes=self.n_users * estimate_row_bytes(3),
            )
        position = uniform_index(keyed_hash(seed, "row", *sample_keys), "n_rows")
        return sampled_users.selectExpr(
            *sample_keys, "user_id", f"{position} AS position"
        )


def sample_positives(
    rows: DataFrame, n_strata: int, n_samples: int, seed: int, step: int = 0
) -> DataFrame:
    """Return the training batch for one step, as ``(stratum, sample_no, user_id, item_id)``.

    Only the histories of the sampled users are indexed.
    """
    strata = Strata.of(rows, n_strata)
    draws = strata.draw(n_samples, seed, range(step, step + 1))
    max_sampled_users = min(strata.n_users, len(strata.sizes) * n_samples)
    sampled_users = draws.select("user_id").distinct()
    histories = lookup_join(
        rows,
        sampled_users,
        ["user_id"],
        "semi",
        max_sampled_users * estimate_row_bytes(1),
    )
    positives = salted_join(
        draws, index_user_histories(histories), ["user_id", "position"]
    )
    return positives.select("stratum", "sample_no", *PAIR_KEYS)


def sample_negatives(
    samples: DataFrame,
    catalog: DataFrame,
    n_items: int,
    n_candidates: int,
    seed: int,
    step: int = 0,
) -> DataFrame:
    """Sample ``(sample_id, draw_no, neg_id)`` uniformly with replacement from an ``item_catalog``.

    There is no rejection step, so a negative can repeat or be an item the user has interacted with.
    """
    item_idx = uniform_index(
        keyed_hash(seed, "candidate", str(step), "sample_id", "draw_no"), n_items
    )
    draws = samples.selectExpr(
        "sample_id", f"explode(sequence(0, {n_candidates - 1})) AS draw_no"
    ).selectExpr("*", f"{item_idx} AS item_idx")
    negatives = lookup_join(
        draws, catalog, ["item_idx"], table_bytes=n_items * estimate_row_bytes(2)
    )
    return negatives.selectExpr("sample_id", "draw_no", "item_id AS neg_id")
