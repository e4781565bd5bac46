"""Turn raw usage files into a stored train/validation split that training runs can share."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricrank.operators.interactions import PAIR_KEYS
from metricrank.operators.skew import settle
from metricrank.operators.splits import TRAIN_FRACTION, eval_entries, holdout_split
from metricrank.operators.support import MIN_SUPPORT, SupportFilter
from metricrank.runtime import materialize_with_count
from metricrank.sources.usage_text import (
    select_invalid_lines,
    select_valid_rows,
    read_usage_lines,
    compact_parsed_lines,
)
from metricrank.sources.versions import Version, VersionedFolder, publish

_log = logging.getLogger(__name__)


def _select_split(split: DataFrame, split_name: str) -> DataFrame:
    return split.filter(f"split_name = '{split_name}'").select(*PAIR_KEYS)


@dataclass(frozen=True)
class StoredSplit:
    """A train/validation split and its evaluation sets, read from storage.

    Attributes:
        train: The training interactions.
        valid: The validation interactions.
        entries: The evaluation sets, as returned by ``splits.eval_entries``.
        report: The counts that were stored with the split.
    """

    train: DataFrame
    valid: DataFrame
    entries: DataFrame
    report: dict[str, int]

    @classmethod
    def store(
        cls,
        interactions: DataFrame,
        folder: str,
        seed: int,
        train_fraction: float = TRAIN_FRACTION,
        repeat: int = 0,
        report: dict[str, int] | None = None,
    ) -> StoredSplit:
        """Split interactions and write all three tables as one version, replacing any prior split.

        ``report`` is stored too, with the number of rows that were split added as ``rows_after``.
        """
        with VersionedFolder(interactions.sparkSession, f"{folder}/split").replace(
            report
        ) as version:
            assigned = holdout_split(interactions, seed, train_fraction, repeat).drop(
                "copy_no"
            )
            write_rows = partial(version.write, "rows", partition_by="split_name")
            split, version.facts["rows_after"] = materialize_with_count(
                assigned, write_rows
            )
            version.write(
                "eval_sets",
                eval_entries(
                    _select_split(split, "train"), _select_split(split, "valid")
                ),
            )
        return cls._of(version)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> StoredSplit:
        """Load the latest split stored in ``folder``."""
        return cls._of(VersionedFolder(spark, f"{folder}/split").current())

    @classmethod
    def _of(cls, version: Version) -> StoredSplit:
        split = version.read("rows")
        entries = version.read("eval_sets")
        return cls(
            _select_split(split, "train"),
            _select_split(split, "valid"),
            entries,
            version.facts,
        )

    def pair_summary(self) -> DataFrame:
        """Return the row counts ``(n_rows, n_train, n_valid, n_held_out)`` per user-item pair."""
        row_counts = (
            self.train.selectExpr(
                *PAIR_KEYS, "1L AS n_train", "0L AS n_valid", "0L AS n_held_out"
            )
            .union(self.valid.selectExpr(*PAIR_KEYS, "0L", "1L", "0L"))
            .union(
                self.entries.filter("n_held_out > 0").selectExpr(
                    *PAIR_KEYS, "0L", "0L", "n_held_out"
                )
            )
        )
        return row_counts.groupBy(*PAIR_KEYS).agg(
            expr("sum(n_train + n_valid) AS n_rows"),
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("n_train", "n_valid", "n_held_out")
            ),
        )


def prepare_training_data(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    seed: int,
    min_user_support: int = MIN_SUPPORT,
    min_item_support: int = MIN_SUPPORT,
    train_fraction: float = TRAIN_FRACTION,
) -> StoredSplit:
    """Read raw usage files, drop low-support users and items, and store a split in ``folder``.

    Invalid lines are written to the ``quarantine`` subfolder. The report contains their count,
    ``n_bad``, and the statistics from ``support_report``.
    """
    # The support filter scans its input several times, so parse the text once and stage the result.
    staging = VersionedFolder(spark, f"{folder}/parsed")
    parsed = staging.publish(compact_parsed_lines(read_usage_lines(spark, input_dir)))
    _, n_invalid = materialize_with_count(
        select_invalid_lines(parsed), partial(publish, path=f"{folder}/quarantine")
    )
    support_filter = SupportFilter(
        select_valid_rows(parsed), min_user_support, min_item_support
    )
    report = {"n_bad": n_invalid, **support_filter.figures}
    filtered = settle(support_filter.kept_rows())
    split = StoredSplit.store(filtered, folder, seed, train_fraction, report=report)
    _log.info("read %s: %s", input_dir, split.report)
    staging.discard_own()
    return split
