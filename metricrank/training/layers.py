"""Merge-on-read storage for a large state: the last checkpoint plus one delta per step.

When a batch updates only a few of a large model's vectors, the step writes just those rows as a
delta *layer*. Layers use the same bucketing as the checkpoint, so merging them is a bucketed join.
A step therefore avoids shuffling the state and writes only the rows its batch changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricrank.sources.versions import BucketSpec, VersionedFolder, union_bucketed

# Sort by side first so that item reads can skip the Parquet pages that hold users.
STATE_BUCKETS = BucketSpec(keys=("id",), order=("side", "id"))
# Vector values do not repeat, so Parquet would build a dictionary for them only to discard it.
STATE_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#side": "true",
}


class DeltaLayers:
    """Deltas written since the last checkpoint. A restart ignores them and replays their steps."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)
        self._base: DataFrame | None = None
        self._layers: dict[str, DataFrame] = {}

    def add(self, state: DataFrame, changes: DataFrame) -> DataFrame:
        """Write the changed rows as a new layer and return the merged state.

        ``state`` must be a checkpoint or the result of the previous call.
        """
        if not self._layers:
            self._base = state
        with self._folder.replace(keep=self._layers) as version:
            layer = version.write("rows", changes, buckets=STATE_BUCKETS)
        self._layers[version.name] = layer
        return apply_layers(self._base, list(self._layers.values()))

    def discard(self) -> None:
        """Delete the layers. Call this once a checkpoint includes their changes."""
        self._folder.discard_own()
        self._base, self._layers = None, {}


def apply_layers(base: DataFrame, layers: Sequence[DataFrame]) -> DataFrame:
    """Update each row of ``base`` from the latest layer that contains its id, if any.

    Users and items are joined separately so that reading only items skips the user join.
    """
    columns = "side", "id AS changed_id", "struct(features, grad_sq_sum) AS state"
    changes = union_bucketed(
        [layer.selectExpr(*columns, f"{n} AS n") for n, layer in enumerate(layers)]
    )

    def merge_side(side: str) -> DataFrame:
        side_filter = f"side = '{side}'"
        latest = (
            changes.filter(side_filter)
            .groupBy("changed_id")
            .agg(expr("max_by(state, n) AS new"))
        )
        joined = base.filter(side_filter).join(
            latest.hint("merge"), expr("id = changed_id"), "left"
        )
        return joined.selectExpr(
            f"'{side}' AS side",
            "id",
            "coalesce(new.features, features) AS features",
            "coalesce(new.grad_sq_sum, grad_sq_sum) AS grad_sq_sum",
        )

    return merge_side("user").union(merge_side("item"))
