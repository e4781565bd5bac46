"""When there are too many cells to broadcast, they share vectors and results are unchanged."""

import numpy as np
import pyarrow as pa
from metricrank.search import tiles
from tests.helpers import sorted_rows


def test_tile_is_not_replicated_for_few_probes(spark):
    def count_members(batches, members):
        yield pa.record_batch({"n": [len(members)]})

    probes_df = spark.range(50).selectExpr("0L AS tile", "id AS key")
    members_df = spark.range(300).selectExpr("0L AS tile", "id")
    replica_sizes_df = tiles.scan_in_blocks(
        probes_df, members_df, count_members, "n BIGINT", 8, 16
    )
    assert sorted_rows(replica_sizes_df) == [(300,)]
