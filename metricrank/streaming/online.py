"""Daily incremental training on a stream of usage rows ``(user_id, item_id, arrived_at)``."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from metricrank.factors import Factors
from metricrank.functions.dates import utc_epoch_day
from metricrank.operators.embeddings import init_embeddings
from metricrank.operators.interactions import (
    explode_by_side,
    count_rows,
    select_interactions,
)
from metricrank.operators.sampling import pack_samples
from metricrank.runtime import get_parallelism, create_small_df
from metricrank.settings import Settings
from metricrank.sources.merged import MergedTable
from metricrank.sources.versions import VersionedFolder, union_bucketed
from metricrank.streaming.jobs import StreamJob, is_batch_merged
from metricrank.training.checkpoints import IntermediateState, is_large_state
from metricrank.training.layers import STATE_BUCKETS, STATE_WRITE_OPTIONS
from metricrank.training.step import CandidatePool, apply_terms, drawn_terms

_MIN_DAY_SENTINEL = -(2**31) + 1
_INBOX_SCHEMA = "day INT, user_id BIGINT, item_id BIGINT, delivery BIGINT, part INT"
_MODEL_TABLE_SCHEMAS = {
    "state": "side STRING, id BIGINT, features ARRAY<DOUBLE>, grad_sq_sum DOUBLE",
    "counts": "side STRING, id BIGINT, n_rows BIGINT",
}


class OnlineTraining(StreamJob):
    """Runs one training step per UTC date of ``arrived_at``, using all of its rows as samples.

    Users and items are added on the date they first appear, and candidates are sampled from the
    items seen so far. Rows are buffered in an inbox table until a later date marks theirs as
    complete, or until ``flush`` is called. For a stream ordered by arrival time, the result is
    therefore independent of micro-batch boundaries and restarts. A late row whose date has already
    been trained on is assigned to the day after the last trained date.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ):
        super().__init__(spark, folder)
        self._settings = settings
        self._inbox = MergedTable(
            spark,
            f"{folder}/inbox",
            _INBOX_SCHEMA,
            ["delivery", "part"],
            self._still_waiting,
        )
        self._model = VersionedFolder(spark, f"{folder}/model")
        self._batches = VersionedFolder(spark, f"{folder}/batches")
        self._between_saves = IntermediateState(spark, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the inbox idempotently, then train on the complete dates."""
        if not is_batch_merged(self._inbox, batch_id):
            day_expr = f"greatest({utc_epoch_day('arrived_at')}, {self._last_trained_day() + 1}) AS day"
            source_exprs = f"{batch_id}L AS delivery", "spark_partition_id() AS part"
            rows = select_interactions(batch_df, day_expr, *source_exprs)
            days = {row.day for row in rows.select("day").distinct().collect()}
            days = sorted(days.union(self._waiting_days()))
            self._inbox.merge(rows, batch_id=batch_id, days=days)
        self._train(self._waiting_days()[:-1])

    def flush(self) -> None:
        """Train on all pending dates, including the latest.

        Call this only after that date has ended and while the stream is stopped.
        """
        self._train(self._waiting_days())

    def factors(self) -> Factors:
        """Return the latest saved model."""
        return Factors.from_stacked(self._stored("state"), self._settings.rank)

    def result(self) -> DataFrame:
        """Return ``(side, id, features, grad_sq_sum, n_rows)``, counting training rows per id."""
        return self._stored("state").join(self._stored("counts"), ["side", "id"])

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    def _stored(self, table_name: str) -> DataFrame:
        version = self._model.latest()
        return (
            version.read(table_name)
            if version
            else create_small_df(self.spark, [], _MODEL_TABLE_SCHEMAS[table_name])
        )

    def _facts(self) -> dict:
        version = self._model.latest()
        return (
            version.facts if version else {"last_day": _MIN_DAY_SENTINEL, "n_ids": {}}
        )

    def _last_trained_day(self) -> int:
        return self._facts()["last_day"]

    def _waiting_days(self) -> list[int]:
        last_day = self._last_trained_day()
        return [day for day in self._inbox.progress().get("days", []) if day > last_day]

    def _still_waiting(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"day > {self._last_trained_day()}")

    def _train(self, days: list[int]) -> None:
        if not days:
            return
        settings = self._settings
        state = self._stored("state")
        samples, new_embeddings = self._lay_out(days, state)
        new_id_counts = {
            (day, side): n
            for day, side, n in count_rows(new_embeddings, "day", "side").collect()
        }
        n_ids = Counter(self._facts()["n_ids"])
        for n_done, day in enumerate(days, start=1):
            n_ids.update(
                {side: new_id_counts.get((day, side), 0) for side in ("user", "item")}
            )
            is_large = is_large_state(self.spark, n_ids.total(), settings.rank)
            day_embeddings = new_embeddings.filter(f"day = {day}").drop("day")
            if is_large:
                # Match the state's bucketing so that the union preserves its partitioning.
                day_embeddings = day_embeddings.repartition(
                    get_parallelism(self.spark), *STATE_BUCKETS.keys
                )
            state = union_bucketed([state, day_embeddings])
            factors = Factors.from_stacked(
                state, settings.rank, n_ids["user"], n_ids["item"]
            )
            candidates = CandidatePool(factors)
            terms = drawn_terms(samples, factors, candidates, settings, step=day)
            state = apply_terms(state, terms, settings, is_small=not is_large)
            if day == days[-1] or n_done % settings.checkpoint_interval == 0:
                state = self._save(state, samples, day, n_ids)
                self._between_saves.discard()
            else:
                state = self._between_saves.hold(state, is_large)
            candidates.release()
        self._batches.discard_own()

    def _lay_out(
        self, days: list[int], state: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Write the samples and the initial embeddings of new ids, both partitioned by day."""
        rows = self._inbox.read().filter(f"day BETWEEN {days[0]} AND {days[-1]}")
        samples = pack_samples(
            rows.withColumnRenamed("day", "step"), rows.count() // len(days)
        )
        first_seen = (
            explode_by_side(rows, "day")
            .groupBy("side", "id")
            .agg(expr("min(day) AS day"))
        )
        new_ids = first_seen.join(state, ["side", "id"], "anti")
        new_embeddings = init_embeddings(
            new_ids, self._settings.rank, self._settings.seed
        )
        with self._batches.replace() as version:
            return (
                version.write("samples", samples, partition_by="step"),
                version.write("newcomers", new_embeddings, partition_by="day"),
            )

    def _save(
        self, state: DataFrame, samples: DataFrame, day: int, n_ids: Counter
    ) -> DataFrame:
        """Commit the state, counts and last trained date atomically, and return the saved state."""
        samples_since_save = samples.filter(
            f"step > {self._last_trained_day()} AND step <= {day}"
        )
        counts = (
            self._stored("counts")
            .union(explode_by_side(samples_since_save, "n_copies"))
            .groupBy("side", "id")
            .agg(expr("sum(n_rows) AS n_rows"))
        )
        with self._model.replace({"last_day": day, "n_ids": dict(n_ids)}) as version:
            version.write("counts", counts)
            is_large = is_large_state(self.spark, n_ids.total(), self._settings.rank)
            buckets = STATE_BUCKETS if is_large else None
            return version.write("state", state, buckets=buckets, **STATE_WRITE_OPTIONS)
