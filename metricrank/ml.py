"""A ``pyspark.ml`` estimator wrapping the trainer, for use in pipelines and parameter grids."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from metricrank.evaluation.metrics import ProgressMetrics, evaluate
from metricrank.factors import Factors
from metricrank.operators.embeddings import pair_distances
from metricrank.operators.interactions import select_interactions
from metricrank.operators.splits import holdout_entries, count_split_pairs
from metricrank.runtime import run_folder
from metricrank.serving import item_audiences, recommend_top_k
from metricrank.settings import Settings
from metricrank.sources.files import HadoopFiles
from metricrank.sources.snapshots import load_history, load_model, save_model
from metricrank.sources.versions import replace_subfolders
from metricrank.training.history import fit_with_history
from metricrank.training.trainer import fit

_PARAM_TO_SETTING = {
    "rank": "rank",
    "margin": "margin",
    "numNegatives": "n_candidates",
    "maxSquaredNorm": "max_sq_norm",
    "stepSize": "step_size",
    "dropRate": "drop_rate",
    "maxIter": "epochs",
    "batchesPerEpoch": "batches_per_epoch",
    "numStrata": "n_strata",
    "samplesPerStratum": "samples_per_stratum",
    "seed": "seed",
    "checkpointInterval": "checkpoint_interval",
}
_CONVERTERS = {
    int: TypeConverters.toInt,
    float: TypeConverters.toFloat,
    str: TypeConverters.toString,
}


def _make_param(name: str, value_type: type, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, _CONVERTERS[value_type])


def _with_accessors(cls: type[Params]) -> type[Params]:
    """Add a getter and setter, such as getRank and setRank, for each Param the class declares."""

    def add_accessors(name: str) -> None:
        suffix = name[0].upper() + name[1:]
        setattr(cls, f"get{suffix}", lambda self: self.getOrDefault(name))
        setattr(cls, f"set{suffix}", lambda self, value: self._set(**{name: value}))

    for param in [value for value in vars(cls).values() if isinstance(value, Param)]:
        add_accessors(param.name)
    return cls


@_with_accessors
class _ColumnParams(Params):
    userCol = _make_param("userCol", str, "column of integer user ids")
    itemCol = _make_param("itemCol", str, "column of integer item ids")
    distanceCol = _make_param("distanceCol", str, "output column of squared distances")

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(userCol="user_id", itemCol="item_id", distanceCol="distance")

    def _ids(self) -> list:
        return [
            col(self.getOrDefault("userCol")).alias("user_id"),
            col(self.getOrDefault("itemCol")).alias("item_id"),
        ]

    def _interactions(self, df: DataFrame | None) -> DataFrame | None:
        return None if df is None else select_interactions(df.select(*self._ids()))


@_with_accessors
class MetricLearner(
    Estimator, _ColumnParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns user and item embeddings from a DataFrame with one row per interaction.

    Set parameters by keyword or with their setters; see ``Settings`` for descriptions and defaults.
    If ``validationIndicatorCol`` is set, flagged rows are held out from training, and the model's
    ``history`` records the loss and validation score before each epoch and after the last.
    """

    rank = _make_param("rank", int, "coordinates per vector")
    margin = _make_param(
        "margin", float, "how much farther than a used item other items should lie"
    )
    numNegatives = _make_param("numNegatives", int, "candidates drawn per sample")
    maxSquaredNorm = _make_param(
        "maxSquaredNorm", float, "largest squared length of a vector"
    )
    stepSize = _make_param("stepSize", float, "AdaGrad learning rate")
    dropRate = _make_param("dropRate", float, "chance that dropout zeroes a coordinate")
    maxIter = _make_param("maxIter", int, "number of epochs")
    batchesPerEpoch = _make_param("batchesPerEpoch", int, "steps per epoch")
    numStrata = _make_param(
        "numStrata", int, "groups of users that are sampled equally"
    )
    samplesPerStratum = _make_param(
        "samplesPerStratum", int, "samples per group and batch"
    )
    seed = _make_param("seed", int, "decides every random draw")
    checkpointInterval = _make_param(
        "checkpointInterval", int, "batches between checkpoints"
    )
    checkpointDir = _make_param(
        "checkpointDir", str, "folder in which each fit gets a sub-folder"
    )
    validationIndicatorCol = _make_param(
        "validationIndicatorCol", str, "true for validation rows"
    )

    def __init__(self, **params: Any):
        super().__init__()
        defaults = {
            param: getattr(Settings, name) for param, name in _PARAM_TO_SETTING.items()
        }
        self._setDefault(checkpointDir=None, validationIndicatorCol=None, **defaults)
        self.setParams(**params)

    def setParams(self, **params: Any) -> MetricLearner:
        """Set any parameters by keyword."""
        return self._set(**params)

    def settings(self) -> Settings:
        """Build the training ``Settings`` from the current parameter values."""
        return Settings(
            **{
                name: self.getOrDefault(param)
                for param, name in _PARAM_TO_SETTING.items()
            }
        )

    def _fit(self, dataset: DataFrame) -> MetricModel:
        settings = self.settings()
        checkpoint_dir = self.getCheckpointDir()
        spark = dataset.sparkSession
        indicator_col = self.getValidationIndicatorCol()
        run_dir = (
            f"{checkpoint_dir}/fit-{uuid.uuid4().hex}"
            if checkpoint_dir
            else run_folder(spark, "fit")
        )
        if indicator_col is None:
            factors = fit(self._interactions(dataset), settings, run_dir)
            history = []
        else:
            is_holdout = col(indicator_col).eqNullSafe(True)
            train, valid = (
                self._interactions(dataset.filter(c)) for c in (~is_holdout, is_holdout)
            )
            factors, history = fit_with_history(
                train, count_split_pairs(train, valid), settings, run_dir
            )
        return self._copyValues(MetricModel(factors, settings, history))


class MetricModel(Model, _ColumnParams, MLReadable, MLWritable):
    """A fitted model. ``transform`` adds each pair's squared distance, or null for unknown ids."""

    def __init__(
        self,
        factors: Factors,
        settings: Settings | None = None,
        history: Sequence[ProgressMetrics] = (),
    ):
        super().__init__()
        self.factors = factors
        self.settings = settings
        self.history = list(history)

    def recommendForAllUsers(
        self, numItems: int, used: DataFrame | None = None
    ) -> DataFrame:
        """Return top items as ``(user_id, place, item_id, distance)``, excluding ``used`` pairs."""
        return recommend_top_k(self.factors, self._interactions(used), numItems)

    def recommendForAllItems(
        self, numUsers: int, used: DataFrame | None = None
    ) -> DataFrame:
        """Return top users as ``(item_id, place, user_id, distance)``, excluding ``used`` pairs."""
        return item_audiences(self.factors, self._interactions(used), numUsers)

    def score(self, train: DataFrame, valid: DataFrame) -> float | None:
        """Return a 0-1 ranking score for the unseen pairs in ``valid``, or None if it has none."""
        entries = holdout_entries(self._interactions(train), self._interactions(valid))
        return evaluate(entries, self.factors).first().score

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = dataset.select(struct("*").alias("row"), *self._ids())
        scored = pair_distances(pairs, self.factors)
        return scored.select(
            "row.*", col("distance").alias(self.getOrDefault("distanceCol"))
        )


class _ModelWriter(MLWriter):
    def __init__(self, model: MetricModel):
        super().__init__()
        self._model = model

    def save(self, path: str) -> None:
        """Save without deleting ``path`` first, unlike Spark: the model may still read from it."""
        if not self.shouldOverwrite and HadoopFiles(self.sparkSession, path).names(
            path
        ):
            raise FileExistsError(f"{path} is in use; save with write().overwrite()")
        self.saveImpl(path)

    def saveImpl(self, path: str) -> None:
        model = self._model
        saved_factors = save_model(
            model.factors, f"{path}/vectors", model.settings, model.history
        )
        input_files = model.factors.items.inputFiles()[:1]
        # If this save removed the files the model was loaded from, point it at the new ones.
        if input_files and not HadoopFiles(self.sparkSession, input_files[0]).exists(
            input_files[0]
        ):
            model.factors = saved_factors
        with replace_subfolders(self.sparkSession, path) as staging_dir:
            DefaultParamsWriter.saveMetadata(model, staging_dir, self.sparkSession)


class _ModelReader(MLReader):
    def load(self, path: str) -> MetricModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        spark = self.sparkSession
        vectors_path = f"{path}/vectors"
        model = MetricModel(
            *load_model(spark, vectors_path), load_history(spark, vectors_path)
        )
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
