"""Run a whole experiment, from raw usage files to a saved model and its ranking score."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from metricrank.settings import InvalidSettings
from metricrank.training.experiments import run_experiment


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the experiment and print its metrics as one line of JSON."""
    parser = argparse.ArgumentParser(prog="metricrank", description=__doc__)
    parser.add_argument(
        "settings_file", help="XML with margin, negNum, l, rank, eta and drop"
    )
    parser.add_argument(
        "seed", type=int, help="decides the split and every draw of the training"
    )
    parser.add_argument(
        "epochs", type=int, help="number of epochs, of ten batches each"
    )
    parser.add_argument(
        "checkpoint_dir", help="folder for the split, checkpoints and model"
    )
    parser.add_argument(
        "input_dir", help="folder of text files with lines time|user|item"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("metricrank").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("metricrank")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    try:
        metrics = run_experiment(spark, **vars(args))
    except InvalidSettings as error:
        parser.error(str(error))
    print(json.dumps(metrics.first().asDict()))


if __name__ == "__main__":
    main()
