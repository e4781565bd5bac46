"""Tests for raw usage files and text checkpoints. The malformed lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from metricrank.runtime import create_small_df
from metricrank.sources import text_checkpoint
from metricrank.sources.usage_text import read_interactions
from metricrank.sources.versions import read_published
from tests.helpers import make_factors, make_pairs_df, sorted_rows

VALID_LINES = ["a|1|10", "b|1|11|extra", '"c|2|10', "|5|12", "|5|12"]
VALID_PAIRS = [(1, 10), (1, 11), (2, 10), (5, 12), (5, 12)]
INVALID_LINES = ["d|x|10", "e|3", "", " f|1|2 "]


def write_lines(folder, lines):
    folder.mkdir(parents=True)
    (folder / "part.txt").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def read_output_lines(folder):
    return sorted(
        line
        for part in Path(folder).glob("part-*")
        for line in part.read_text().split()
    )


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    input_dir = write_lines(tmp_path / "in", VALID_LINES + INVALID_LINES)
    quarantine_dir = f"{tmp_path}/bad"
    assert (
        sorted_rows(read_interactions(spark, input_dir, quarantine_dir)) == VALID_PAIRS
    )
    rejected_rows = read_published(spark, quarantine_dir).collect()
    assert sorted(row.line for row in rejected_rows) == sorted(INVALID_LINES)
    assert all(row.file_name.endswith("in/part.txt") for row in rejected_rows)


def test_strict_read_accepts_valid_files(spark, tmp_path):
    input_dir = write_lines(tmp_path / "in", VALID_LINES)
    assert sorted_rows(read_interactions(spark, input_dir)) == VALID_PAIRS


@pytest.mark.parametrize("bad_line", INVALID_LINES)
def test_strict_read_fails_on_malformed_line_even_for_count(spark, tmp_path, bad_line):
    input_dir = write_lines(tmp_path / "in", [*VALID_LINES, bad_line])
    with pytest.raises(PySparkException, match="unreadable usage line"):
        read_interactions(spark, input_dir).count()


def test_full_checkpoint_round_trips(spark, folder):
    vectors = {-1: [4.2e-4, 1], 511: [0.1, -2], 256: [0, 1e9]}
    users_df = make_factors(spark, vectors, {0: [0, 0]}, sums=2 / 3).users
    train_df = make_pairs_df(spark, [(-1, 7), (-1, 7), (256, 8), (511, 9)])
    eval_sets_df = create_small_df(
        spark,
        [(-1, [7, 7], [9, 8])],
        "user_id BIGINT, seen ARRAY<BIGINT>, held_out ARRAY<BIGINT>",
    )
    text_checkpoint.write_text_checkpoint(
        spark, folder, rows=make_pairs_df(spark, [(3, 3)])
    )
    checkpoint_dir = text_checkpoint.write_text_checkpoint(
        spark, folder, text_checkpoint.with_slots(users_df), train_df, eval_sets_df
    )
    vector_lines = ["0|0|0.0,1.0E9", "255|0|4.2E-4,1.0", "255|1|0.1,-2.0"]
    assert read_output_lines(f"{folder}/userFactors") == vector_lines
    assert read_output_lines(f"{folder}/userGrads") == [
        "0|0|0.666667",
        "255|0|0.666667",
        "255|1|0.666667",
    ]
    assert read_output_lines(f"{folder}/valid") == ["-1|7,7|9,8"]
    assert sorted_rows(
        text_checkpoint.read_training_rows(spark, folder)
    ) == sorted_rows(train_df)
    restored_sets_df = text_checkpoint.read_eval_sets(spark, checkpoint_dir).drop(
        "set_id"
    )
    assert sorted_rows(restored_sets_df) == sorted_rows(eval_sets_df)
    restored_users_df = text_checkpoint.restore_text_checkpoint(
        spark, checkpoint_dir, rank=2
    ).users
    assert sorted_rows(restored_users_df) == [
        (key, v, 0.666667, True) for key, v, _ in sorted_rows(users_df)
    ]


def test_checkpoint_overwrite_preserves_preexisting_files(spark, tmp_path):
    write_lines(tmp_path / "Usage", ["9,9"])
    for pair in ((1, 1), (2, 2)):
        text_checkpoint.write_text_checkpoint(
            spark, str(tmp_path), rows=make_pairs_df(spark, [pair])
        )
    current_dir, superseded_dir = sorted(tmp_path.iterdir())
    assert (current_dir.name, read_output_lines(str(current_dir))) == ("Usage", ["2,2"])
    assert [part.read_text().strip() for part in superseded_dir.iterdir()] == ["9,9"]


def test_malformed_eval_sets_are_quarantined(spark, folder):
    lines_df = create_small_df(
        spark, [("1|2|3",), ("1|2",), ("x|2|3",), ("1|2",)], "line STRING"
    )
    eval_sets_df = text_checkpoint.parse_eval_sets(lines_df, quarantine=folder)
    assert sorted_rows(eval_sets_df.drop("set_id")) == [(1, [2], [3])]
    assert sorted_rows(read_published(spark, folder)) == [("1|2",), ("x|2|3",)]


def test_restore_reports_corruption(spark, tmp_path):
    write_lines(tmp_path / "Usage", ["1,7", "2,7", "3,7", "257,7", "4,"])
    valid_lines = ["1|0|1.0,2.0", "1|0|1.0,2.0", "1|1|3.0,4.0"]
    write_lines(
        tmp_path / "userFactors",
        [*valid_lines, "2|0|5.0", "3|0|1,1", "3|0|1.0,1.0", "9|0|1,1"],
    )
    write_lines(
        tmp_path / "userGrads", ["1|0|0.500000", "1|1|1.0", "1|1|2.0", "2|0|7.0", "3|"]
    )
    restored = text_checkpoint.restore_text_checkpoint(spark, str(tmp_path), rank=2)
    assert sorted_rows(restored.users) == [
        (1, [1.0, 2.0], 0.5, True),
        (2, None, 7.0, False),
        (3, None, None, False),
        (257, [3.0, 4.0], None, False),
    ]
    assert restored.damage.first().asDict() == {
        "n_users": 4,
        "n_complete": 1,
        "n_skipped_lines": 3,
        "n_conflicting_slots": 2,
        "n_slots_without_user": 1,
    }


def test_restore_keeps_vectors_when_gradient_sums_are_missing(spark, tmp_path):
    write_lines(tmp_path / "Usage", ["1,7"])
    write_lines(tmp_path / "userFactors", ["1|0|1.0,2.0"])
    restored = text_checkpoint.restore_text_checkpoint(spark, str(tmp_path), rank=2)
    assert sorted_rows(restored.users) == [(1, [1.0, 2.0], None, False)]
