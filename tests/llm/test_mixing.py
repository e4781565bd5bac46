"""Tests for source mixing against hand-computed targets and a sort-based reference sampler."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from metricrank.llm.mixing import MixConfig, mix_sources, plan_mix
from metricrank.runtime import create_small_df
from tests import brute_force
from tests.llm.corpus import collect_by_doc_id, spaced_words

SCHEMA = "doc_id BIGINT, text STRING, source STRING, odds DOUBLE"


def test_redistributes_excess_until_all_targets_are_within_cap(spark):
    sizes = {"B": 10, "a": 100, "z": 50, "é": 0, None: 40}
    rows = [
        (n, "x " * size, source, 1.0) for n, (source, size) in enumerate(sizes.items())
    ]
    config = MixConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)
    plan = collect_by_doc_id(plan_mix(create_small_df(spark, rows, SCHEMA), config))
    assert [plan[n]["target"] for n in range(5)] == [20, 100, 100, 0, 80]
    assert [plan[n]["copies"] for n in range(5)] == [2, 1, 2, 0, 2]


def test_samples_lowest_odds_ratios_up_to_target(session):
    rows = [
        (
            n,
            "é\tw " * (n % 7),
            ("hot", "hot", None, "unwanted")[n % 4],
            1.0 + 9 * (n % 5 == 0),
        )
        for n in range(2400)
    ]
    config = MixConfig({"hot": 1, None: 2}, budget=0.5, seed=3)
    docs_df = create_small_df(session, rows, SCHEMA)
    plan = collect_by_doc_id(plan_mix(docs_df, config, priority=col("odds")))
    docs_by_source = defaultdict(list)
    for doc_id, text, source, odds in rows:
        draw = brute_force.uniform(3, doc_id, text)
        docs_by_source[source].append(
            (draw / (1 - draw) / odds, doc_id, len(spaced_words(text)))
        )
    total = sum(
        size for source_docs in docs_by_source.values() for *_, size in source_docs
    )
    for source, source_docs in docs_by_source.items():
        target = 0.5 * total * config.weights.get(source, 0) / 3
        full_copies, remaining = divmod(target, sum(size for *_, size in source_docs))
        for _, doc_id, size in sorted(source_docs):
            assert plan[doc_id]["copies"] == full_copies + (size / 2 < remaining)
            assert plan[doc_id]["target"] == pytest.approx(target)
            remaining -= size
        assert (
            abs(sum(plan[doc_id]["taken"] for _, doc_id, _ in source_docs) - target)
            <= 6
        )
    hot_counts = Counter(
        (odds, plan[n]["copies"]) for n, _, source, odds in rows if source == "hot"
    )
    assert (
        6
        < hot_counts[10, 1] / hot_counts[10, 0] / (hot_counts[1, 1] / hot_counts[1, 0])
        < 16
    )


def test_row_counts_match_plan_regardless_of_partitioning(spark):
    rows = [
        (n, "w " * (1 + n % 5), f"s{n % 3}", None if n == 0 else 1.0) for n in range(90)
    ]
    docs_df = create_small_df(spark, rows, SCHEMA)
    config = MixConfig((3, 1), budget=1.2)
    plan = collect_by_doc_id(plan_mix(docs_df, config, priority=col("odds")))
    mixed_df = mix_sources(docs_df.repartition(5), config, priority=col("odds"))
    assert Counter(mixed_df.collect()) == Counter(
        {row: plan[row[0]]["copies"] for row in rows}
    )
    assert plan[0]["copies"] == 1


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
