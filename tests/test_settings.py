"""Tests for parsing and validating settings."""

import pytest

from metricrank import InvalidSettings, Settings
from metricrank.sources.settings_xml import (
    parse_settings,
    read_settings,
    write_settings,
)


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("<c/>", {}),
        ("<rank>4</rank>", {"rank": 4}),
        ("<c><a><b><eta>\n 1e-1 </eta></b></a><ETA>x</ETA></c>", {"step_size": 0.1}),
        ("<c><negNum>+07</negNum><!-- <negNum>1</negNum> --></c>", {"n_candidates": 7}),
        (
            "<c xmlns='urn:x'><margin>0</margin><drop>1</drop></c>",
            {"margin": 0, "drop_rate": 1},
        ),
        (
            "<?xml version='1.0' encoding='UTF-8'?><é><l>.5</l></é>",
            {"max_sq_norm": 0.5},
        ),
        ("<c><l><![CDATA[2]]></l></c>", {"max_sq_norm": 2}),
    ],
)
def test_valid_documents(body, expected):
    assert parse_settings(body) == Settings(**expected)


@pytest.mark.parametrize(
    "content",
    [
        "<rank>2",
        "<rank>2</rank><a><rank>2</rank></a>",
        "<rank/>",
        *(
            f"<rank>{text}</rank>"
            for text in ("0", "-1", "2.0", "1_0", "٣", "2147483648")
        ),
        *(f"<eta>{text}</eta>" for text in ("0", "fast", "NaN", "inf", "1e999", "0,5")),
        "<negNum>0</negNum>",
        "<l>0</l>",
        "<margin>-0.1</margin>",
        "<drop>1.01</drop>",
    ],
)
def test_invalid_documents(content):
    with pytest.raises(InvalidSettings):
        parse_settings(f"<c>{content}</c>")


def test_settings_file_round_trip(spark, folder):
    settings = Settings(
        rank=3, margin=0.1, n_candidates=5, max_sq_norm=2, step_size=1e-7
    )
    write_settings(spark, f"{folder}/settings.xml", settings)
    assert read_settings(spark, f"{folder}/settings.xml") == settings


def test_batch_size_scales_with_user_count_unless_configured():
    assert [Settings().stratum_samples(n) for n in (0, 3200, 3201)] == [100, 100, 101]
    assert Settings(samples_per_stratum=7).stratum_samples(10**9) == 7
