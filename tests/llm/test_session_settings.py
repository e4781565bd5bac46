"""Tests that the caller controls the Arrow batch size setting."""

from metricrank.llm.exact_duplicates import exact_duplicate_groups
from metricrank.llm.frames import configure_arrow_batch_size
from metricrank.llm.licenses import scan_licenses
from tests.llm.corpus import make_docs_df

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_operators_do_not_modify_session_config(spark):
    session = spark.newSession()
    docs_df = make_docs_df(session, ["mit license", None])
    original_conf = session.conf.getAll
    assert (
        scan_licenses(docs_df).count() == exact_duplicate_groups(docs_df).count() == 2
    )
    assert session.conf.getAll == original_conf


def test_configure_arrow_batch_size_preserves_explicit_setting(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(BATCH_BYTES_KEY, "1000")
    for session in (default_session, custom_session):
        configure_arrow_batch_size(session)
    assert (
        default_session.conf.get(BATCH_BYTES_KEY),
        custom_session.conf.get(BATCH_BYTES_KEY),
    ) == (str(2**21), "1000")
