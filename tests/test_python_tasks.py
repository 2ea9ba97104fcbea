"""Tests that Python task results do not depend on how Spark batches or recomputes the input."""

import pytest

from riskframe.credit.schema import INPUT_COLUMNS
from riskframe.credit.tables import read_model_accounts
from riskframe.models.logistic_trials import Trial, cached_design
from riskframe.plans import risk_factors, risk_factors_sql, streams, streams_sql
from riskframe.runtime.session import session_settings
from tests.helpers import assert_matches_sql

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            risk_factors.field_correlations,
            risk_factors_sql.FIELD_CORRELATIONS,
            id="correlations",
        ),
        pytest.param(
            streams.stream_statement_totals,
            streams_sql.STREAM_STATEMENT_TOTALS,
            id="retractions",
        ),
        pytest.param(
            streams.stream_late_payer_watch,
            streams_sql.STREAM_LATE_PAYER_WATCH,
            id="histories",
        ),
        pytest.param(
            streams.stream_daily_category_shares,
            streams_sql.STREAM_DAILY_CATEGORY_SHARES,
            id="repeats",
        ),
    ],
)
def test_results_do_not_depend_on_the_arrow_batch_size(spark, odd_dir, job, sql):
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_fit_is_reproducible_after_cache_is_cleared(spark, small_dir):
    with cached_design(read_model_accounts(spark, small_dir), INPUT_COLUMNS) as design:
        (cached_fit,) = design.fit([Trial(INPUT_COLUMNS)])
        spark.catalog.clearCache()
        with session_settings(spark, SMALL_ARROW_BATCH_CONF):
            (recomputed_fit,) = design.fit([Trial(INPUT_COLUMNS)])
    assert recomputed_fit.weights == pytest.approx(cached_fit.weights)
