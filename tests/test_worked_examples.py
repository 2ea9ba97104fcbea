"""Edge-case tests that run jobs on small synthetic datasets and compare against hand-calculated results."""

from datetime import UTC, date, datetime, timedelta
from itertools import product
from math import log

import pytest

from riskframe.credit.schema import BILL_COLUMNS, PAYMENT_COLUMNS
from riskframe.plans import amounts, ingest, monitoring, quality, risk_factors, scorers
from tests import made_up
from tests.helpers import assert_rows_equal
from tests.made_up import INF, NAN, START


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, made_up.write_tables(tmp_path, tables))


def accounts(*overrides: dict) -> list[dict]:
    return [
        {"id": account_id, **made_up.make_account_fields(**fields)}
        for account_id, fields in enumerate(overrides)
    ]


def make_monthly_fields(bill: float, payment: float = 0.0) -> dict:
    return dict.fromkeys(BILL_COLUMNS, bill) | dict.fromkeys(PAYMENT_COLUMNS, payment)


def score(
    value: float,
    defaulted: int | None = 0,
    account: int = 0,
    scorer: str = "m",
    at: datetime = START,
) -> dict:
    probabilities = [1 - value, value]
    return {
        "id": account,
        "model_name": scorer,
        "probability": probabilities,
        "defaulted": defaulted,
        "scored_at": at,
    }


def make_score_log(*rows: dict) -> list[dict]:
    return [{"score_id": score_id, **row} for score_id, row in enumerate(rows)]


def test_exposure_rollup_assigns_unmatched_and_null_branches_to_unknown_region(run):
    rows = accounts(
        {"branch_id": 1, "def_pay": 1},
        {"branch_id": 2, "bill_amt_sep": -5.0, "def_pay": 1},
        {"branch_id": 99},
        {"branch_id": None, "bill_amt_sep": 7.0},
        {"branch_id": 3, "education": 0},
    )
    branches = [
        {"branch_id": key, "region_name": name}
        for key, name in enumerate([" ÆRØ", "ærø ", "idle"], start=1)
    ]
    expected = [
        ("branch", "ærø", 1, 1, 1, 50_000, 100, 100),
        ("branch", "ærø", 2, 1, 1, 50_000, 0, 0),
        ("branch", "unknown", 99, 1, 0, 50_000, 100, 0),
        ("branch", "unknown", None, 1, 0, 50_000, 7, 0),
        ("region", "ærø", None, 2, 2, 100_000, 100, 100),
        ("region", "unknown", None, 2, 0, 100_000, 107, 0),
        ("all", None, None, 4, 2, 200_000, 207, 100),
    ]
    assert_rows_equal(
        run(amounts.exposure_rollup, card_accounts=rows, card_branches=branches),
        expected,
    )


def test_default_rate_cube_includes_all_subtotals_and_excludes_rows_without_age_group(
    run,
):
    rows = accounts(
        {"sex": 1, "def_pay": 1, "limit_bal": 10_000.0},
        {"sex": 9, "def_pay": 2},
        {"age": 0},
    )
    metrics_by_sex = {
        1: (1, 1, 1.0, 10_000),
        9: (1, 0, 0.0, 50_000),
        None: (2, 1, 0.5, 30_000),
    }
    other_dimensions = list(product((1, None), (1, None), ("31-40", None)))
    expected = [
        (sex, *dims, *metrics)
        for sex, metrics in metrics_by_sex.items()
        for dims in other_dimensions
    ]
    assert_rows_equal(run(risk_factors.default_rate_cube, card_accounts=rows), expected)


def test_utilization_bands_have_inclusive_upper_bounds(run):
    rows = accounts(
        make_monthly_fields(0.0),
        make_monthly_fields(-1.0) | {"def_pay": 1},
        make_monthly_fields(12_500.0),
        make_monthly_fields(12_501.0),
        make_monthly_fields(50_000.0),
        make_monthly_fields(50_001.0),
        {"limit_bal": 0.0, "def_pay": 1},
        {"limit_bal": -1.0, "def_pay": 1},
    )
    expected = [
        ("none", 1, 2, 0.25, 0.5),
        ("0-25", 2, 1, 0.125, 0),
        ("25-50", 3, 1, 0.125, 0),
        ("75-100", 5, 1, 0.125, 0),
        ("over", 6, 1, 0.125, 0),
        ("no_limit", 7, 2, 0.25, 1),
    ]
    assert_rows_equal(
        run(risk_factors.default_rate_by_utilization, card_accounts=rows), expected
    )


def test_roll_rates_use_previous_month_bill(run):
    rows = accounts(
        {},
        {
            "pay_may": 2,
            "bill_amt_arp": -30.0,
            "bill_amt_may": 8.0,
            "bill_amt_sep": 999.0,
        },
    )
    expected = [
        (5, 0, 0, 1, 0.5, 100),
        (5, 0, 2, 1, 0.5, -30),
        (6, 0, 0, 1, 1, 100),
        (6, 2, 0, 1, 1, 8),
    ]
    expected += [(month, 0, 0, 2, 1, 200) for month in (7, 8, 9)]
    assert_rows_equal(run(risk_factors.status_roll_rates, card_accounts=rows), expected)


def test_information_value_assigns_ties_to_same_decile(run):
    rows = accounts(
        {"age": 20}, {"age": 20}, {"age": 20, "def_pay": 1}, {"age": 60, "def_pay": 1}
    )
    # Smoothed counts per bin are 1.5 and 1.5 for defaults, and 2.5 and 0.5 for non-defaults.
    expected_iv = (5 / 6 - 1 / 2) * log(5 / 3) + (1 / 6 - 1 / 2) * log(1 / 3)
    expected = [
        ("age", 0, 20, 20, 3, 1, log(5 / 3), expected_iv),
        ("age", 7, 60, 60, 1, 1, log(1 / 3), expected_iv),
    ]
    result_df = run(risk_factors.input_information_value, card_accounts=rows).filter(
        "input_name IN ('age', 'sex')"
    )
    assert_rows_equal(result_df, [*expected, ("sex", 0, 2, 2, 4, 2, 0, 0)])


def test_input_drift_deduplicates_requests_and_skips_non_finite_values(run):
    rows = accounts(
        *({"limit_bal": limit, "education": 0} for limit in (1.0, 2.0, 3.0, 4.0, NAN))
    )
    requests = [
        {"request_id": key, "limit_bal": limit}
        for key, limit in [(1, 3.0), (1, 3.0), (2, 9.0), (3, INF)]
    ]
    result_df = run(monitoring.input_drift, card_accounts=rows, score_requests=requests)
    expected = [("limit_bal", 4, 2, 2.5, 6, 0.5), ("age", 5, 0, 35, None, None)]
    assert_rows_equal(result_df.filter("input_name IN ('limit_bal', 'age')"), expected)


def test_score_drift_includes_empty_bins_and_groups_by_utc_month(run):
    may = datetime(2024, 5, 1, tzinfo=UTC)
    rows = make_score_log(
        score(0.05, None, at=may - timedelta(microseconds=1)),
        score(1.0, at=may),
        score(0.9, at=may),
    )
    bin_shares = [(0.5 / 7, 1.5 / 6), *[(0.5 / 7, 0.5 / 6)] * 8, (2.5 / 7, 0.5 / 6)]
    psi = sum(
        (current - baseline) * log(current / baseline)
        for current, baseline in bin_shares
    )
    expected = [
        ("m", date(2024, 4, 1), 1, 0.05, 0),
        ("m", date(2024, 5, 1), 2, 0.95, psi),
    ]
    assert_rows_equal(run(monitoring.score_drift_by_month, risk_scores=rows), expected)


def test_error_rates_handle_missing_class_and_unknown_segments(run):
    rows = make_score_log(
        score(0.5, 1),
        score(0.6, 1),
        score(0.6, 0, account=1),
        score(0.9, 1, account=77),
    )
    account_rows = accounts({}, {"sex": None, "age": 0, "education": 0})
    known_metrics = (2, 0.5, None, 0.5)
    unknown_metrics = (1, 1, 1, None)
    expected = [
        *(
            ("m", dimension, segment, *known_metrics)
            for dimension, segment in [("sex", "2"), ("education", "1")]
        ),
        *(
            ("m", dimension, segment, *unknown_metrics)
            for dimension, segment in [("sex", "unknown"), ("education", "0")]
        ),
        ("m", "age_group", "31-40", *known_metrics),
        ("m", "age_group", "unknown", *unknown_metrics),
        ("m", "marriage", "1", 3, 2 / 3, 1, 0.5),
    ]
    assert_rows_equal(
        run(
            scorers.error_rates_by_segment, risk_scores=rows, card_accounts=account_rows
        ),
        expected,
    )


def test_swap_sets_use_latest_valid_score_and_current_scorer_label(run):
    rows = make_score_log(
        score(0.1, 0, 1, "scorecard"),
        score(0.9, 1, 1, "scorecard"),
        score(0.2, None, 1, "scorecard", START + timedelta(1)),
        score(0.5, 0, 1, "challenger"),
        score(0.9, 1, 2, "Scorecard "),
        score(0.9, 1, 2, "challenger"),
    )
    assert_rows_equal(
        run(scorers.scorer_swap_sets, risk_scores=rows), [(True, False, 1, 1, 1.0)]
    )


def test_settlement_computes_ratio_of_sums_and_median_of_ratios(run):
    rows = accounts(
        make_monthly_fields(100.0, 100.0),
        make_monthly_fields(300.0, 30.0),
        make_monthly_fields(0.0, 5.0),
        make_monthly_fields(1.0, 3.0) | {"age": 30},
    )
    expected = [("31-40", 0, 2, 130 / 400, 0.55, 0.5), ("21-30", 0, 1, 3, 3, 1)]
    assert_rows_equal(
        run(amounts.settlement_ratio_by_age, card_accounts=rows), expected
    )


def test_cleaning_audit_assigns_first_matching_reason(run):
    rows = accounts(
        {"education": None, "marriage": 0, "def_pay": 1},
        {"marriage": 0, "limit_bal": NAN, "def_pay": None},
        {"bill_amt_arp": INF},
        {"def_pay": 2},
        {"age": -1, "def_pay": 1},
    )
    expected = [
        ("unknown_education", 1, 0.2, 1, 1),
        ("unknown_marriage", 1, 0.2, 0, None),
        ("missing_value", 1, 0.2, 1, 0),
        ("kept", 2, 0.4, 1, 1),
    ]
    assert_rows_equal(run(quality.cleaning_audit, card_accounts=rows), expected)


def test_calibration_bins_are_left_closed_and_last_bin_includes_upper_bound(run):
    rows = make_score_log(
        score(0.0),
        score(0.1, 1),
        score(0.9),
        score(1.0, 1),
        score(1.5),
        score(0.3, None),
    )
    expected = [
        ("m", 0, 1, 0, 0, 0),
        ("m", 1, 1, 0.1, 1, 0.81),
        ("m", 9, 2, 0.95, 0.5, 0.405),
    ]
    assert_rows_equal(run(scorers.calibration_table, risk_scores=rows), expected)


def test_correction_with_same_timestamp_replaces_entire_statement(run):
    columns = (
        "statement_id",
        "id",
        "stmt_date",
        "posted_at",
        "pay_status",
        "bill_amt",
        "pay_amt",
    )
    rows = [
        (2, 1, date(2024, 9, 1), START, None, NAN, 2.0),
        (1, 1, date(2024, 9, 30), START, 1, 10.0, 1.0),
        (3, 1, date(2024, 4, 1), START + timedelta(1), 3, 30.0, 3.0),
        (4, 1, date(2024, 4, 1), START, 4, 40.0, 4.0),
        (5, 2, date(2023, 9, 1), START, 5, 50.0, 5.0),
    ]
    missing_months = [None] * 4
    expected = [
        (
            1,
            None,
            *missing_months,
            3,
            NAN,
            *missing_months,
            30,
            2,
            *missing_months,
            3,
            2,
        )
    ]
    assert_rows_equal(
        run(
            ingest.rebuild_monthly_history,
            card_statements=[dict(zip(columns, row)) for row in rows],
        ),
        expected,
    )
