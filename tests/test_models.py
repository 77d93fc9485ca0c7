"""Tests for the models using brute-force references, synthetic effects and holdout data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from dealmart.errors import InvalidRequestError
from dealmart.models import activity, forecast, win_chance, win_model
from dealmart.queries import inputs, predictions
from tests.tables import assert_same_rows, make_df, collect_sorted_rows

WON, LOST = "Closed Won", "Closed Lost"
CUTOFF_DATE = date(2025, 4, 1)


def compute_expected_win_probabilities(transitions):
    counts = defaultdict(Counter)
    for stage, target in transitions:
        if stage not in (WON, LOST, None) and target is not None:
            counts[stage][target] += 1
    win_probs = defaultdict(float, {WON: 1.0})
    for _ in range(3000):
        for stage, targets in counts.items():
            win_probs[stage] = (
                sum(n * win_probs[to_stage] for to_stage, n in targets.items())
                / targets.total()
            )
    return [
        (stage, targets.total(), win_probs[stage]) for stage, targets in counts.items()
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_win_probability_matches_reference_on_stored_history(spark, request, data):
    data_dir = request.getfixturevalue(data)
    transitions = inputs.read_deal_history(
        spark, data_dir, "stage_raw", "moved_to"
    ).collect()
    win_probs = predictions.stage_win_chance(spark, data_dir).collect()
    assert_same_rows(win_probs, compute_expected_win_probabilities(transitions))


def test_win_probability_handles_cycles_and_absorbing_states(spark):
    transitions = [("a", "a")] * 50 + [
        ("a", "b"),
        ("a", "trap"),
        ("a", "dead end"),
        ("b", "a"),
    ]
    transitions += (
        [("b", WON)] * 60 + [("b", LOST)] * 39 + [("trap", "pit"), ("pit", "trap")]
    )
    transitions += [
        ("stuck", "stuck"),
        (WON, "a"),
        (LOST, WON),
        (None, WON),
        ("", WON),
        ("c", None),
    ]
    transitions_df = make_df(spark, transitions, "stage_raw string, moved_to string")
    win_probs = win_chance.win_probability_by_stage(transitions_df).collect()
    assert_same_rows(win_probs, compute_expected_win_probabilities(transitions))


def test_win_probability_solves_many_misspelled_stages_in_one_iteration(
    spark, monkeypatch
):
    monkeypatch.setattr(win_chance, "count", lambda: iter(range(1)))
    typos = [f"Trial {n}" for n in range(2001)]
    transitions = [
        ("Trial", WON),
        ("Trial", LOST),
        *((typo, "Trial") for typo in typos),
    ]
    win_probs_df = win_chance.win_probability_by_stage(
        make_df(spark, transitions, "stage_raw string, moved_to string")
    )
    assert_same_rows(
        win_probs_df.collect(), [("Trial", 2, 0.5), *((typo, 1, 0.5) for typo in typos)]
    )


def test_win_probability_solves_long_random_walk_exactly_in_few_iterations(
    spark, monkeypatch
):
    """Gambler's ruin: absorption takes millions of steps; win probability is linear in position."""
    monkeypatch.setattr(win_chance, "count", lambda: iter(range(25)))
    stages = [LOST, *map(str, range(1, 5001)), WON]
    transitions = [
        (stages[n], stages[n + step]) for n in range(1, 5001) for step in (-1, 1)
    ]
    win_probs_df = win_chance.win_probability_by_stage(
        make_df(spark, transitions, "stage_raw string, moved_to string")
    )
    assert_same_rows(
        win_probs_df.collect(), [(str(n), 2, n / 5001) for n in range(1, 5001)]
    )


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2


def test_win_model_outperforms_lead_source_baseline_on_holdout(spark, sample_dir):
    deals = inputs.deals(spark, sample_dir, *win_model.DEAL_COLUMNS).collect()
    closed_deals = [row for row in deals if row.is_open == 0 and row.closing_date]
    labels_by_source = defaultdict(list)
    for row in closed_deals:
        if row.closing_date < CUTOFF_DATE:
            labels_by_source[row.lead_source].append(row.is_won)
    overall_win_rate = np.mean(sum(labels_by_source.values(), []))
    holdout = [row for row in closed_deals if row.closing_date >= CUTOFF_DATE]
    baseline_scores = [
        np.mean(labels_by_source.get(row.lead_source, overall_win_rate))
        for row in holdout
    ]

    scored_deals = {
        row.deal_id: row
        for row in predictions.deal_win_model(spark, sample_dir).collect()
    }
    expected = {row.id: None for row in deals if row.is_open} | {
        r.id: r.is_won for r in holdout
    }
    assert {deal_id: row.is_won for deal_id, row in scored_deals.items()} == expected
    labels = [row.is_won for row in holdout]
    model_scores = [scored_deals[row.id].win_score for row in holdout]
    assert compute_roc_auc(model_scores, labels) > compute_roc_auc(
        baseline_scores, labels
    )


def score(spark, rows):
    schema = (
        "id string, is_won int, is_open int, closing_date date, amount_inr double, "
        "lead_source string, pipeline string, opportunity_type string"
    )
    scored_df = win_model.score_deals(make_df(spark, rows, schema), CUTOFF_DATE)
    return dict(scored_df.select("deal_id", "win_score").collect())


def test_scoring_handles_edge_cases_without_label_leakage(spark):
    training_date = date(2025, 3, 31)
    training_deals = [
        (f"t{n}", int(n % 10 < 8), 0, training_date, 1e5, "good") for n in range(100)
    ]
    training_deals += [
        (f"u{n}", int(n % 10 < 2), 0, training_date, 1e5, None) for n in range(100)
    ]
    cases = {"good": 1e5, None: 1e5, "unseen": 1e5}
    cases |= {
        "negative": -1.0,
        "unpriced": None,
        "huge": 1e300,
        "infinite": float("inf"),
    }
    open_deals = [
        (str(source), 0, 1, None, amount, source) for source, amount in cases.items()
    ]
    excluded_deals = [
        ("undated", 1, 0, None, 1e5, "good"),
        ("no stage", None, None, CUTOFF_DATE, 1e5, "good"),
    ]
    scores_if_lost, scores_if_won = (
        score(
            spark,
            [
                *training_deals,
                *open_deals,
                *excluded_deals,
                ("held", is_won, 0, CUTOFF_DATE, 1e5, "good"),
            ],
        )
        for is_won in (0, 1)
    )
    assert scores_if_lost == scores_if_won
    assert scores_if_lost.keys() == {*map(str, cases), "held"}
    assert all(0 <= value <= 1 for value in scores_if_lost.values())
    assert (
        scores_if_lost["held"]
        == scores_if_lost["good"]
        > scores_if_lost["unseen"]
        > scores_if_lost["None"]
    )


def test_scoring_falls_back_to_smoothed_prior_with_insufficient_training_data(spark):
    assert score(spark, [("open", 0, 1)]) == {"open": 0.5}
    assert score(spark, [("open", 0, 1), ("won", 1, 0, date(2020, 1, 1))]) == {
        "open": 2 / 3
    }


def collect_forecast(spark, bookings, trim=0):
    schema = "is_won int, closing_date date, amount_inr double"
    deals_df = make_df(
        spark, [(1, closing_date, amount) for closing_date, amount in bookings], schema
    )
    return forecast.forecast_fiscal_year(deals_df, "FY2025-26", trim).collect()


def make_steady_growth_bookings(first_year):
    seasonal_factors = {4: 5}
    return {
        date(year, month, 15): 1000.0
        * 1.2 ** (year - (month < 4) - 2025)
        * seasonal_factors.get(month, 1)
        for year in range(first_year, 2027)
        for month in range(1, 13)
    }


@pytest.mark.parametrize("first_year", [2015, 2023])
def test_forecast_recovers_trend_and_seasonality(spark, first_year):
    months = collect_forecast(spark, make_steady_growth_bookings(first_year).items())
    assert [months[0].closing_month, months[-1].closing_month] == ["2025-04", "2026-03"]
    assert [row.actual_inr for row in months] == [5000.0] + [1000.0] * 11
    assert [row.forecast_inr for row in months] == pytest.approx(
        [5000] + [1000] * 11, rel=1e-4
    )


def test_forecast_ignores_future_deals_and_trims_outliers(spark):
    history = [
        *make_steady_growth_bookings(2015).items(),
        (date(2021, 9, 1), 1e6),
        (date(1999, 7, 1), 5.0),
    ]
    history += [(None, 1e9), (date(2022, 1, 1), None)]
    baseline, with_future = (
        collect_forecast(spark, history + extra, trim=1)
        for extra in ([], [(CUTOFF_DATE, 1e9)])
    )
    assert [row.forecast_inr for row in baseline] == [
        row.forecast_inr for row in with_future
    ]
    assert [row.forecast_inr for row in baseline] == pytest.approx(
        [5000] + [1000] * 11, rel=0.02
    )


def test_forecast_uses_ten_year_old_booking_but_adds_no_empty_years_for_date_outlier(
    spark,
):
    history = list(make_steady_growth_bookings(2015).items())
    baseline, with_old_booking, with_date_outlier = (
        [row.forecast_inr for row in collect_forecast(spark, history + extra)]
        for extra in ([], [(date(2015, 9, 1), 1e4)], [(date(1999, 7, 1), 500.0)])
    )
    assert with_old_booking[5] > 1.1 * baseline[5]
    assert with_date_outlier == pytest.approx(baseline, rel=0.02)


@pytest.mark.parametrize("bookings", [[], [(date(2024, 5, 1), -70.0)]])
def test_forecast_is_zero_without_positive_history(spark, bookings):
    assert [tuple(row[1:]) for row in collect_forecast(spark, bookings)] == [
        (0.0, 0.0)
    ] * 12


def compute_error_vs_seasonal_naive(spark, data_dir):
    this_year, last_year = (
        np.array(
            [
                row[1:]
                for row in collect_sorted_rows(
                    predictions.bookings_forecast(spark, data_dir, year)
                )
            ]
        )
        for year in ("FY2025-26", "FY2024-25")
    )
    actual, predicted = this_year.T
    return np.abs(actual - predicted).sum() / np.abs(actual - last_year[:, 0]).sum()


def test_forecast_outperforms_seasonal_naive_with_1000_deals_per_year(spark, data_root):
    assert compute_error_vs_seasonal_naive(spark, data_root / "sf0.1") < 1


def test_forecast_is_comparable_to_seasonal_naive_with_100_deals_per_year(
    spark, sample_dir
):
    assert compute_error_vs_seasonal_naive(spark, sample_dir) < 1.25


def test_forecast_rejects_invalid_fiscal_year_label(spark, sample_dir):
    with pytest.raises(InvalidRequestError):
        predictions.bookings_forecast(spark, sample_dir, "FY2025-27")


def simulate_call_effect_verdicts(spark, reps, calls_pay_off):
    """Evaluate indicators on simulated seasonal data for reps with varying territory sizes.

    Calls increase wins when ``calls_pay_off`` is true; other activities have no effect.
    """
    rng = random.Random(6)
    activity_rows = [("Calls", None, None, None)]
    won_deals = [(None, 1, CUTOFF_DATE), ("rep 0", 1, None)]
    for rep in range(reps):
        for month in range(24):
            volume = (1 + rep % 6) * (2 if month % 12 == 3 else 1)
            activity_date, closing_date = (
                date(2024 + m // 12, m % 12 + 1, 10) for m in (month, month + 1)
            )
            tasks, calls, wins = (
                sum(rng.random() < 0.25 for _ in range(4 * volume)) for _ in range(3)
            )
            wins += (
                sum(rng.random() < 0.5 for _ in range(calls)) if calls_pay_off else 0
            )
            activity_rows += [("Tasks", f"rep {rep}", None, activity_date)] * tasks
            activity_rows += [
                (
                    "Calls",
                    f"rep {rep}",
                    datetime(activity_date.year, activity_date.month, 10),
                    None,
                )
            ] * calls
            won_deals += [(f"rep {rep}", 1, closing_date)] * wins
    activities_df = make_df(
        spark,
        activity_rows,
        "activity_type string, owner_name string, created_time timestamp, activity_date date",
    )
    deals_df = make_df(
        spark, won_deals, "owner_name string, is_won int, closing_date date"
    )
    return {
        row.indicator: row
        for row in activity.evaluate_leading_indicators(
            activities_df, deals_df
        ).collect()
    }


def test_detects_simulated_call_effect(spark):
    indicators = simulate_call_effect_verdicts(spark, reps=60, calls_pay_off=True)
    assert {name: row.verdict for name, row in indicators.items()} == {
        "Calls": "predictive",
        "All": "predictive",
        "Tasks": "no_evidence",
        "Events": "too_little_data",
    }
    assert indicators["Calls"].wins_per_activity == pytest.approx(0.5, abs=0.15)


def test_adjusted_correlation_controls_for_territory_size(spark):
    calls = simulate_call_effect_verdicts(spark, reps=60, calls_pay_off=False)["Calls"]
    assert calls.raw_correlation > 0.4 and abs(calls.adjusted_correlation) < 0.1
    assert calls.verdict == "no_evidence"


def test_reports_insufficient_data_with_few_reps(spark):
    assert (
        simulate_call_effect_verdicts(spark, reps=3, calls_pay_off=True)[
            "Calls"
        ].verdict
        == "too_little_data"
    )


def test_indicator_counts_reconcile_with_stored_activities(spark, sample_dir):
    indicators_df = predictions.rep_activity_indicators(spark, sample_dir)
    counts = dict(indicators_df.select("indicator", "activities").collect())
    valid_df = inputs.activities(spark, sample_dir).filter(
        "owner_name IS NOT NULL AND coalesce(created_time, activity_date) IS NOT NULL"
    )
    assert counts.pop("All") == sum(counts.values()) == valid_df.count()
