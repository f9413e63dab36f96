"""Tests for intervals, corrections, curve fits and forecasts against known ground truth."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from sector_uptake.models.curves import fit_logistic
from sector_uptake.plans import comparison, monitoring, sensitivity, terms_sql, trends
from tests.support import (
    AGENTS,
    ALFA_TRAILER,
    RULES,
    SECTORS,
    at,
    commit,
    records,
    rows,
    run_sql,
    write_tables,
)


def write_adoptions(data_dir, counts_by_series):
    """Write one repository per adoption in ``{(agent, code): new repositories per month from 2025-01}``."""
    first_use = [(None, "alfa", None)]
    predictions = []
    for (agent, code), monthly_counts in counts_by_series.items():
        for month, count in enumerate(monthly_counts):
            for i in range(count):
                nwo = f"{code}/{month}-{i}"
                first_use.append(
                    (nwo, agent, at(f"{2025 + month // 12}-{month % 12 + 1:02d}-25"))
                )
                predictions.append((nwo, agent, code))
    return write_tables(
        data_dir, first_use=first_use, predictions=predictions, agents=AGENTS
    )


def test_bootstrap_intervals_match_theory_and_report_rank_uncertainty(spark, input_dir):
    counts = {
        ("alfa", "54"): 1000,
        ("alfa", "51"): 305,
        ("alfa", "52"): 295,
        ("alfa", "31"): 50,
        ("brio", "11"): 1,
    }
    write_adoptions(input_dir, {key: [count] for key, count in counts.items()})

    intervals = rows(sensitivity.sector_share_intervals(spark, input_dir))

    assert [(*row[:3], *row[6:]) for row in intervals] == [
        ("alfa", "51", 305, 2, 3),
        ("alfa", "52", 295, 2, 3),
        ("alfa", "54", 1000, 1, 1),
        ("brio", "11", 1, 1, 1),
    ]
    for *_, share, low, high, _, _ in intervals:
        std_error = math.sqrt(share * (1 - share) / 1600)
        assert (low, high) == pytest.approx(
            (share - 1.96 * std_error, share + 1.96 * std_error), abs=0.3 * std_error
        )
    assert rows(sensitivity.sector_share_intervals(spark, input_dir)) == intervals


def test_corrected_shares_match_reference_em_implementation(spark, awkward_dir):
    labels_sql = """
        select agent, predicted_naics, if(label_set != 'train', true_naics, null)
        from predictions left join sector_labels using (nwo)
    """
    valid_rows = [
        row for row in rows(run_sql(awkward_dir, labels_sql)) if row[1] in SECTORS
    ]
    confusion = Counter(
        [(true, predicted) for _, predicted, true in valid_rows]
        + [(code, code) for code in SECTORS]
    )
    probs = {
        (t, p): confusion[t, p] / sum(confusion[t, other] for other in SECTORS)
        for t in SECTORS
        for p in SECTORS
    }
    expected = []
    for agent in sorted({row[0] for row in valid_rows}):
        counts = Counter(
            predicted for row_agent, predicted, _ in valid_rows if row_agent == agent
        )
        shares = dict.fromkeys(SECTORS, 1 / 20)
        for _ in range(50):
            marginal = {
                p: sum(shares[t] * probs[t, p] for t in SECTORS) for p in counts
            }
            shares = {
                t: sum(
                    counts[p] / counts.total() * shares[t] * probs[t, p] / marginal[p]
                    for p in counts
                )
                for t in SECTORS
            }
        expected += [
            (
                agent,
                code,
                pytest.approx(counts[code] / counts.total()),
                pytest.approx(shares[code]),
            )
            for code in SECTORS
        ]

    assert rows(sensitivity.corrected_sector_shares(spark, awkward_dir)) == expected


def logistic(months, ceiling, rate, midpoint):
    return ceiling / (1 + np.exp(np.clip(-rate * (months - midpoint), -500, 500)))


@pytest.mark.parametrize("seed", range(24))
def test_logistic_fit_is_no_worse_than_grid_search(seed):
    rng = np.random.default_rng(seed)
    months = np.arange(rng.integers(6, 30))
    poisson_means = [
        np.exp(0.3 * months),
        np.full(len(months), 9),
        500 * 0.6**months,
        900 * (rng.random(len(months)) < 0.2),
    ]
    cumulative = (1 + rng.poisson(poisson_means[seed % 4])).cumsum().astype(float)
    total = cumulative[-1]

    ceiling, rate, midpoint, rmse = fit_logistic(cumulative)

    assert (
        total <= ceiling <= 10 * total and 0.01 <= rate <= 3 and -24 <= midpoint <= 72
    )
    assert rmse == pytest.approx(
        np.sqrt(np.mean((logistic(months, ceiling, rate, midpoint) - cumulative) ** 2))
    )
    grid = logistic(
        months,
        1,
        np.geomspace(0.01, 3, 200)[:, None, None],
        np.linspace(-24, 72, 961)[:, None],
    )
    ceilings = (grid @ cumulative / (grid**2).sum(axis=2)).clip(total, 10 * total)
    assert (
        rmse
        <= 1.001
        * np.sqrt(((ceilings[..., None] * grid - cumulative) ** 2).mean(axis=2)).min()
    )


def test_logistic_fit_recovers_exact_curve_for_large_counts():
    cumulative = logistic(np.arange(14), 5e6, 0.47, 15.3)
    assert fit_logistic(cumulative) == pytest.approx(
        (5e6, 0.47, 15.3, 0), rel=1e-4, abs=0.01
    )


def test_curve_fit_skips_sparse_sectors_and_uses_agent_calendar(spark, input_dir):
    new_repos = np.diff(
        logistic(np.arange(16), 400, 0.9, 10).round(), prepend=0
    ).astype(int)
    counts_by_code = {
        "54": new_repos,
        "51": [1] + [0] * 16 + [1],
        "52": [10] * 5,
        "61": [4] * 7,
        "31": [10] * 20,
    }
    write_adoptions(
        input_dir,
        {
            ("alfa", code): monthly_counts
            for code, monthly_counts in counts_by_code.items()
        },
    )
    [(agent, code, repo_count, *curve_params, rmse)] = rows(
        trends.adoption_curve_fit(spark, input_dir)
    )
    assert (agent, code, repo_count) == ("alfa", "54", new_repos.sum())
    assert curve_params == pytest.approx([400, 0.9, 10], rel=0.02)
    assert rmse == pytest.approx(
        np.sqrt(
            np.mean(
                (
                    logistic(np.arange(18), *curve_params)
                    - np.append(new_repos, [0, 0]).cumsum()
                )
                ** 2
            )
        )
    )


def test_forecasts_follow_trend_and_report_backtest_metrics(spark, input_dir):
    new_repos = [int(5 * 1.3**month) for month in range(14)]
    write_adoptions(
        input_dir,
        {
            ("alfa", "54"): new_repos,
            ("alfa", "51"): [7] * 14,
            ("cato", "11"): [9, 0, 0, 0, 0, 2],
        },
    )

    forecast_df = trends.adoption_forecast(spark, input_dir, as_of=date(2026, 2, 28))

    forecasts = {(row["code"], row["horizon"]): row for row in records(forecast_df)}
    assert [forecasts["54", horizon]["month"] for horizon in (1, 2, 3)] == [
        "2026-03",
        "2026-04",
        "2026-05",
    ]
    assert [forecasts["54", horizon]["backtest_months"] for horizon in (1, 2, 3)] == [
        10,
        9,
        8,
    ]
    assert (
        new_repos[-1]
        < forecasts["54", 1]["forecast"]
        < forecasts["54", 2]["forecast"]
        < 5 * 1.3**15
    )
    assert forecasts["54", 1]["backtest_mae"] < forecasts["54", 1]["naive_mae"] / 2
    assert (
        forecasts["51", 3]["low"] < forecasts["51", 3]["forecast"] == pytest.approx(7)
    )
    new_agent_forecast = [
        forecasts["11", 1][column] for column in ("month", "forecast", "high")
    ]
    assert new_agent_forecast == ["2025-07", pytest.approx(2), None]


def test_forecast_intervals_have_near_nominal_holdout_coverage(spark, input_dir):
    rng = np.random.default_rng(4)
    counts_by_series = {("alfa", f"c{i}"): rng.poisson(12, 13) for i in range(80)}
    write_adoptions(
        input_dir,
        {key: monthly_counts[:-1] for key, monthly_counts in counts_by_series.items()},
    )
    forecast_df = trends.adoption_forecast(
        spark, input_dir, months=1, as_of=date(2025, 12, 31)
    )
    forecasts = rows(forecast_df, "code", "low", "high")
    assert (
        0.68
        <= np.mean(
            [
                low <= counts_by_series["alfa", code][-1] <= high
                for code, low, high in forecasts
            ]
        )
        <= 0.92
    )


def test_time_to_adoption_right_censors_recent_repositories(spark, input_dir):
    creation_dates = {
        "o/quick": "2025-11-05",
        "o/slow": "2025-11-05",
        "o/never": "2025-11-05",
        "o/young": "2026-02-05",
    }
    write_tables(
        input_dir,
        repos=[
            {
                "nwo": nwo,
                "created_at": at(day),
                "is_public": True,
                "collected_at": at(day),
            }
            for nwo, day in creation_dates.items()
        ],
        sector_scores=[(nwo, [0.0] * 20) for nwo in creation_dates],
        first_use=[
            ("o/quick", "alfa", at("2025-11-30")),
            ("o/slow", "brio", at("2026-01-01")),
        ],
    )
    assert rows(trends.time_to_adoption(spark, input_dir).drop("code")) == [
        (0, 4, 1, 0.25),
        (1, 2, 0, 0.25),
        (2, 2, 1, 0.625),
        (3, 1, 0, 0.625),
    ]


def test_nowcast_adjusts_for_partially_crawled_month(spark, input_dir):
    commits = [
        commit(
            "c",
            f"o/{month}-{i}",
            f"2025-0{month}-15",
            collected=f"2025-0{month + i // 3}-20",
        )
        for month in (1, 2, 3)
        for i in range(4)
    ]
    write_tables(
        input_dir, repo_commits=commits[:-1], pull_requests=[], detection_rules=RULES
    )
    assert rows(monitoring.adoption_nowcast(spark, input_dir).drop("agent")) == [
        ("2025-01", 4, 1.0, 4.0, False),
        ("2025-02", 4, 1.0, 4.0, False),
        ("2025-03", 3, 0.75, 4.0, True),
    ]


def test_partial_final_month_shows_no_false_slowdown(spark, input_dir):
    """Simulate three adoptions per day (93 for all of October), one of which is crawled ten days late."""
    days = [at("2025-01-01") + timedelta(days=offset) for offset in range(284)]
    cutoff = at("2025-10-11")
    adopters = [
        (f"o/{day:%j}-{n}", day, day + timedelta(days=10 * (n == 2)))
        for day in days
        for n in range(3)
    ]
    write_tables(
        input_dir,
        agents=AGENTS,
        detection_rules=RULES,
        pull_requests=[],
        repo_commits=[
            ("c", nwo, day, "dev", ALFA_TRAILER, crawl_ts)
            for nwo, day, crawl_ts in adopters
            if crawl_ts <= cutoff
        ],
        first_use=[(nwo, "alfa", day) for nwo, day, _ in adopters],
        predictions=[(nwo, "alfa", "54") for nwo, _, _ in adopters],
    )
    nowcast_df = monitoring.adoption_nowcast(spark, input_dir).filter("is_open")
    assert rows(nowcast_df, "month", "known_repos", "expected_repos") == [
        ("2025-10", 23, pytest.approx(93, rel=0.05))
    ]
    forecasts = rows(
        trends.adoption_forecast(spark, input_dir, months=2), "month", "forecast"
    )
    assert forecasts == [
        ("2025-10", pytest.approx(93, rel=0.06)),
        ("2025-11", pytest.approx(90, rel=0.06)),
    ]


def test_adjusted_rates_match_repository_level_logistic_regression(spark, data_root):
    data_dir = data_root / "sf0.01"
    population_sql = f"""
        with {terms_sql.CURRENT_REPOS}, {terms_sql.CLASS_PROBABILITIES}
        select nwo, code, language, (stars > 0)::int + (stars > 9)::int + (stars > 99)::int, year(created_at)
        from current_repos join likeliest using (nwo) where is_public
    """
    repo_names, *features = map(np.array, zip(*rows(run_sql(data_dir, population_sql))))
    codes = sorted(set(features[0]))
    covariates = [
        feature == value for feature in features[1:] for value in set(feature)
    ]
    design = np.array(
        [
            *(features[0] == code for code in codes),
            *covariates,
            np.ones(len(repo_names)),
        ],
        float,
    ).T
    adoptions = set(rows(run_sql(data_dir, "select agent, nwo from first_use")))
    expected = []
    for (agent,) in rows(run_sql(data_dir, "select agent from agents")):
        labels = np.array([(agent, nwo) in adoptions for nwo in repo_names])
        weights = np.zeros(design.shape[1])
        for _ in range(30):
            probs = 1 / (1 + np.exp(-design @ weights))
            hessian = design.T * (probs * (1 - probs)) @ design + np.eye(len(weights))
            weights -= np.linalg.solve(hessian, design.T @ (probs - labels) + weights)
        base_logits = design[:, len(codes) :] @ weights[len(codes) :]
        for code, weight in zip(codes, weights):
            rate = pytest.approx(
                np.mean(1 / (1 + np.exp(-base_logits - weight))), abs=1e-6
            )
            expected.append(
                (
                    agent,
                    code,
                    sum(features[0] == code),
                    sum(labels[features[0] == code]),
                    rate,
                )
            )
    assert rows(comparison.sector_effect_model(spark, data_dir)) == expected


def test_signature_drift_reports_changed_signature_as_drop(spark, input_dir):
    messages = {1: ALFA_TRAILER, 2: ALFA_TRAILER, 3: "Made with [Alfa] 100%_"}
    commits = [
        commit(f"{month}-{n}", "o/a", f"2025-0{month}-15", messages[month])
        for month in messages
        for n in range(20)
    ]
    write_tables(
        input_dir, repo_commits=commits, pull_requests=[], detection_rules=RULES
    )
    assert rows(
        monitoring.signature_drift(spark, input_dir).filter(
            "month > '2025-01' and status != 'steady'"
        )
    ) == [
        (1, "alfa", "2025-03", 20, 0, 20.0, "dropped"),
        (2, "alfa", "2025-03", 20, 20, 0.0, "surged"),
    ]
