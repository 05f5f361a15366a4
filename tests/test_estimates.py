"""Test sketches against exact results and evaluate models on held-out data."""

import bisect
import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, when

from starmart.audits.sources import find_hot_keys
from starmart.models.anomalies import (
    IMPOSSIBLE_SCORE,
    attendance_anomaly_scores,
    score_readings,
)
from starmart.models.attrition import attrition_risk, predict_attrition
from starmart.models.expected_pay import (
    expected_pay_model,
    fit_pay_model,
    build_pay_features,
    score_pay,
)
from starmart.models.forecasts import forecast_site_hours, site_hours_forecast
from starmart.models.identity import (
    fuzzy_person_match,
    resolve_fuzzy_identities,
    same_person_clusters,
)
from starmart.models.work_patterns import work_pattern_clusters
from starmart.periods import add_months
from starmart.reports.hours import (
    WORKER_SKETCHES,
    update_worker_sketches,
    approx_distinct_workers,
    estimate_distinct_workers,
)
from starmart.reports.hours_sql import DISTINCT_WORKERS_SQL
from starmart.reports.payroll import PERCENTILES, approx_pay_percentiles
from starmart.reports.payroll_sql import SORTED_GROSS_PAY_SQL
from starmart.sources.extracts import read_extract, read_extracts, read_sources
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.source_set import Sources
from starmart.storage.scratch import materialize
from starmart.storage.table import Database
from starmart.warehouse.dimensions import EMPLOYEE_SOURCES, dim_employee
from starmart.warehouse.records_sql import (
    REGULAR_PAYMENTS,
    CURRENT_EMPLOYEES,
    with_table_filters,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    connect_duckdb,
)

AT_RISK_EMPLOYEES = with_table_filters(
    f"SELECT employee_id FROM {CURRENT_EMPLOYEES} WHERE hire_date < '2024-04-01' AND termination_date IS NULL",
    {"employees": "recorded_at < '2024-04-01'"},
)
KNOWN_EMPLOYEE_PAYMENTS = f"(FROM {REGULAR_PAYMENTS} WHERE employee_id IN (SELECT employee_id FROM employees))"
SITE_READINGS = "(FROM attendance WHERE hours_worked > 0 AND employee_id IS NOT NULL AND location_id IS NOT NULL)"


def test_worker_sketches_are_exact_for_small_sites(spark, awkward_dir):
    assert_matches_sql(
        approx_distinct_workers(spark, awkward_dir), DISTINCT_WORKERS_SQL, awkward_dir
    )


def test_worker_sketches_are_compact_and_accurate_regardless_of_order_and_duplicates(
    spark,
):
    readings = spark.range(200_000).select(
        (col("id") % 150_000).alias("employee_id"),
        when(col("id") < 100_000, date(2024, 1, 5))
        .otherwise(date(2024, 2, 5))
        .alias("work_date"),
        lit(1).alias("location_id"),
    )
    single_batch, multi_batch = (
        Database.scratch(spark).table(WORKER_SKETCHES) for _ in range(2)
    )
    update_worker_sketches(single_batch, readings)
    for batch in (readings.where("employee_id > 70000"), readings.repartition(5)):
        update_worker_sketches(multi_batch, batch)

    estimates = estimate_distinct_workers(single_batch.read())
    assert collect_multiset(estimates) == collect_multiset(
        estimate_distinct_workers(multi_batch.read())
    )
    for row in estimates.collect():
        assert row.worker_estimate == pytest.approx(
            100_000 if row.month_start else 150_000, rel=0.05
        )
    assert single_batch.read().agg(F.max(F.length("workers"))).first()[0] < 70_000


@pytest.mark.parametrize("extracts", ["awkward_dir", "large_dir"])
def test_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, extracts
):
    data_dir = request.getfixturevalue(extracts)
    groups = {
        (kind, month): amounts
        for kind, month, amounts in connect_duckdb(data_dir)
        .sql(SORTED_GROSS_PAY_SQL)
        .fetchall()
    }
    rows = approx_pay_percentiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*group, len(amounts)) for group, amounts in groups.items()
    )
    for row in rows:
        amounts, tolerance = groups[row[:2]], 0.01 * row.payment_count + 1
        for name, fraction in PERCENTILES.items():
            min_rank = bisect.bisect_left(amounts, row[name]) + 1
            max_rank = bisect.bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= fraction * row.payment_count
                <= max_rank + tolerance
            )


def test_finds_hot_key_at_threshold_among_many_rare_keys(spark):
    key = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") % 250 == 1, -2)
        .otherwise(col("id"))
    )
    assert_rows(
        find_hot_keys(spark.range(0, 50_000, 1, 9).select(key.alias("k")), "k"),
        [(-1, 500, 50_000)],
    )


@pytest.mark.parametrize(
    "as_of", [date(2024, 4, 1), date(2024, 1, 1)], ids=["latest quarter", "back-test"]
)
def test_attrition_scores_meet_auc_and_calibration_thresholds(spark, large_dir, as_of):
    at_risk = AT_RISK_EMPLOYEES.replace("2024-04-01", str(as_of))
    terminated = f"termination_date < '{add_months(as_of, 3)}'"
    outcomes = connect_duckdb(large_dir).sql(
        f"SELECT employee_id, coalesce({terminated}, false) AS gone FROM {at_risk} JOIN {CURRENT_EMPLOYEES} USING (employee_id)"
    )
    scored = (
        attrition_risk(spark, large_dir, as_of)
        .toPandas()
        .merge(outcomes.df(), how="outer", validate="1:1")
    )
    assert not scored.isna().any(axis=None)
    leaver_count = scored.gone.sum()
    u_statistic = (
        scored.leave_probability.rank()[scored.gone].sum()
        - leaver_count * (leaver_count + 1) / 2
    )
    assert u_statistic / (leaver_count * (len(scored) - leaver_count)) >= 0.65
    assert 0.5 <= scored.leave_probability.mean() / scored.gone.mean() <= 2


def test_attrition_scores_do_not_leak_future_data(spark, awkward_dir, tmp_path):
    as_of = date(2024, 4, 1)
    scores = dict(attrition_risk(spark, awkward_dir).collect())
    as_of_scores = predict_attrition(
        read_sources(spark, awkward_dir).recorded_before(as_of),
        as_of,
        str(tmp_path / "model"),
    )
    assert dict(as_of_scores.collect()) == pytest.approx(scores)
    assert set(scores) == {
        row[0] for row in connect_duckdb(awkward_dir).sql(AT_RISK_EMPLOYEES).fetchall()
    }
    assert all(0 <= score <= 1 for score in scores.values())


def test_expected_pay_beats_median_baseline_and_matches_saved_model(
    spark, medium_dir, tmp_path
):
    scored = expected_pay_model(spark, medium_dir, model_path=str(tmp_path / "model"))
    training_median_sql = f"SELECT median(gross_pay) FROM {KNOWN_EMPLOYEE_PAYMENTS} WHERE pay_date < '2024-06-01'"
    [(median,)] = connect_duckdb(medium_dir).sql(training_median_sql).fetchall()
    features = build_pay_features(
        *read_extracts(
            spark, medium_dir, "payroll_transactions", "employees", "job_history"
        )
    )
    train_df = features.where("pay_date < '2024-06-01'")
    test_df = features.where("pay_date >= '2024-06-01'")
    assert collect_multiset(
        score_pay(PipelineModel.load(str(tmp_path / "model")), test_df)
    ) == collect_multiset(scored)

    for predictions in (
        scored,
        score_pay(fit_pay_model(train_df, hash_slots=4096), test_df),
    ):
        mae_exprs = (
            avg(F.abs(col("gross_pay") - estimate))
            for estimate in (col("expected_pay"), median)
        )
        model_mae, baseline_mae = predictions.agg(*mae_exprs).first()
        assert model_mae <= 0.5 * float(baseline_mae)


def test_expected_pay_is_finite_for_missing_and_unseen_values(spark, awkward_dir):
    for train_cutoff in (date(2024, 6, 1), date(2000, 1, 1)):
        rows = expected_pay_model(spark, awkward_dir, train_cutoff).collect()
        expected_sql = f"SELECT payroll_id, gross_pay FROM {KNOWN_EMPLOYEE_PAYMENTS} WHERE pay_date >= '{train_cutoff}'"
        assert Counter(row[:2] for row in rows) == Counter(
            connect_duckdb(awkward_dir).sql(expected_sql).fetchall()
        )
        assert all(math.isfinite(row.expected_pay) for row in rows)


@pytest.mark.parametrize(
    ("extracts", "unexplained"), [("medium_dir", 0.15), ("awkward_dir", 1)]
)
def test_work_pattern_clusters_explain_weekday_profile_variance(
    spark, request, extracts, unexplained
):
    data_dir = request.getfixturevalue(extracts)
    weekdays = [f"day_{n}" for n in range(1, 8)]
    shares_sql = ", ".join(
        f"avg((isodow(work_date) = {n})::INT) AS day_{n}" for n in range(1, 8)
    )
    profiles = connect_duckdb(data_dir).sql(
        f"""SELECT employee_id, count(*) AS days_worked, {shares_sql}
        FROM (SELECT DISTINCT employee_id, work_date FROM attendance WHERE hours_worked > 0)
        WHERE employee_id IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL HAVING days_worked >= 20"""
    )
    clustered = (
        work_pattern_clusters(spark, data_dir)
        .toPandas()
        .merge(profiles.df(), how="outer", validate="1:1")
    )
    assert not clustered.isna().any(axis=None)
    assert set(clustered.cluster_id) <= {0, 1, 2, 3}
    inertia = (
        np.square(
            clustered[weekdays]
            - clustered.groupby("cluster_id")[weekdays].transform("mean")
        )
        .to_numpy()
        .sum()
    )
    assert (
        inertia
        <= unexplained
        * np.square(clustered[weekdays] - clustered[weekdays].mean()).to_numpy().sum()
    )


@pytest.mark.parametrize("extracts", ["medium_dir", "large_dir"])
def test_hours_forecast_beats_previous_month_mean(spark, request, extracts):
    data_dir = request.getfixturevalue(extracts)

    def get_daily_site_hours(predicate):
        daily_sql = f"SELECT location_id, work_date, max(hours_worked) AS hours FROM {SITE_READINGS} WHERE {predicate}"
        daily_sql += " GROUP BY location_id, work_date, employee_id"
        query = f"SELECT location_id, work_date, sum(hours)::DOUBLE FROM ({daily_sql}) GROUP BY ALL"
        return Counter(
            {row[:2]: row[2] for row in connect_duckdb(data_dir).sql(query).fetchall()}
        )

    actual = get_daily_site_hours("true")
    history = get_daily_site_hours("recorded_at < '2024-05-01'")
    model_error = baseline_error = 0
    for site, day, forecast in site_hours_forecast(spark, data_dir).collect():
        model_error += abs(forecast - actual[site, day])
        baseline_error += abs(
            sum(history[site, date(2024, 4, n)] for n in range(1, 31)) / 30
            - actual[site, day]
        )
    assert model_error <= 0.75 * baseline_error


def test_hours_forecast_covers_all_known_sites_without_leaking_future_data(
    spark, awkward_dir
):
    before_may = "recorded_at < '2024-05-01' AND work_date < '2024-05-01'"
    forecast = site_hours_forecast(spark, awkward_dir)
    history = read_extract(spark, awkward_dir, "attendance").where(before_may)
    assert collect_multiset(forecast) == collect_multiset(
        forecast_site_hours(history, date(2024, 5, 1))
    )
    sites = (
        connect_duckdb(awkward_dir)
        .sql(f"SELECT DISTINCT location_id FROM {SITE_READINGS} WHERE {before_may}")
        .fetchall()
    )
    expected = [(site, date(2024, 5, day)) for (site,) in sites for day in range(1, 29)]
    assert_rows(forecast.where("forecast_hours >= 0").drop("forecast_hours"), expected)


def test_fuzzy_matching_tolerates_typos_and_ignores_placeholders(spark, frame):
    # All people and email addresses are synthetic.
    rng = random.Random(17)

    def make_word():
        return "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8))

    people = {
        n: (
            make_word(),
            make_word(),
            date(1960, 1, 1) + timedelta(days=3 * n),
            f"{make_word()}@x.example",
        )
        for n in range(100, 3000)
    }
    people |= {
        n: ("Unknown", make_word(), "1900-01-01", "nobody@x.example")
        for n in range(3000, 3200)
    }
    people |= {
        1: ("Zoë", "Marchetti", "1990-03-04", None),
        2: (" ZOE\t", "Marhcetti", "1990-03-04T00:00", "zm@old.example"),
        3: ("Zoe", "Okafor", "unknown", "ZM+work@new.example"),
        4: ("Bartholomew", "O'Quill", "1985-11-02", None),
        5: ("Bartolomew", "oquill", "1985-11-02", None),
        6: ("Ysolde", "Varga", "1977-06-15", None),
        7: ("Ysolde", "Varga", "1977-06-16", None),
        8: ("Ysolde", "Varga", "1999-01-30", None),
        9: ("Cornelius", "Marchetti", "1990-03-04", None),
        10: ("Perpetua", "Lindqvist", "1992-08-09", "pl@old.example"),
        11: ("Perpetua", "Adeyemi", "1992-08-09", "pa@new.example"),
    }
    personal = [
        (n, first, last, None, birth_date, "2024-01-01")
        for n, (first, last, birth_date, _) in people.items()
    ]
    contact = [(n, person[3], "2024-01-01") for n, person in people.items()]
    tables = {
        "employees": frame("employee_id BIGINT", [(n,) for n in people]),
        "employee_personal": frame(SOURCE_SCHEMAS["employee_personal"], personal),
        "employee_contact": frame(SOURCE_SCHEMAS["employee_contact"], contact),
    }
    matches = resolve_fuzzy_identities(Sources(spark, tables)).select(
        "employee_id", "person_id"
    )
    assert_rows(
        matches,
        [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 6), (10, 10), (11, 10)],
    )


@pytest.mark.parametrize("strangers", [2000, 200_000])
def test_fuzzy_matching_maintains_recall_and_precision_across_name_lengths_and_table_sizes(
    spark, strangers
):
    # All people are synthetic. Unrelated people share a pool of a few hundred first and last names.
    rng = random.Random(18)

    def make_word(length):
        return "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=length))

    first_names = [make_word(6) for _ in range(300)]
    last_names = [make_word(8) for _ in range(900)]

    def make_person(last):
        return (
            rng.choice(first_names),
            last,
            str(date(1960, 1, 1) + timedelta(days=rng.randrange(15_000))),
        )

    originals = [
        make_person(last)
        for last in (make_word(3), make_word(201), make_word(1000), *last_names[:197])
    ]
    rehires = [
        (first, last[:-2] + "a" + last[-1], birth_date)
        for first, last, birth_date in originals
    ]
    people = [
        *originals,
        *rehires,
        *(make_person(rng.choice(last_names)) for _ in range(strangers)),
    ]
    columns = dict(
        zip(
            ["first_name", "last_name", "birth_date"],
            zip(*people, strict=True),
            strict=True,
        )
    )
    personal = materialize(
        spark.createDataFrame(pa.table({"employee_id": range(len(people)), **columns}))
    )
    matches = resolve_fuzzy_identities(
        Sources(spark, {"employees": personal, "employee_personal": personal})
    )
    rehire_matches = matches.where("employee_id < 400").select(
        "employee_id", "person_id"
    )
    assert_rows(rehire_matches, [(n, n % 200) for n in range(400)])
    assert matches.where("employee_id >= 400").count() <= 0.001 * strangers


def test_fuzzy_matching_finds_nearly_all_exact_matches_and_more(spark, large_dir):
    exact_ids = {
        row.employee_id
        for row in same_person_clusters(spark, large_dir)
        .where("id_count > 1")
        .collect()
    }
    fuzzy_ids = {
        row.employee_id for row in fuzzy_person_match(spark, large_dir).collect()
    }
    assert len(exact_ids & fuzzy_ids) >= 0.95 * len(exact_ids)
    assert len(fuzzy_ids) > len(exact_ids)


def test_fuzzy_matching_has_low_false_positive_rate(spark, large_dir):
    """Permuting each column independently preserves value frequencies and leaves only chance matches."""
    people = (
        dim_employee(read_sources(spark, large_dir)).orderBy("employee_id").toArrow()
    )
    rng = np.random.default_rng(19)
    permuted_columns = {
        name: people[name].take(rng.permutation(people.num_rows))
        for name in people.column_names
    }
    permuted_df = spark.createDataFrame(pa.table(permuted_columns))
    matches = resolve_fuzzy_identities(
        Sources(spark, dict.fromkeys(EMPLOYEE_SOURCES, permuted_df))
    )
    assert matches.count() <= 0.005 * people.num_rows


def test_anomaly_scores_flag_errors_but_not_explained_short_days(frame):
    def make_date(offset):
        return date(2024, 1, 1) + timedelta(days=offset)

    normal_rows = [
        (n, 1, make_date(n), 8 + n % 3 / 10, 1, None, make_date(n)) for n in range(100)
    ]
    edge_cases = [
        (200, make_date(100), 80),
        (201, make_date(101), 13),
        (202, make_date(102), 4.1),
        (203, make_date(0), 3),
        (204, make_date(4000), 8),
    ]
    readings = normal_rows + [
        (attendance_id, 1, work_date, hours, 1, None, make_date(103))
        for attendance_id, work_date, hours in edge_cases
    ]
    scored = score_readings(
        frame(SOURCE_SCHEMAS["attendance"], readings),
        frame(
            SOURCE_SCHEMAS["leave_records"],
            [(1, 1, make_date(102), 4, "sick", make_date(102))],
        ),
        frame(
            SOURCE_SCHEMAS["job_history"],
            [(1, 1, make_date(0), None, None, make_date(0))],
        ),
    )
    assert_rows(
        scored.where("anomaly_score >= 3").select(
            "attendance_id", "reason", col("anomaly_score") > 2 * IMPOSSIBLE_SCORE
        ),
        [
            (200, "impossible hours", True),
            (201, "unusual hours", False),
            (204, "implausible date", False),
        ],
    )


def test_hours_outliers_are_flagged_for_shared_and_individual_badges(
    spark, frame, medium_dir
):
    attendance, leave, history = read_extracts(
        spark, medium_dir, "attendance", "leave_records", "job_history"
    )
    valid_by_employee = attendance.where(
        "employee_id IS NOT NULL AND hours_worked BETWEEN 0.01 AND 24"
    ).groupBy("employee_id")
    shared_badge, individual_badge = (
        valid_by_employee.agg(avg("hours_worked"), count("*").alias("n"))
        .orderBy(desc("n"))
        .take(2)
    )
    # The shared badge has many other same-day readings. The individual badge has none, so a short reading can't be an interim total.
    outliers = [
        (-1, employee_id, day, round(float(mean_hours) * factor, 3), 1, None, day)
        for (employee_id, mean_hours, _), days in (
            (shared_badge, ["2024-03-05"] * 2),
            (individual_badge, ["2024-07-01", "2024-07-02"]),
        )
        for factor, day in zip((0.1, 10), days, strict=True)
    ]
    scored = score_readings(
        attendance.union(frame(SOURCE_SCHEMAS["attendance"], outliers)), leave, history
    )
    assert scored.where("attendance_id = -1 AND anomaly_score >= 3").count() == 4
    expected_hours = (
        scored.where(col("employee_id") == shared_badge[0])
        .agg(avg("expected_hours"))
        .first()[0]
    )
    assert expected_hours == pytest.approx(float(shared_badge[1]), rel=0.02)


def test_every_reading_gets_one_finite_anomaly_score(spark, awkward_dir):
    scored = attendance_anomaly_scores(spark, awkward_dir).where(
        "anomaly_score BETWEEN 0 AND 1e9"
    )
    columns = ["attendance_id", "employee_id", "work_date", "hours_worked"]
    assert_matches_sql(
        scored.select(columns),
        f"SELECT {', '.join(columns)} FROM attendance",
        awkward_dir,
    )


@pytest.mark.parametrize(
    "job",
    [
        attrition_risk,
        expected_pay_model,
        work_pattern_clusters,
        site_hours_forecast,
        fuzzy_person_match,
    ],
    ids=lambda job: job.__name__,
)
def test_models_accept_empty_sources(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
