import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, date_from_unix_date, lit, when

from starmart.operators.asof import LookupPlan, asof_join
from starmart.operators.salting import Salting
from starmart.warehouse.history import build_job_periods
from tests.comparison import assert_rows, largest_partition_share

HISTORY_SCHEMA = "owner INT, job INT, since DATE, until DATE"
ASOF_COLUMN_ARGS = {
    "key": "k",
    "history_key": "owner",
    "at": "day",
    "start": "since",
    "end": "until",
    "values": ["job", "since"],
}
PLANS = {
    "broadcast": LookupPlan("broadcast"),
    "shuffle": LookupPlan("shuffle"),
    "shuffle, hot keys salted": LookupPlan("shuffle", Salting({0: 5, None: 3})),
    "sort": LookupPlan("sort"),
    "sort, evenly salted": LookupPlan("sort", Salting(default=8)),
    "sort, hot keys salted": LookupPlan("sort", Salting({0: 5, None: 3})),
}


def day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(days=offset)


def generate_random_tables():
    """Generate fact and history rows. Key 0 has hundreds of nested and overlapping intervals; other keys have a few."""
    rng = random.Random(7)
    history = []
    for key in [0] * 400 + [rng.choice([None, *range(1, 30)]) for _ in range(150)]:
        start = rng.randrange(300 if key == 0 else 25)
        end = (
            None
            if rng.random() < (0.004 if key == 0 else 0.2)
            else start + int(rng.expovariate(0.5) ** 2) - 1
        )
        history.append(
            (
                key,
                rng.choice([None, 1, 2, 3]),
                day(None if rng.random() < 0.03 else start),
                day(end),
            )
        )
    facts = [(0, day(n)) for n in range(-2, 400)]
    facts += [
        (key, day(n)) for key in [None, *range(32)] for n in [None, *range(-1, 40)]
    ]
    return facts, history


def brute_force_asof_join(facts, history, is_unexpired):
    rows = []
    for key, as_of in facts:
        key_history = [
            h for h in history if None not in (key, as_of, h[2]) and h[0] == key
        ]
        valid_intervals = [
            h for h in key_history if h[2] <= as_of and is_unexpired(h[3], as_of)
        ]
        latest = max(
            valid_intervals,
            key=lambda h: (h[2], h[3] or date.max, h[1] or 0),
            default=(None,) * 4,
        )
        rows.append((key, as_of, latest[1], latest[2]))
    return rows


@pytest.mark.parametrize("plan", PLANS.values(), ids=PLANS)
@pytest.mark.parametrize("end_inclusive", [True, False])
def test_matches_brute_force(frame, plan, end_inclusive):
    facts, history = generate_random_tables()
    joined_df = asof_join(
        frame("k INT, day DATE", facts),
        frame(HISTORY_SCHEMA, history),
        **ASOF_COLUMN_ARGS,
        end_inclusive=end_inclusive,
        plan=plan,
    )
    expected = brute_force_asof_join(
        facts,
        history,
        lambda end, as_of: end is None
        or end > as_of
        or (end_inclusive and end == as_of),
    )
    assert_rows(joined_df, expected)


@pytest.mark.parametrize("plan", PLANS.values(), ids=PLANS)
def test_history_without_end_column_is_open_ended(frame, plan):
    facts, history = generate_random_tables()
    joined_df = asof_join(
        frame("k INT, day DATE", facts),
        frame(HISTORY_SCHEMA, history).drop("until"),
        **ASOF_COLUMN_ARGS,
        plan=plan,
    )
    assert_rows(
        joined_df,
        brute_force_asof_join(
            facts,
            [(*interval[:3], None) for interval in history],
            lambda end, as_of: True,
        ),
    )


def test_join_strategy_depends_on_history_size_and_rows_per_key(spark):
    assert LookupPlan.measure("id", [spark.range(1000)]).method == "broadcast"
    assert LookupPlan.measure("id", [spark.range(5_000_000)]).method == "shuffle"
    assert (
        LookupPlan.measure("key", [spark.range(1000).withColumn("key", lit(0))]).method
        == "sort"
    )


def test_partitions_stay_balanced_with_hot_key_on_both_sides(spark):
    def make_skewed_df(num_rows):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
        return spark.range(num_rows).select(
            "id", key, date_from_unix_date((col("id") % 3001).cast("int"))
        )

    history_df = (
        make_skewed_df(15_000)
        .toDF("job", "owner", "since")
        .withColumn("until", date_add("since", 30))
    )
    assert (
        largest_partition_share(
            asof_join(
                make_skewed_df(90_000).toDF("id", "k", "day"),
                history_df,
                **ASOF_COLUMN_ARGS,
            )
        )
        < 0.22
    )


def test_rejects_conflicting_column_names(frame):
    with pytest.raises(ValueError, match="job"):
        asof_join(
            frame("k INT, day DATE, job INT", []),
            frame(HISTORY_SCHEMA, []),
            **ASOF_COLUMN_ARGS,
            plan=LookupPlan(),
        )


def test_job_periods_resolve_overlaps_merge_adjacent_and_preserve_gaps(frame):
    job_history = [
        (1, 10, day(0), None),
        (1, 20, day(5), day(9)),
        (2, 10, day(0), day(4)),
        (2, 10, day(5), day(6)),
        (2, None, day(8), date.max),
        (3, 10, day(5), day(4)),
    ]
    assert_rows(
        build_job_periods(
            frame(
                "employee_id INT, job_id INT, start_date DATE, end_date DATE",
                job_history,
            )
        ),
        [
            (1, day(0), day(4), 10),
            (1, day(5), day(9), 20),
            (1, day(10), None, 10),
            (2, day(0), day(6), 10),
            (2, day(8), None, None),
        ],
    )
