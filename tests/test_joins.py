import random

import pytest
from pyspark.sql.functions import array, col, timestamp_seconds, when

from starmart.operators.joins import (
    fits_broadcast,
    join_small_left,
    join_small_right,
    salted_join,
    skew_join,
)
from starmart.operators.salting import NO_SALT, Salting
from tests.comparison import collect_multiset, largest_partition_share, physical_plan


@pytest.fixture
def sides(frame):
    rng = random.Random(1)
    left = [(rng.choice([None, 1, 1, 1, 2, 3, 4]), rng.randrange(5)) for _ in range(80)]
    right = [
        (rng.choice([None, 1, 2, 2, 2, 5]), rng.randrange(5)) for _ in range(20)
    ] + [(3, 0)]
    return frame("k INT, a INT", left), frame("k BIGINT, b INT", right)


def make_skewed_df(spark, hot_key):
    """Return 60,000 rows, a third of which are exact duplicates with the given hot key."""
    is_hot = col("id") % 3 == 0
    return spark.range(0, 60_000, 1, 64).select(
        when(is_hot, hot_key).otherwise(col("id")).alias("k")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("left_salting", "right_salting"),
    [
        (NO_SALT, NO_SALT),
        (Salting(default=8), NO_SALT),
        (Salting({1: 5, None: 3, 99: 2}), NO_SALT),
        (NO_SALT, Salting({2: 4, 3: 9, None: 2})),
        (Salting({1: 5, 2: 2, None: 3}), Salting({1: 3, 3: 9})),
    ],
)
def test_salted_join_matches_unsalted_join(sides, how, left_salting, right_salting):
    left, right = sides
    assert collect_multiset(
        salted_join(left, right, "k", how, left_salting, right_salting)
    ) == collect_multiset(left.join(right, "k", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salt_bucket_count_is_proportional_to_key_frequency(spark, hot_key):
    bucket_counts = Salting.measure(make_skewed_df(spark, hot_key), "k").hot
    assert list(bucket_counts) == [hot_key]
    assert 8 <= bucket_counts[hot_key] <= 14


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("hot_key", "hot_side"), [(0, "left"), (None, "left"), (0, "right")]
)
def test_skew_join_spreads_hot_key_across_partitions(spark, hot_key, hot_side):
    tables = [make_skewed_df(spark, hot_key), spark.range(60_000).toDF("k")]
    left, right = tables if hot_side == "left" else reversed(tables)
    assert largest_partition_share(left.join(right, "k", "left")) > 0.3
    assert largest_partition_share(skew_join(left, right, "k", "left")) < 0.22


def test_salting_detects_hot_timestamp_keys(spark):
    df = make_skewed_df(spark, 0).select(
        timestamp_seconds("k").cast("timestamp_ntz").alias("k")
    )
    assert df.filter(Salting.measure(df, "k").width("k") > 1).count() == 20_000


@pytest.mark.parametrize(("limit_bytes", "broadcasts"), [(10_000, True), (10, False)])
def test_small_side_is_broadcast_only_within_size_limit(sides, limit_bytes, broadcasts):
    large, small = sides
    for joined, expected in [
        (
            join_small_right(large, small, "k", "left", limit_bytes),
            large.join(small, "k", "left"),
        ),
        (
            join_small_left(small, large, "k", "inner", limit_bytes),
            small.join(large, "k", "inner"),
        ),
        (
            join_small_left(small, large, "k", "right", limit_bytes),
            small.join(large, "k", "right"),
        ),
    ]:
        assert ("BroadcastHashJoin" in physical_plan(joined)) == broadcasts
        assert (joined.columns, collect_multiset(joined)) == (
            expected.columns,
            collect_multiset(expected),
        )


def test_fits_broadcast_accounts_for_long_strings(frame):
    df = frame("text STRING", [("x" * 5000,), (None,)])
    assert fits_broadcast(df, limit_bytes=6000)
    assert not fits_broadcast(df, limit_bytes=4000)
    assert not fits_broadcast(df.select(array("text").alias("texts")), limit_bytes=4000)


def test_rejects_unsupported_join_types(sides):
    with pytest.raises(ValueError, match="full"):
        salted_join(*sides, "k", "full", NO_SALT)
    with pytest.raises(ValueError, match="right side"):
        join_small_right(*sides, "k", "right")
    with pytest.raises(ValueError, match="left side"):
        join_small_left(*sides, "k", "left")
