"""As-of joins: match each fact to the history row in effect on its date.

A plain range join would compare every fact with every history row for the same key and then rank the
matches. Instead, the history is first flattened into a *timeline* with one row per key and change date,
so each fact has at most one match. :class:`LookupPlan` selects the join strategy.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    getbit,
    inline,
    last,
    lead,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmart.operators.joins import fits_broadcast
from starmart.operators.salting import NO_SALT, Salting
from starmart.operators.sizing import spread

VALID_FROM = "valid_from"

# A range join checks each fact against every period for its key, so use it only if no key has more distinct rows than this.
MAX_JOINED_ROWS_PER_KEY = 256


@dataclass(frozen=True)
class LookupPlan:
    """Strategy for joining facts to timelines. All strategies return the same rows.

    - 'broadcast' joins without shuffling the facts. Suits small histories with few rows per key.
    - 'shuffle' joins on key and salt. Suits large histories with few rows per key.
    - 'sort' sorts facts and timelines together and forward-fills the values. It is slightly slower,
      but generates no candidate pairs, so it handles any number of history rows per key.

    The last two shuffle the facts once regardless of the number of timelines, into ``tasks`` partitions if set.
    """

    method: Literal["broadcast", "shuffle", "sort"] = "sort"
    salting: Salting = NO_SALT
    tasks: int | None = None
    knows_hot_keys: bool = False

    @classmethod
    def measure(
        cls, key: str, histories: Sequence[DataFrame], facts: DataFrame | None = None
    ) -> "LookupPlan":
        """Choose a strategy by profiling the timelines' source tables, and detect hot keys in ``facts``.

        Omit ``facts`` when its row count per key is already bounded, such as one row per key and day.
        """
        row_hashes = reduce(
            DataFrame.union,
            (df.select(key, xxhash64("*")).dropna() for df in histories),
        )
        # Duplicates don't affect a timeline, but deduplicating costs a shuffle, so do it only if raw counts exceed the limit.
        key_counts = (
            df.groupBy(key).count() for df in (row_hashes, row_hashes.distinct())
        )
        within_limit = any(
            df.filter(col("count") > MAX_JOINED_ROWS_PER_KEY).isEmpty()
            for df in key_counts
        )
        if within_limit and fits_broadcast(*histories):
            return cls("broadcast")
        return cls(
            "shuffle" if within_limit else "sort",
            NO_SALT if facts is None else Salting.measure(facts, key),
        )

    @property
    def join_hint(self) -> str:
        return "broadcast" if self.method == "broadcast" else "shuffle_merge"

    def for_grouping(self, facts: DataFrame, key: str) -> "LookupPlan":
        """Return the plan with hot keys for :func:`aggregate_and_join_timelines`, so lookups can reuse one sample."""
        if self.method != "shuffle" or not self.tasks or self.knows_hot_keys:
            return self
        salting = replace(
            Salting.measure(facts, key, tasks=self.tasks), default=self.salting.default
        )
        return replace(self, salting=salting, knows_hot_keys=True)


def build_timeline(
    history: DataFrame,
    key: str,
    start: str,
    end: str | None,
    values: Sequence[str],
    end_inclusive: bool = True,
) -> DataFrame:
    """Flatten overlapping intervals into rows of ``key``, ``valid_from`` and ``values``.

    Each row is valid until the key's next row, and has null values if no interval applies. Overlaps are
    resolved by latest start, then latest end, then greatest ``values``, so an older interval resumes
    when a newer one ends. An interval is open-ended if its end is null or ``history`` has no ``end``
    column. Intervals with a null key or start, or that end before they start, are ignored.
    Inclusive ends must be dates; exclusive ends may have any orderable type.
    """
    intervals = history.filter(col(key).isNotNull() & col(start).isNotNull())
    if end is None or end not in history.columns:
        deduplicated = intervals.groupBy(key, col(start).alias(VALID_FROM)).agg(
            F.max(struct(*values)).alias("_values")
        )
        return deduplicated.select(key, VALID_FROM, "_values.*")

    # Among intervals with the same start, the longest always takes precedence. Keeping only that one
    # limits each key to one interval per calendar day, regardless of its input row count.
    exclusive_end = date_add(end, 1) if end_inclusive else col(end)
    priority = struct(
        exclusive_end.isNull().alias("is_open"),
        exclusive_end.alias("stop"),
        struct(*values).alias("values"),
    )
    longest_intervals = (
        intervals.filter(exclusive_end.isNull() | (exclusive_end > col(start)))
        .groupBy(key, col(start).alias("_start"))
        .agg(F.max(priority).alias("_best"))
        .select(
            key,
            struct(col("_start").alias("start"), "_best.stop", "_best.values").alias(
                "_spell"
            ),
        )
    )
    return _resolve_overlaps(longest_intervals, key).select(
        key, VALID_FROM, "_spell.values.*"
    )


def _resolve_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    """Return the interval in effect at every start and end boundary. Starts must be unique within a key.

    At a start, the new interval applies. At an end, the most recently started interval that is still
    active applies. To find it without a full scan, intervals are numbered by start and grouped into
    aligned blocks of size 1, 2, 4 and so on. The first n intervals decompose into one block per set
    bit of n (Fenwick, 1994), and each block is queried with a running maximum in descending end order.
    """
    interval = col("_spell")
    start_event = struct(interval["start"].alias(VALID_FROM), interval)
    end_event = struct(interval["stop"].alias(VALID_FROM), lit(None).alias("_spell"))
    boundaries = intervals.select(key, inline(array(start_event, end_event))).filter(
        col(VALID_FROM).isNotNull()
    )

    key_window = Window.partitionBy(key)
    numbered = boundaries.withColumns(
        {
            "_begun": count(interval).over(key_window.orderBy(VALID_FROM)),
            "_total": count(interval).over(key_window),
        }
    )
    with_levels = numbered.withColumn(
        "_level", explode(sequence(lit(0), length(F.bin("_total")) - 1))
    )

    is_start = interval.isNotNull()
    block = expr(
        "shiftright(_begun - IF(_spell IS NULL, shiftleft(1L, _level), 1), _level)"
    )
    interval_end = when(is_start, interval["stop"]).otherwise(col(VALID_FROM))
    block_window = (
        Window.partitionBy(key, "_level", block)
        .orderBy(interval_end.desc_nulls_first(), is_start)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_levels.filter(is_start | (getbit("_begun", "_level") == 1))
        .withColumn("_spell", coalesce(interval, F.max(interval).over(block_window)))
        .groupBy(key, VALID_FROM)
        .agg(F.max(interval).alias("_spell"))
    )


def join_timelines(
    facts: DataFrame,
    timelines: Sequence[DataFrame],
    key: str,
    at: str,
    plan: LookupPlan,
) -> DataFrame:
    """Enrich every fact with each timeline's values for its key as of its date.

    A timeline without a ``valid_from`` column has one row per key that is always valid, even for
    facts with a null date. Otherwise, a null key or date has no match.
    """
    output_cols = [
        *facts.columns,
        *(name for timeline in timelines for name in _values(timeline, [key])),
    ]
    if duplicate_cols := sorted(
        {name for name in output_cols if output_cols.count(name) > 1}
    ):
        raise ValueError(f"the result would have the columns {duplicate_cols} twice")
    timelines = [timeline.filter(col(key).isNotNull()) for timeline in timelines]
    keys = [key]
    if plan.salting and plan.method != "broadcast":
        facts = facts.withColumn("_bucket", plan.salting.one_bucket(facts, key))
        timelines = [
            timeline.withColumn("_bucket", plan.salting.every_bucket(key))
            for timeline in timelines
        ]
        keys.append("_bucket")
    if plan.method == "sort":
        return _join_by_forward_fill(facts, timelines, keys, at, plan.tasks).drop(
            "_bucket"
        )
    if plan.method == "shuffle":
        facts = spread(facts, plan.tasks, *keys)
        timelines = [spread(timeline, plan.tasks, *keys) for timeline in timelines]
    for timeline in timelines:
        facts = _join_periods(facts, timeline, keys, at, plan.join_hint)
    return facts.drop("_bucket")


def aggregate_and_join_timelines(
    facts: DataFrame,
    aggregate: Callable[[GroupedData], DataFrame],
    timelines: Sequence[DataFrame],
    key: str,
    at: str,
    plan: LookupPlan,
    excluded_keys: DataFrame | None = None,
) -> DataFrame:
    """Apply ``aggregate`` to the facts per key and date, then join the result as in :func:`join_timelines`.

    A 'shuffle' plan with ``tasks`` aggregates and joins in a single shuffle, salting hot keys by date.

    Facts with a key in ``excluded_keys`` are dropped. It must have one row per key and a non-null flag column.
    If the plan sets ``tasks``, the filtered lookup reuses the scan and shuffle of an unfiltered one.
    """
    if plan.method != "shuffle" or not plan.tasks:
        facts = spread(facts, plan.tasks, key, at)
        if excluded_keys is not None:
            facts = _exclude_flagged_keys(
                facts, excluded_keys, [key], at, plan.join_hint
            )
        return join_timelines(
            aggregate(facts.groupBy(key, at)), timelines, key, at, plan
        )
    salting = plan.for_grouping(facts, key).salting
    keys = [key]
    # Spark would drop a constant bucket from the join keys, then reshuffle all rows into partitions sized by bytes.
    if salting:
        facts = facts.withColumn("_bucket", pmod(F.hash(at), salting.width(key)))
        keys.append("_bucket")

    def copartition_with_facts(df: DataFrame) -> DataFrame:
        df = df.filter(col(key).isNotNull())
        return spread(
            df.withColumn("_bucket", salting.every_bucket(key)) if salting else df,
            plan.tasks,
            *keys,
        )

    facts = spread(facts, plan.tasks, *keys)
    if excluded_keys is not None:
        # A sort-merge join would sort all facts first. A shuffle hash join holds only its partition's keys in memory.
        facts = _exclude_flagged_keys(
            facts, copartition_with_facts(excluded_keys), keys, at, "shuffle_hash"
        )
    result = aggregate(facts.groupBy(*keys, at))
    for timeline in timelines:
        result = _join_periods(
            result, copartition_with_facts(timeline), keys, at, plan.join_hint
        )
    return result.drop("_bucket")


def _exclude_flagged_keys(
    facts: DataFrame, flags: DataFrame, keys: Sequence[str], at: str, hint: str
) -> DataFrame:
    """Drop facts with a flagged key. Spark would push an anti join below the facts' shuffle, preventing its reuse."""
    (flag_col,) = _values(flags, keys)
    return (
        _join_periods(facts, flags, keys, at, hint)
        .filter(col(flag_col).isNull())
        .drop(flag_col)
    )


def _values(timeline: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in timeline.columns if name not in (*keys, VALID_FROM)]


def _join_periods(
    facts: DataFrame, timeline: DataFrame, keys: Sequence[str], at: str, hint: str
) -> DataFrame:
    key_aliases = {name: f"_period_{name}" for name in keys}
    periods = timeline.withColumnsRenamed({**key_aliases, VALID_FROM: "_from"})
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    if VALID_FROM in timeline.columns:
        period_window = Window.partitionBy(*key_aliases.values()).orderBy("_from")
        periods = periods.withColumn("_until", lead("_from").over(period_window))
        conditions += [
            col(at) >= col("_from"),
            col("_until").isNull() | (col(at) < col("_until")),
        ]
    # Without a hint, the planner relies on compressed size and might broadcast a table already measured as too large.
    joined = facts.join(periods.hint(hint), conditions, "left")
    return joined.drop(*key_aliases.values(), "_from", "_until")


def _join_by_forward_fill(
    facts: DataFrame,
    timelines: Sequence[DataFrame],
    keys: Sequence[str],
    at: str,
    tasks: int | None,
) -> DataFrame:
    events = facts.withColumn("_is_fact", lit(True))
    state_cols = [f"_state_{index}" for index in range(len(timelines))]
    for state_col, timeline in zip(state_cols, timelines, strict=True):
        change_events = timeline.select(
            *keys,
            (col(VALID_FROM) if VALID_FROM in timeline.columns else lit(None)).alias(
                at
            ),
            lit(False).alias("_is_fact"),
            struct(*_values(timeline, keys)).alias(state_col),
        )
        events = events.unionByName(change_events, allowMissingColumns=True)

    events = spread(events, tasks, *keys)
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(at, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = events.withColumns(
        {
            state_col: last(state_col, ignorenulls=True).over(fill_window)
            for state_col in state_cols
        }
    )
    return filled.filter("_is_fact").select(
        *facts.columns, *(f"{state_col}.*" for state_col in state_cols)
    )


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    *,
    key: str,
    at: str,
    start: str,
    end: str | None,
    values: Sequence[str],
    history_key: str | None = None,
    end_inclusive: bool = True,
    plan: LookupPlan | None = None,
) -> DataFrame:
    """Return each fact once, with ``values`` from the history row in effect on its date, or nulls if none matches.

    See :func:`build_timeline` for how overlaps are resolved. The inputs are profiled unless a ``plan`` is given.
    """
    history_cols = [name for name in history.columns if name in (start, end, *values)]
    history = history.select(col(history_key or key).alias(key), *history_cols)
    timeline = build_timeline(history, key, start, end, values, end_inclusive)
    return join_timelines(
        facts, [timeline], key, at, plan or LookupPlan.measure(key, [history], facts)
    )
