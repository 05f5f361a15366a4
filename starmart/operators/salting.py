"""Key salting to distribute hot keys across multiple tasks."""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starmart.functions.columns import quoted

# Split each hot key into buckets of about a quarter of an average shuffle partition.
_BUCKETS_PER_PARTITION = 4
# Minimum number of sampled rows needed to estimate a key's frequency reliably.
_MIN_SAMPLED_ROWS = 50


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets for each key.

    Salting only affects how rows are distributed. Every operator returns the same rows for any
    salting, so a stale or inaccurate one affects performance but not correctness.
    """

    hot: Mapping[Hashable, int] = field(default_factory=dict)
    default: int = 1

    def __post_init__(self) -> None:
        if min([self.default, *self.hot.values()]) < 1:
            raise ValueError("a key needs at least one bucket")

    def __bool__(self) -> bool:
        return bool(self.hot) or self.default > 1

    @classmethod
    def measure(
        cls, rows: DataFrame, key: str, fraction: float = 0.01, tasks: int | None = None
    ) -> "Salting":
        """Detect hot keys, including null, and allocate salt buckets in proportion to their frequency.

        This runs one job over a sample of the key column. At most four keys per shuffle partition
        can be hot, which bounds both the rows collected to the driver and the replication of matching rows.
        Pass ``tasks`` if the shuffle may use more partitions than ``spark.sql.shuffle.partitions``.
        """
        num_partitions = max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), tasks or 0
        )
        total_buckets = _BUCKETS_PER_PARTITION * num_partitions
        # Collect timestamps as strings to avoid a time zone shift on the round trip through Python.
        key_expr = (
            col(key).cast("string")
            if dict(rows.dtypes)[key].startswith("timestamp")
            else col(key)
        )
        counts = (
            rows.select(key_expr.alias("key"))
            .sample(fraction, seed=0)
            .rollup("key")
            .agg(count("*").alias("rows"), grouping("key").alias("is_total"))
            .filter(col("rows") >= _MIN_SAMPLED_ROWS)
            .orderBy(desc("is_total"), desc("rows"))
            .take(total_buckets + 1)
        )
        bucket_counts = {
            row["key"]: math.ceil(total_buckets * row["rows"] / counts[0]["rows"])
            for row in counts[1:]
        }
        return cls(
            {
                value: bucket_count
                for value, bucket_count in bucket_counts.items()
                if bucket_count > 1
            }
        )

    def width(self, key: str) -> Column:
        """Return the number of salt buckets for each row's key."""
        keys_by_bucket_count = defaultdict(list)
        for value, bucket_count in self.hot.items():
            if value is not None:
                keys_by_bucket_count[bucket_count].append(value)
        case_expr = when(col(key).isNull(), self.hot.get(None, self.default))
        for bucket_count, values in keys_by_bucket_count.items():
            case_expr = case_expr.when(col(key).isin(values), bucket_count)
        return case_expr.otherwise(self.default)

    def one_bucket(self, rows: DataFrame, key: str) -> Column:
        """Assign each row a salt bucket, for the skewed side of a join.

        The bucket is a hash of the row's values and input partition ID. A retried task therefore assigns the
        same buckets regardless of row order, while exact duplicates are still distributed across buckets.
        """
        if not self:
            return lit(0)
        hashable_cols = [
            quoted(name) for name, data_type in rows.dtypes if "map<" not in data_type
        ]
        return pmod(
            xxhash64(*hashable_cols, spark_partition_id()), self.width(key)
        ).cast("int")

    def every_bucket(self, key: str) -> Column:
        """Explode each row into all salt buckets for its key, for the replicated side of a join."""
        return explode(sequence(lit(0), self.width(key) - 1)) if self else lit(0)


NO_SALT = Salting()

# A single task can process this many rows in well under a second.
SMALL_TABLE_ROWS = 50_000


def measure_skew_if_large(rows: DataFrame, key: str, row_count: int) -> Salting:
    """Like :meth:`Salting.measure`, but skip the sampling job for a table already known to be small."""
    return Salting.measure(rows, key) if row_count > SMALL_TABLE_ROWS else NO_SALT
