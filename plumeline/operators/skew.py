"""Skewed key detection and skew-tolerant joins.

Telemetry is heavily skewed: analysers left on a default tag name can together send a third of all
rows. Splitting every key as a precaution would add a second shuffle for the non-skewed keys, so a
small sample is counted first and only the skewed keys are handled separately. Sampling affects
where rows are processed, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    sort_array,
    when,
    xxhash64,
)

from plumeline.functions.columns import all_of
from plumeline.session import checkpoint, get_shuffle_partitions

# A key is skewed if it would fill half a shuffle partition. That threshold is clamped to this range
# of row counts: smaller keys aren't worth splitting, and larger ones shouldn't run in a single task.
SKEW_THRESHOLD_RANGE = (200_000, 2_000_000)
SKEW_THRESHOLD_SETTING = "spark.plumeline.crowdedRows"

# Maximum number of skewed keys to collect and broadcast. Above this, they are checkpointed and joined.
MAX_CROWDED_KEYS = 50_000

MAX_BROADCAST_ROWS = 500_000

_SLICES_PER_THRESHOLD = 4
_SAMPLES_PER_THRESHOLD = 100
_SAMPLES_PER_SLICE = 20
_SEED = 7


@dataclass(frozen=True)
class Crowding:
    """Skew profile identifying the values of ``keys`` with more than ``limit`` rows.

    Keys are identified by hash. A collision treats a non-skewed key as skewed, which is harmless.
    ``sample`` is drawn at rate ``fraction``, and ``few`` indicates that ``hashes`` can be broadcast.
    """

    keys: tuple[str, ...]
    limit: int
    hashes: DataFrame | None
    few: bool
    sample: DataFrame
    fraction: float

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], sort_key: Column | None = None
    ) -> "Crowding":
        """Detect skewed keys from a sample of ``df``. This triggers a job, so pass a scan or a checkpoint.

        If ``sort_key`` is given, the sample is checkpointed so that :meth:`cut` doesn't rescan the input.
        """
        spark = df.sparkSession
        min_threshold, max_threshold = _get_skew_threshold_range(spark)
        fraction = min(1.0, _SAMPLES_PER_THRESHOLD / min_threshold)
        sample = df.sample(fraction, _SEED).withColumn("_key_hash", xxhash64(*keys))
        if sort_key is not None:
            sample = checkpoint(sample.select("_key_hash", sort_key.alias("_position")))
        counts = (
            sample.rollup("_key_hash")
            .count()
            .where(col("count") > min_threshold * fraction)
        )
        top_counts = counts.orderBy(desc("count")).take(MAX_CROWDED_KEYS + 2)
        estimated_sizes = {key_hash: count / fraction for key_hash, count in top_counts}
        half_partition_rows = estimated_sizes.pop(None, 0) / (
            2 * get_shuffle_partitions(spark)
        )
        threshold = int(max(min_threshold, min(half_partition_rows, max_threshold)))
        skewed_hashes = [
            key_hash for key_hash, size in estimated_sizes.items() if size > threshold
        ]
        can_broadcast = len(skewed_hashes) <= MAX_CROWDED_KEYS
        if can_broadcast:
            hashes_df = (
                spark.createDataFrame(pa.table({"_key_hash": skewed_hashes}))
                if skewed_hashes
                else None
            )
        else:
            hashes_df = checkpoint(
                counts.where(col("count") > threshold * fraction)
                .select("_key_hash")
                .dropna()
            )
        return cls(tuple(keys), threshold, hashes_df, can_broadcast, sample, fraction)

    def share(self, per_key_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame with one row per skewed key, if there are few enough keys."""
        return broadcast(per_key_df) if self.few else per_key_df

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into non-skewed and skewed rows. The latter is None if no keys are skewed."""
        if self.hashes is None:
            return df, None
        hashes_df = self.share(self.hashes)
        join_condition = _matches_key_hash(self.keys)
        return df.join(hashes_df, join_condition, "left_anti"), df.join(
            hashes_df, join_condition, "left_semi"
        )

    def cut(self, sort_key: Column) -> "Cuts":
        """Compute boundaries on the sampled ``sort_key`` that split each skewed key into slices well below ``limit``.

        The boundaries are sample quantiles rather than fixed intervals, so bursts are spread as evenly as steady
        traffic. They are checkpointed so that a retried task sees the same boundaries as its first attempt.
        """
        rows_per_slice = max(1, self.limit // _SLICES_PER_THRESHOLD)
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        quantiles = F.filter(
            sort_array(collect_list("_position")), lambda _, i: (i + 1) % stride == 0
        )
        boundaries = checkpoint(
            self.sample.sample(
                min(1.0, stride / rows_per_slice / self.fraction), _SEED + 1
            )
            .join(self.share(self.hashes), "_key_hash", "left_semi")
            .groupBy("_key_hash")
            .agg(quantiles.alias("_cuts"))
        )
        count = F.size("_cuts")
        max_count, has_duplicates = boundaries.agg(
            F.max(count), bool_or(count > F.size(array_distinct("_cuts")))
        ).first()
        return Cuts(
            self.keys,
            sort_key,
            self.share(boundaries),
            max_count or 0,
            bool(has_duplicates),
        )


@dataclass(frozen=True)
class Cuts:
    """Slice boundaries for the skewed keys. ``piled`` is true if one sort key value has more rows than fit a slice."""

    keys: tuple[str, ...]
    position: Column
    per_key: DataFrame
    most: int
    piled: bool

    def number(self, crowded: DataFrame, name: str) -> DataFrame:
        """Add each row's slice index as column ``name``, using a binary search that is unrolled to allow codegen."""
        df = crowded.join(
            self.per_key, _matches_key_hash(self.keys), "left"
        ).withColumn(name, lit(0))
        for bit in reversed(range(self.most.bit_length())):
            probe = col(name) + (1 << bit)
            is_past_boundary = get("_cuts", probe - 1) < self.position
            df = df.withColumn(name, when(is_past_boundary, probe).otherwise(col(name)))
        # The explode is an optimization barrier. Without it, the optimizer would inline each step into the next.
        return df.withColumn(name, explode(array(name))).drop("_key_hash", "_cuts")


def lookup(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a dimension table that grows with the data.

    No broadcast hint is set: Spark broadcasts ``dimension`` if its runtime size allows, and otherwise
    shuffles and splits the skewed partitions. However, it won't split a shuffle shared with an aggregation
    before or after the join. Adding the key hash as a join key gives the join its own shuffle.
    """
    require_same_types(df, dimension, on)
    left, right = (
        side.withColumn("_join_hash", xxhash64(*on)) for side in (df, dimension)
    )
    return left.join(right, ["_join_hash", *on], how).drop("_join_hash")


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Materialize ``dimension`` and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows.

    When large inputs produce a small result, Spark would only learn its size after shuffling the other side.
    """
    materialized = checkpoint(dimension)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if the join key types differ, since equal values would hash differently and silently fail to match."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"cannot join on {key}: {left_types[key]} is not {right_types[key]}"
            )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, treating nulls as equal."""
    right_keys = right.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return left.join(
        right_keys,
        all_of(col(key).eqNullSafe(col(f"_other_{key}")) for key in keys),
        "left_anti",
    )


def _matches_key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) == col("_key_hash")


def _get_skew_threshold_range(spark: SparkSession) -> tuple[int, int]:
    override = spark.conf.get(SKEW_THRESHOLD_SETTING, None)
    return (int(override), int(override)) if override else SKEW_THRESHOLD_RANGE
