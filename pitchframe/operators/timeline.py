"""Skew-resistant window operations over rows ordered within each key.

A window partitioned by team sends every match of a catch-all team to one task. A
:class:`Timeline` first samples the rows to detect such hot keys, and range-partitions each one into
slices of similar size. Windows then run per key and slice, and each slice receives only the state
it needs from preceding slices: their totals, or their last few rows. Results are exact regardless
of the slice boundaries, and without a hot key the plan is an ordinary window.
"""

import copy
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pitchframe.functions.numbers import deterministic_uniform
from pitchframe.kernels import frames
from pitchframe.operators.relational import first_per_key, latest_per_key, union_by_name
from pitchframe.workspace import materialize_with_metrics

# Session config for the target rows of a single key per task. The default scales with cluster
# size, since inputs do too: 20,000 rows on 8 cores, 10 million on 4,000.
SLICE_ROWS_SETTING = "spark.pitchframe.sliceRows"
_SLICE_ROWS_PER_CORE = 2_500
# Session config for the target rows sorted per task, across all keys.
TASK_ROWS_SETTING = "spark.pitchframe.taskRows"
_TASK_ROWS = 400_000
# Slice size increases to stay within this limit, which bounds all data collected or broadcast here.
MAX_SLICE_BOUNDARIES = 8192

# A key is hot if it would fill at least this many slices.
_HOT_KEY_SLICES = 2
_SAMPLES_PER_SLICE = 16
# The sample is capped in parallel across this many partitions before a single task reads it.
_SAMPLE_PARTITIONS = 256
_SLICE = "_slice"
_LOOKBACK_FLAG = "_lead_in"
_OUTPUT_FLAG = "_wanted"


class WindowAggregate(NamedTuple):
    """A numeric aggregate per key, sub-partitioned by the ``lanes`` columns; nulls are ignored.

    With ``length``, it is the rolling mean over that many rows, ending at the current row.
    Otherwise it is the sum, which covers only one slice if :meth:`Timeline.is_sliced` is true.
    """

    value: Column
    lanes: tuple[str, ...] = ()
    length: int | None = None


def _get_rows_per_slice(spark: SparkSession) -> int:
    default = _SLICE_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(default)))


def _literal_array(records: list[dict], schema: StructType) -> Column:
    """Build an array of structs that Catalyst constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(records)), ArrayType(schema))


class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending.

    The last order column must break any ties in the others. The first order column serves as the
    time for operations restricted to *earlier times*. Creating a timeline triggers the sampling
    job, unless ``row_count`` is given and is too small for any key to be hot.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> None:
        self._keys, self._order = list(keys), list(order)
        rows_per_slice = _get_rows_per_slice(rows.sparkSession)
        self._cuts = []
        self._hot_keys = []
        estimated_rows = row_count
        if row_count is None or row_count >= _HOT_KEY_SLICES * rows_per_slice:
            self._cuts, self._hot_keys, estimated_rows = self._choose_cuts(
                rows, rows_per_slice
            )
        rows_per_task = int(
            rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS))
        )
        self._tasks = math.ceil(estimated_rows / max(rows_per_task, rows_per_slice))
        self._rows = self._full_rows = self._with_slice(rows)
        self._partition = self._keys + [_SLICE] if self._cuts else self._keys

    @classmethod
    def materialized(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Materialize ``rows`` and build a timeline, avoiding costly recomputation for sampling."""
        materialized_df, metrics = materialize_with_metrics(rows, rows=F.count("*"))
        return cls(materialized_df, keys, order, metrics["rows"])

    def carrying(self, rows: DataFrame) -> "Timeline":
        """Return a copy over the same rows with extra columns, which are computed only once.

        State from preceding slices is still computed from the original rows.
        """
        timeline = copy.copy(self)
        timeline._full_rows = self._with_slice(rows)
        return timeline

    def is_sliced(self, *key_cols: str) -> Column:
        """Return whether the key in ``key_cols`` may be split across several window partitions."""
        return (
            F.xxhash64(*key_cols).isin(self._hot_keys) if self._cuts else F.lit(False)
        )

    def deal(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``rows`` by ``keys``, assuming a row count similar to the timeline's.

        Adaptive query execution can coalesce partitions but not add any, and it measures their
        compressed size, while each sort holds ten times that much in memory.
        """
        if self._tasks <= 1:
            return rows.repartition(*keys)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(math.ceil(self._tasks / cores) * cores, *keys)

    def window(self, *lanes: str) -> WindowSpec:
        """Return the window spec for :meth:`look_back`, optionally sub-partitioned by ``lanes``."""
        return Window.partitionBy(*self._partition, *lanes).orderBy(*self._order)

    def look_back(
        self,
        *steps: Mapping[str, Column],
        depth: int,
        reads: Sequence[str],
        lanes: Sequence[str] = (),
        earlier_only: bool = False,
    ) -> DataFrame:
        """Add window columns with a bounded lookback; each step may reference earlier steps.

        The columns may depend on the ``reads`` columns of at most ``depth`` preceding rows of each
        combination of ``lanes``. With ``earlier_only`` these are the rows that precede the current
        time rather than the current row.
        """
        df = self._full_rows.withColumn(_LOOKBACK_FLAG, F.lit(False))
        if self._cuts and depth:
            df = union_by_name([df, self._lead_in(depth, reads, lanes, earlier_only)])
        df = self.deal(df, *self._partition)
        for step in steps:
            df = df.withColumns(dict(step))
        return df.filter(~F.col(_LOOKBACK_FLAG)).drop(_SLICE, _LOOKBACK_FLAG)

    def summarize(
        self,
        aggregates: Mapping[str, WindowAggregate],
        *,
        reads: Sequence[str],
        where: Column | bool = True,
        details: DataFrame | None = None,
    ) -> DataFrame:
        """Add aggregates of the ``reads`` columns as doubles, then filter the rows by ``where``.

        Native windows would sort once per set of ``lanes`` and evaluate every frame row by row;
        instead, each task processes its partition in columnar form with Arrow. ``details``, a table
        keyed by the timeline's keys, is left-joined in the same shuffle.
        """
        rolling_aggs = [agg for agg in aggregates.values() if agg.length is not None]
        if any(agg.length < 1 for agg in rolling_aggs):
            raise ValueError("a mean must cover at least one row")
        depth = max((agg.length - 1 for agg in rolling_aggs), default=0)
        dfs = [self._full_rows.withColumn(_OUTPUT_FLAG, F.lit(where).eqNullSafe(True))]
        detail_cols = []
        if self._cuts and depth:
            subpartition_cols = sorted(
                {name for agg in rolling_aggs for name in agg.lanes}
            )
            lookback_df = self._lead_in(
                depth, reads, subpartition_cols, earlier_only=False
            )
            dfs.append(
                lookback_df.drop(_LOOKBACK_FLAG).withColumn(_OUTPUT_FLAG, F.lit(False))
            )
        if details is not None:
            dfs.append(self._in_every_slice(details).dropna(subset=self._keys))
            detail_cols = details.drop(*self._keys).columns
        values = {name: agg.value.cast("double") for name, agg in aggregates.items()}
        df = self.deal(union_by_name(dfs), *self._partition).withColumns(values)
        aggregate_partition = partial(
            frames.summarize,
            keys=self._partition,
            order=self._order,
            frames={name: (agg.lanes, agg.length) for name, agg in aggregates.items()},
            wanted=_OUTPUT_FLAG,
            details=detail_cols,
        )
        return df.mapInArrow(aggregate_partition, df.drop(_OUTPUT_FLAG).schema).drop(
            _SLICE
        )

    def as_of_earlier_time(
        self, columns: Iterable[str], *lanes: str
    ) -> list[dict[str, Column]]:
        """Build :meth:`look_back` steps that set columns to their last non-null earlier value.

        The value is looked up for the first row at each time, then forward-filled to tied rows.
        """
        window = self.window(*lanes)
        time = F.col(self._order[0])
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_first = time != F.lag(time).over(window)
        last_values = {name: F.last(name, ignorenulls=True) for name in columns}
        return [
            {
                name: F.when(is_first, value.over(preceding_window))
                for name, value in last_values.items()
            },
            {
                name: value.over(cumulative_window)
                for name, value in last_values.items()
            },
        ]

    def running_totals(
        self, amounts: Mapping[str, Column], *, earlier_only: bool = False
    ) -> DataFrame:
        """Add the cumulative sum of each amount, including the current row.

        With ``earlier_only`` the sums cover strictly earlier times, and time must be an integer.
        """
        if earlier_only:
            # A time that spans a slice boundary gets its own segment, so tied rows exclude each other.
            segment_id = sum(self._slices_of_time())
            window = Window.partitionBy(*self._partition, "_stretch").orderBy(
                self._order[0]
            )
            frame = window.rangeBetween(Window.unboundedPreceding, -1)
        else:
            segment_id = F.col(_SLICE)
            frame = self.window().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        base_df = self._rows.withColumns({"_stretch": segment_id, **amounts})
        full_df = (
            self.deal(self._full_rows, *self._partition)
            if self._tasks > 1
            else self._full_rows
        )
        full_df = full_df.withColumns({"_stretch": segment_id, **amounts})
        totals = full_df.withColumns(
            {name: F.zeroifnull(F.sum(name).over(frame)) for name in amounts}
        )
        if self._cuts:
            totals = self._add_earlier_stretches(totals, base_df, list(amounts))
        return totals.drop(_SLICE, "_stretch")

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.running_totals({name: F.lit(1)})

    def _key_hash(self) -> Column:
        return F.xxhash64(*self._keys)

    def _is_hot(self) -> Column:
        return self._key_hash().isin(self._hot_keys)

    def _choose_cuts(
        self, rows: DataFrame, rows_per_slice: int
    ) -> tuple[list[dict], list[int], float]:
        """Return the sorted slice boundaries, the hot key hashes and the estimated row count."""
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        rand = deterministic_uniform(self._order[-1], seed=0)
        candidates = rows.select(*self._keys, *self._order).filter(
            rand < stride / rows_per_slice
        )
        bucketed = candidates.withColumn(
            "_part", F.pmod(F.hash(*candidates.columns), F.lit(_SAMPLE_PARTITIONS))
        )
        max_per_bucket = MAX_SLICE_BOUNDARIES * stride // _SAMPLE_PARTITIONS
        sample = first_per_key(bucketed, ["_part"], [rand], max_per_bucket).repartition(
            1
        )
        key_window = Window.partitionBy(*self._keys)
        is_hot = F.count("*").over(key_window) >= _HOT_KEY_SLICES * stride
        is_slice_end = (
            F.row_number().over(key_window.orderBy(*self._order)) % stride == 0
        )
        is_boundary = F.col("_chosen")
        summary = sample.withColumn("_chosen", is_hot & is_slice_end).agg(
            F.to_json(
                F.sort_array(
                    F.collect_list(F.when(is_boundary, F.struct(*candidates.columns)))
                )
            ),
            F.collect_set(F.when(is_boundary, self._key_hash())),
            F.count("*"),
            F.avg(rand),
        )
        boundaries_json, hot_keys, sample_size, mean_rand = summary.first()
        # A capped sample keeps the lowest random values, so twice their mean estimates its fraction.
        fraction = (
            2 * mean_rand
            if sample_size > MAX_SLICE_BOUNDARIES * stride / 2
            else stride / rows_per_slice
        )
        return json.loads(boundaries_json), hot_keys, sample_size / fraction

    def _in_every_slice(self, details: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its key."""
        if not self._cuts:
            return details
        key_schema = self._rows.select(self._keys).schema
        boundaries = _literal_array(self._cuts, key_schema)
        row_key = F.struct(*self._keys)
        first_slice = F.size(F.filter(boundaries, lambda boundary: boundary < row_key))
        last_slice = F.size(F.filter(boundaries, lambda boundary: boundary <= row_key))
        slice_ids = F.when(
            self._is_hot(), F.sequence(first_slice, last_slice)
        ).otherwise(F.lit([0]))
        cast_keys = {
            field.name: F.col(field.name).try_cast(field.dataType)
            for field in key_schema
        }
        return details.withColumns(cast_keys).withColumn(_SLICE, F.explode(slice_ids))

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the slice ID: the number of boundaries at or before a hot key's row, otherwise 0.

        This is a binary search with one projection per level, so that it runs as generated code.
        """
        if not self._cuts:
            return rows.withColumn(_SLICE, F.lit(0))
        columns = self._keys + self._order
        slice_id = F.col(_SLICE)
        boundary_schema = rows.select(columns).schema
        rows = rows.withColumn(_SLICE, F.when(self._is_hot(), 0))
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = _literal_array(
                self._cuts[2**bit - 1 :: 2 ** (bit + 1)], boundary_schema
            )
            in_upper_half = (
                F.get(midpoints, slice_id) <= F.struct(*columns)
            ).eqNullSafe(True)
            rows = rows.withColumn(_SLICE, 2 * slice_id + in_upper_half.cast("int"))
        return rows.fillna(0, [_SLICE])

    def _slices_of_time(self) -> tuple[Column, Column]:
        """Return the first and last slice containing the current row's key and time.

        They differ from the row's own slice only if an adjacent boundary falls within that time.
        """
        slice_id = F.col(_SLICE)
        columns = [*self._keys, self._order[0]]
        if not self._cuts:
            return slice_id, slice_id
        spans = []
        for key_time, group in groupby(
            {name: boundary.get(name) for name in columns} for boundary in self._cuts
        ):
            count = len(list(group))
            spans += [
                {"at": key_time, "first": len(spans), "last": len(spans) + count}
            ] * count
        span_schema = StructType().add("at", self._rows.select(columns).schema)
        span_array = _literal_array(
            spans, span_schema.add("first", "integer").add("last", "integer")
        )
        lower = F.get(span_array, slice_id - 1)
        upper = F.get(span_array, slice_id)
        row_key_time = F.struct(*columns)
        return (
            F.when(lower["at"] == row_key_time, lower["first"]).otherwise(slice_id),
            F.when(upper["at"] == row_key_time, upper["last"]).otherwise(slice_id),
        )

    def _lead_in(
        self, depth: int, reads: Sequence[str], lanes: Sequence[str], earlier_only: bool
    ) -> DataFrame:
        """Replicate each slice's last rows to every later slice whose lookback includes them."""
        lookback_cols = [*self._keys, *self._order, *lanes, *reads]
        visible_from = self._slices_of_time()[1] if earlier_only else F.col(_SLICE)
        hot_rows = self._rows.filter(self._is_hot()).withColumn(
            "_seen_from", visible_from
        )
        tail_rows = latest_per_key(
            hot_rows, [_SLICE, "_seen_from", *self._keys, *lanes], self._order, depth
        )
        window = Window.partitionBy(*self._keys, *lanes).orderBy(*self._order)
        visible_until = F.lead("_seen_from", depth).over(window)
        last_slice = F.max(_SLICE).over(Window.partitionBy(*self._keys))
        return (
            tail_rows.withColumn("_from", F.greatest(F.col(_SLICE) + 1, "_seen_from"))
            .withColumn("_to", F.coalesce(visible_until, last_slice))
            .filter(F.col("_from") <= F.col("_to"))
            .select(*lookback_cols, F.explode(F.sequence("_from", "_to")).alias(_SLICE))
            .withColumn(_LOOKBACK_FLAG, F.lit(True))
        )

    def _add_earlier_stretches(
        self, totals: DataFrame, rows: DataFrame, sum_cols: list[str]
    ) -> DataFrame:
        """Offset running totals by the sums of preceding segments (at most three per boundary)."""
        sums = rows.filter(self._is_hot()).groupBy(*self._keys, "_stretch")
        sums = sums.agg(*(F.sum(name).alias(name) for name in sum_cols))
        preceding_window = Window.partitionBy(*self._keys).orderBy("_stretch")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        join_key = F.struct(*self._keys, "_stretch").alias("_address")
        offsets = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols)
        )
        return (
            totals.select("*", join_key)
            .join(
                F.broadcast(sums.select(join_key, offsets.alias("_carried"))),
                "_address",
                "left",
            )
            .withColumns(
                {
                    name: F.col(name) + F.zeroifnull(f"_carried.{name}")
                    for name in sum_cols
                }
            )
            .drop("_address", "_carried")
        )
