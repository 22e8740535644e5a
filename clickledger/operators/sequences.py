"""Skew-tolerant running and trailing aggregates over each key's ordered rows.

A window function sorts all rows of a key in one task. That is the cheapest plan for ordinary keys,
but does not scale to hot keys such as a crawler, a shared link or the largest firm. `Sequences`
estimates key sizes first. Ordinary keys use a plain window. Hot keys are range-partitioned into
blocks of consecutive rows, each block is scanned by its own task, and the state it needs from
preceding blocks is computed from per-block summaries. Both paths produce the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickledger.functions.ordering import Order, sort_columns
from clickledger.operators.keyed import lookup_join
from clickledger.session import get_shuffle_partitions
from clickledger.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.clickledger.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# An aggregate function, such as `F.sum`, and its input column.
Aggregate = tuple[Callable[[Column | str], Column], Column]

# Functions that merge two partial aggregates; null means there were no input values.
MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.max: F.greatest,
    F.min: F.least,
}

_SAMPLED_ROWS_AT_LIMIT = 1000
_BLOCK = "_block"
_FROM_END = "_from_end"
_PLACE = "_place"
_BORROWED = "_borrowed"


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by `keys` and sorted by `order`. Rows that tie must be interchangeable."""

    keys: Sequence[str]
    order: Order
    ordinary: DataFrame
    hot: DataFrame | None = None
    backwards: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Order) -> "Sequences":
        """Detect hot keys and split them into blocks. This evaluates `df`, so materialize expensive input."""
        spark = df.sparkSession
        max_group_rows = int(
            spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
        )
        num_partitions = get_shuffle_partitions(spark)
        # Sampling is accurate enough: misclassifying a key near the threshold does not change the result.
        sample_fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_group_rows)
        sampled_counts = (
            df.select(*keys).sample(sample_fraction, seed=0).groupBy(*keys).count()
        )
        oversized_keys = sampled_counts.where(
            F.col("count") > max_group_rows * sample_fraction
        )
        # Any key beyond this cap has under a tenth of a partition's rows and is treated as ordinary.
        largest_keys = (
            oversized_keys.orderBy(F.desc("count"))
            .limit(10 * num_partitions)
            .drop("count")
            .toArrow()
        )
        if not largest_keys.num_rows:
            return cls(keys, order, df)

        hot_keys = F.broadcast(spark.createDataFrame(largest_keys))
        # Use the input partition id as the last range key so that even tied rows can be split across blocks.
        blocks = (
            lookup_join(df, hot_keys, keys, "left_semi", match_nulls=True)
            .withColumn(_BLOCK, F.spark_partition_id())
            .repartitionByRange(num_partitions, *keys, *sort_columns(order), _BLOCK)
            .withColumn(_BLOCK, F.spark_partition_id())
        )
        ordinary = lookup_join(df, hot_keys, keys, "left_anti", match_nulls=True)
        return cls(keys, order, ordinary, materialize(blocks))

    def rows(self) -> DataFrame:
        """Return all rows, including any added columns."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_BLOCK))
        )

    def reversed(self) -> "Sequences":
        """Return the same rows with the sort order reversed."""
        return replace(self, backwards=not self.backwards)

    def where(self, condition: Column) -> "Sequences":
        """Filter rows by the given condition."""
        return self._each(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Sequences":
        """Add columns that are computed row by row."""
        return self._each(lambda df: df.withColumns(columns))

    def running(self, inclusive: bool = True, **aggregates: Aggregate) -> "Sequences":
        """Add running sums, maxima or minima, including the current row if `inclusive` is true."""
        frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        ordinary = self.ordinary.withColumns(
            _aggregate_over_window(aggregates, self._window().rowsBetween(*frame))
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)

        block_keys = [*self.keys, _BLOCK]
        block_aggregates = self.hot.groupBy(*block_keys).agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        preceding_window = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggregates = block_aggregates.withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
        local_aggregates = _aggregate_over_window(
            aggregates, self._window(_BLOCK).rowsBetween(*frame)
        )
        hot = lookup_join(
            self.hot, materialize(prefix_aggregates), block_keys, match_nulls=True
        ).withColumns(
            {
                name: MERGE_FUNCTIONS[agg_func](F.col(name), local_aggregates[name])
                for name, (agg_func, _) in aggregates.items()
            }
        )
        return replace(self, ordinary=ordinary, hot=hot)

    def trailing(self, window_size: int, **aggregates: Aggregate) -> "Sequences":
        """Add arbitrary aggregates over up to `window_size` rows preceding the current row."""
        ordinary = self.ordinary.withColumns(
            _aggregate_over_window(
                aggregates, self._window().rowsBetween(-window_size, -1)
            )
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)

        window = Window.partitionBy(*self.keys, _BLOCK).orderBy(
            F.asc_nulls_last(_PLACE), *sort_columns(self.order, self.backwards)
        )
        hot = (
            self.hot.unionByName(
                materialize(self._lead_ins(window_size)), allowMissingColumns=True
            )
            .withColumns(
                _aggregate_over_window(aggregates, window.rowsBetween(-window_size, -1))
            )
            .where(F.isnull(_PLACE))
            .drop(_PLACE)
        )
        return replace(self, ordinary=ordinary, hot=hot)

    def _lead_ins(self, window_size: int) -> DataFrame:
        """Return copies of the `window_size` rows preceding each block, with their position in `_PLACE`."""
        reverse_row_number = F.row_number().over(self.reversed()._window(_BLOCK))
        block_tails = self.hot.withColumn(_FROM_END, reverse_row_number).where(
            F.col(_FROM_END) <= window_size
        )
        tail_window = self._across_blocks(F.desc(_FROM_END))
        payload = F.struct(*(column for column in self.hot.columns if column != _BLOCK))
        return (
            block_tails.select(
                _BLOCK,
                F.collect_list(payload)
                .over(tail_window.rowsBetween(-window_size, -1))
                .alias(_BORROWED),
                (F.lag(_BLOCK).over(tail_window) != F.col(_BLOCK)).alias("opens_block"),
            )
            .where("opens_block")
            .select(_BLOCK, F.posexplode(_BORROWED).alias(_PLACE, _BORROWED))
            .select(_BLOCK, _PLACE, f"{_BORROWED}.*")
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *sort_columns(self.order, self.backwards)
        )

    def _across_blocks(self, *secondary_order: Column) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *sort_columns([_BLOCK], self.backwards), *secondary_order
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> "Sequences":
        hot = None if self.hot is None else transform(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot)


def _aggregate_over_window(
    aggregates: dict[str, Aggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg_func(value).over(window)
        for name, (agg_func, value) in aggregates.items()
    }
