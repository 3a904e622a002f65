"""Price outlier detection by iterative sigma clipping per symbol and day, until convergence.

Clipping only removes a group's lowest and highest prices, and the mean and standard deviation can
be derived from three sums. Spark therefore aggregates each group to those sums and its two tails,
and a Python helper runs as many rounds as the tails allow, in exact integer arithmetic. A group
that exhausts a tail gets another pass over its remaining prices; most groups need only one.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators.joins import lookup_join
from tickwright.session import checkpoint_df, checkpoint_with_aggregates

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP_KEYS = ["symbol", "day"]
_DECIMALS = 8
_SCALE_FACTOR = 10**_DECIMALS
_MAX_UNITS = 10**20 - 1
_BANDS_SCHEMA = (
    "symbol string, day date, bands array<struct<low decimal(20,8), high decimal(20,8)>>, "
    "settled boolean"
)


def find_price_outliers(
    ticks: DataFrame, deviations: int = 4, tail_length: int = 1000
) -> DataFrame:
    """Return the ticks removed by iterative sigma clipping, with a ``removed_in_round`` column.

    ``deviations`` is the clipping threshold in standard deviations. ``tail_length`` is the number
    of distinct prices a pass examines at each end of a group. It affects the number of passes but
    never the result.
    """
    dated_ticks = ticks.select("id", "symbol", "event_time", "price").withColumn(
        "day", F.col("event_time").cast("date")
    )
    levels = checkpoint_df(
        dated_ticks.groupBy(*_GROUP_KEYS, "price").agg(F.count("*").alias("copies"))
    )
    pass_results = []
    while True:
        clipped, metrics = checkpoint_with_aggregates(
            _aggregate_sums_and_tails(levels, tail_length).mapInArrow(
                partial(_sigma_clip_groups, deviations=deviations), _BANDS_SCHEMA
            ),
            unsettled=F.count_if(~F.col("settled")),
        )
        pass_results.append(clipped.withColumn("pass", F.lit(len(pass_results))))
        if not metrics["unsettled"]:
            break
        unconverged = lookup_join(
            levels, clipped.filter(~F.col("settled")), _GROUP_KEYS
        )
        levels = checkpoint_df(
            unconverged.filter(_is_within_bounds(_last_bounds())).select(levels.columns)
        )

    sorted_passes = F.sort_array(F.collect_list(F.struct("pass", "bands")))
    bands = (
        reduce(DataFrame.unionByName, pass_results)
        .filter(F.size("bands") > 0)
        .groupBy(*_GROUP_KEYS)
        .agg(F.flatten(sorted_passes["bands"]).alias("bands"))
    )
    rounds_retained = F.size(F.filter("bands", _is_within_bounds))
    return (
        lookup_join(dated_ticks, bands, _GROUP_KEYS)
        .filter(~_is_within_bounds(_last_bounds()))
        .select(
            "id",
            "symbol",
            "event_time",
            "price",
            (rounds_retained + 1).alias("removed_in_round"),
        )
    )


def _last_bounds() -> Column:
    return F.try_element_at("bands", F.lit(-1))


def _is_within_bounds(band: Column) -> Column:
    return F.col("price").between(band["low"], band["high"])


def _aggregate_sums_and_tails(levels: DataFrame, tail_length: int) -> DataFrame:
    """Aggregate each group to its sums and its lowest and highest price levels.

    A squared price exceeds decimal precision, so integer and fractional parts are summed separately.
    """
    price, frequency = F.col("price"), F.col("copies")
    int_part = price.cast("long").cast("decimal(12,0)")
    frac_part = ((price - int_part) * _SCALE_FACTOR).cast("decimal(8,0)")
    sums = levels.groupBy(*_GROUP_KEYS).agg(
        F.sum(frequency).alias("count"),
        F.sum(frequency * int_part).alias("wholes"),
        F.sum(frequency * frac_part).alias("fractions"),
        F.sum(frequency * (int_part * int_part)).alias("whole_squares"),
        F.sum(frequency * (int_part * frac_part)).alias("products"),
        F.sum(frequency * (frac_part * frac_part)).alias("fraction_squares"),
    )

    def collect_tail(name: str, ascending: bool) -> DataFrame:
        tail_window = Window.partitionBy(*_GROUP_KEYS).orderBy(
            price if ascending else price.desc()
        )
        return (
            levels.withColumn("depth", F.row_number().over(tail_window))
            .filter(F.col("depth") <= tail_length)
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(price, frequency)), ascending
                ).alias(name)
            )
        )

    return sums.join(collect_tail("lowest", True), _GROUP_KEYS).join(
        collect_tail("highest", False), _GROUP_KEYS
    )


def _iter_price_levels(tail: pa.ListScalar) -> Iterator[tuple[int, int]]:
    for level in tail.values:
        yield int(level["price"].as_py().scaleb(_DECIMALS)), level["copies"].as_py()


def _sigma_clip(
    count: int,
    total: int,
    sum_squares: int,
    tails: list[Iterator[tuple[int, int]]],
    deviations: int,
) -> tuple[list[tuple[int, int]], bool]:
    """Return the bounds of each round that removes prices, and whether clipping converged."""
    extremes = [next(tail) for tail in tails]
    bands, low, high = [], -_MAX_UNITS, _MAX_UNITS
    while count > 1:
        # A price p is retained if (count * p - total)^2 <= deviations^2 * count^2 * variance.
        threshold = math.isqrt(
            deviations**2 * count * (count * sum_squares - total**2) // (count - 1)
        )
        low, high = max(low, -((threshold - total) // count)), min(
            high, (total + threshold) // count
        )
        if all(low <= price <= high for price, _ in extremes):
            break
        bands.append((low, high))
        for side, tail in enumerate(tails):
            while not low <= extremes[side][0] <= high:
                price, frequency = extremes[side]
                count -= frequency
                total -= frequency * price
                sum_squares -= frequency * price**2
                extremes[side] = next(tail, None)
                if extremes[side] is None:
                    return bands, False
    return bands, True


def _sigma_clip_groups(
    batches: Iterable[pa.RecordBatch], deviations: int
) -> Iterator[pa.RecordBatch]:
    price_type = pa.decimal128(20, _DECIMALS)
    bands_type = pa.list_(pa.struct({"low": price_type, "high": price_type}))
    for batch in batches:
        all_bands, converged_flags = [], []
        for row_index, sums in enumerate(
            batch.drop_columns([*_GROUP_KEYS, "lowest", "highest"]).to_pylist()
        ):
            total = int(sums["wholes"]) * _SCALE_FACTOR + int(sums["fractions"])
            sum_squares = (
                int(sums["whole_squares"]) * _SCALE_FACTOR**2
                + int(sums["products"]) * 2 * _SCALE_FACTOR
                + int(sums["fraction_squares"])
            )
            tails = [
                _iter_price_levels(batch[name][row_index])
                for name in ("lowest", "highest")
            ]
            bands, converged = _sigma_clip(
                sums["count"], total, sum_squares, tails, deviations
            )
            all_bands.append(
                [
                    tuple(Decimal(bound).scaleb(-_DECIMALS) for bound in band)
                    for band in bands
                ]
            )
            converged_flags.append(converged)
        yield (
            batch.select(_GROUP_KEYS)
            .append_column("bands", pa.array(all_bands, bands_type))
            .append_column("settled", pa.array(converged_flags, pa.bool_()))
        )
