"""Joins of a large, possibly skewed table with a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.session import checkpoint_with_aggregates

BROADCAST_LIMIT_SETTING = "spark.tickwright.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_NUM_SALT_BUCKETS = 32


class LookupTable:
    """A lookup table that is checkpointed and sized once, for joining to larger tables.

    If it fits within ``spark.tickwright.broadcastBytes`` it is broadcast, which avoids shuffling
    the large side. Otherwise the join is salted to distribute hot keys across tasks.
    """

    def __init__(self, rows: DataFrame) -> None:
        size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))
        self.rows, metrics = checkpoint_with_aggregates(rows, size=size_bytes)
        broadcast_limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
        self.is_empty = metrics["size"] is None
        self.fits = self.is_empty or metrics["size"] <= int(broadcast_limit)

    def join_to(
        self,
        large_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        skewed: bool = True,
    ) -> DataFrame:
        """Join ``large_df`` with this table; ``how`` is inner, left, left_semi or left_anti.

        Pass ``skewed=False`` to skip salting when ``large_df`` cannot have hot keys.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined with {how!r}")
        if self.fits:
            return large_df.join(F.broadcast(self.rows), list(on), how)
        if not skewed:
            return large_df.join(self.rows, list(on), how)
        # Salting by input partition also distributes rows that are exact duplicates.
        salted = large_df.withColumn(
            "_salt", F.spark_partition_id() % _NUM_SALT_BUCKETS
        )
        replicated = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def lookup_join(
    large_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``large_df`` with a single-use :class:`LookupTable`."""
    return LookupTable(lookup_df).join_to(large_df, on, how)


def hash_salt(rows: DataFrame, column: str) -> Column:
    """Hash ``column`` into as many salt buckets as there are shuffle partitions."""
    num_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(column), F.lit(num_buckets))


def salted_join(
    large_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join two tables of any size, where ``large_df`` may be skewed on the join key.

    Rows are salted by a hash of the ``salt_by`` column. Each row of ``other_df`` is replicated only
    for the salts that occur with its key, so rare keys cost one copy. ``large_df`` is read twice.
    """
    salted = large_df.withColumn("_salt", hash_salt(large_df, salt_by))
    replicated = salted.select(*on, "_salt").distinct().join(other_df, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
