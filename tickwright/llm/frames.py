"""Shared DataFrame utilities for the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.texts import CHUNK_BYTES, iter_chunk_slices
from tickwright.operators.joins import LookupTable, salted_join
from tickwright.session import checkpoint_df, new_temp_dir
from tickwright.sources.folders import HadoopPath

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 4 MiB unless already configured, and return ``df``.

    The JVM and the Python worker each hold several off-heap copies of a batch and its results.
    With Spark's default limit of 64 MiB, that uses hundreds of megabytes per core.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def release_memory() -> None:
    """Release unused Arrow pool memory, since Python workers are reused in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *others)`` on small chunks of each batch."""

    def apply(*columns: pa.Array) -> pa.Array:
        release_memory()
        chunks = iter_chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark as nondeterministic so Spark does not re-evaluate the UDF when filtering on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct``, the result of a text UDF, to ``df`` as a top-level column."""
    temp_col = unique_column_name(df, "fields")
    df = limit_arrow_batch_size(df).withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in a shared temp directory, deleted on exit.

    For many narrow rows, Parquet needs a fraction of the storage of a checkpoint.
    """
    temp_dir = HadoopPath(spark, new_temp_dir(spark, "tables"))
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = (temp_dir / str(next(table_ids))).path
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        temp_dir.remove()


def split_for_broadcast(
    df: DataFrame, row_bytes: Column, chunk_bytes: int
) -> list[DataFrame]:
    """Compute the size of ``df`` and split it into broadcast chunks of about ``chunk_bytes``."""
    num_chunks = max(
        math.ceil((df.select(F.sum(row_bytes)).first()[0] or 0) / chunk_bytes), 1
    )
    chunk_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_chunks))
    return [df.filter(chunk_id == i) for i in range(num_chunks)]


class KeyedDocuments:
    """Documents with unique integer keys, so results can be shuffled without the document text.

    The key is ``doc_id`` if it is a unique, non-null integer. Otherwise rows are assigned surrogate
    keys in ``doc_id`` order (nulls last) and checkpointed to keep the keys unique and stable.
    """

    def __init__(self, docs: DataFrame) -> None:
        self._key = unique_column_name(docs, "row_key")
        numeric_id = F.col("doc_id").try_cast("long")
        row_id = F.monotonically_increasing_id()
        self._keys_are_ids = docs.select(
            F.count_distinct(numeric_id) == F.count("*")
        ).first()[0]
        if self._keys_are_ids:
            self._rows = docs.withColumn(self._key, numeric_id)
        else:
            sorted_df = docs.withColumn(self._key, row_id).sort(
                F.asc_nulls_last("doc_id"), self._key
            )
            self._rows = checkpoint_df(sorted_df.withColumn(self._key, row_id))

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``row_key`` and the given columns."""
        return self._rows.select(F.col(self._key).alias("row_key"), *columns)

    def keys_to_ids(self, results_df: DataFrame, column: str) -> DataFrame:
        """Map the keys in ``column`` to document IDs. ``results_df`` must also have ``row_key``."""
        if self._keys_are_ids:
            return results_df
        ids_df = self._rows.select(
            F.col(self._key).alias(column), F.col("doc_id").alias("its_id")
        )
        joined_df = salted_join(results_df, ids_df, [column], "row_key")
        return joined_df.withColumn(column, F.col("its_id")).select(*results_df.columns)

    def without(self, rejected_df: DataFrame) -> DataFrame:
        """Drop documents whose ``row_key`` is in ``rejected_df``, keeping the original columns."""
        rejected_keys = LookupTable(
            rejected_df.select(F.col("row_key").alias(self._key))
        )
        return rejected_keys.join_to(
            self._rows, [self._key], "left_anti", skewed=False
        ).drop(self._key)

    def with_columns_of(self, results_df: DataFrame) -> DataFrame:
        """Add the columns of ``results_df`` to the documents with an inner join on ``row_key``."""
        result_cols = [name for name in results_df.columns if name != "row_key"]
        keyed_df = results_df.withColumnRenamed("row_key", self._key)
        return self._rows.drop(*result_cols).join(keyed_df, self._key).drop(self._key)
