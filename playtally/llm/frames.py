"""Spark helpers shared by the operators: document column expressions, `mapInArrow` wrappers and checkpointing."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm.arrays import slice_by_weight
from playtally.session import temporary_settings
from playtally.sources.folders import materialize

SLICE_BYTES = 2 * 2**20
DOCUMENT_KEY = ("doc_order", "text_hash")

# Checkpointing truncates lineage, so upstream shuffle files are no longer needed.
_CHECKPOINT_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# The JVM and Python hold several off-heap copies of each batch, so use a limit well below Spark's default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_LIMIT = "6m"

Columns = Sequence[pa.Array | np.ndarray | list]


def text_or_empty(column: str = "text") -> Column:
    """Return `column` aliased as `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, which identify and order documents.

    Documents are ordered by id, nulls last. Rows with the same id and text count as one document. Rows with the
    same id but different texts are separate documents, ordered by text hash.
    """
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [doc_order.alias("doc_order"), F.xxhash64("text").alias("text_hash")]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unpack_with_results(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Unpack the input columns from the `row` struct, which avoids name collisions, and add or replace `results`."""
    names = packed_df.schema["row"].dataType.names
    input_cols = [
        results.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return packed_df.select(
        *input_cols, *(value.alias(name) for name, value in results.items())
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _CHECKPOINT_CONF):
        return materialize(df)


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
                np.int64
            )
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, passed as Arrow batch slices of at most `slice_bytes` (or a single row).

    `func` yields lists of columns in `schema` order. Slicing bounds task memory regardless of text length.
    For the same reason, this sets a small Arrow batch size limit on the session if none is configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_LIMIT)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_weight(_row_bytes(batch), slice_bytes)
        )
        for columns in func(slices):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()  # The Python worker is reused by later tasks

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each batch slice independently. A stateless variant of `map_partitions`."""
    return map_partitions(df, lambda slices: map(func, slices), schema, slice_bytes)
