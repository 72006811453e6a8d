"""Maintenance jobs for a Parquet event table: compaction, replay-based recovery and re-cleaning stored events.

Each job touches only the affected partitions and is safe to rerun after an interruption. Stop the
table's loader first: concurrent writers are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.operators.cleaning import clean_columns, get_stored_column
from playtally.operators.lookup import join_lookup
from playtally.operators.multisets import find_missing_rows
from playtally.operators.rules import Rule
from playtally.schemas import EVENT_COLUMNS, TYPE_KEY
from playtally.session import get_size_bytes, temporary_settings
from playtally.sources.event_table import ParquetEventTable, with_partition_columns
from playtally.sources.folders import materialize, create_empty_df
from playtally.sources.tables import ParquetTable, Partition

TARGET_FILE_BYTES = 128 * 1024 * 1024
_MAX_SPLIT_BYTES = 32 * 1024 * 1024


def _find_fragmented_partitions(
    table: ParquetTable, df: DataFrame, target_bytes: int
) -> DataFrame:
    """Return the partitions of `df` whose small files can be compacted, with the target file count in `wanted`."""
    files_df = df.filter(F.col("_metadata.row_index") == 0)
    file_size = F.col("_metadata.file_size")
    stats_df = files_df.groupBy(*table.partition_by).agg(
        F.count("*").alias("files"),
        F.count_if(file_size < target_bytes / 2).alias("small_files"),
        F.ceil(F.sum(file_size) / target_bytes).alias("wanted"),
    )
    return materialize(
        stats_df.filter("small_files > 1 AND wanted < files").select(
            *table.partition_by, "wanted"
        )
    )


def _rewrite_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that limit per-task memory use regardless of table size."""
    split_size_key = "spark.sql.files.maxPartitionBytes"
    return {
        # Cap the input split size: read tasks buffer rows for the shuffle, which are much larger than on disk.
        split_size_key: str(
            min(get_size_bytes(spark, split_size_key), _MAX_SPLIT_BYTES)
        ),
        # Allowing a second concurrent writer lets a write task stream rows to its file without sorting them first.
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }


def _rewrite_partitions(
    table: ParquetTable, partitions: Sequence[Partition], fragmented_df: DataFrame
) -> None:
    """Rewrite each partition to its target file count from `fragmented_df`, using one task per output file."""
    partition_key = F.struct(*table.partition_by).alias("_partition")
    # Assign output files by source file and row index, which spreads duplicate rows and is deterministic on retry.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "_place"
    )
    df = table.read_partitions(partitions).select("*", partition_key, position_hash)
    # Number the output files across all partitions. This global window only processes one row per partition.
    offset = F.sum("wanted").over(Window.orderBy(*table.partition_by)) - F.col("wanted")
    joined_df = join_lookup(
        df,
        fragmented_df.select(partition_key, "wanted", offset.alias("_first_file")),
        "_partition",
    )
    bucketed_df = joined_df.withColumn(
        "_file", (F.col("_first_file") + F.pmod("_place", "wanted")).cast("int")
    )
    [num_files] = fragmented_df.agg(F.sum("wanted")).first()
    with temporary_settings(table.spark, _rewrite_settings(table.spark)):
        table.replace(bucketed_df.repartitionById(num_files, "_file"), cluster=False)


def compact(table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact small files toward the target size, preserving all rows. Return the number of partitions rewritten."""
    rewritten: set[Partition] = set()
    fragmented_df = _find_fragmented_partitions(table, table.read(), target_bytes)
    while partitions := table.partitions_of(fragmented_df):
        _rewrite_partitions(table, partitions, fragmented_df)
        rewritten.update(partitions)
        # Compacted files compress better, so a partition written as multiple files may now fit in fewer.
        multi_file_partitions = table.partitions_of(fragmented_df.filter("wanted > 1"))
        if not multi_file_partitions:
            break
        fragmented_df = _find_fragmented_partitions(
            table, table.read_partitions(multi_file_partitions), target_bytes
        )
    return len(rewritten)


def merge_missing(
    table: ParquetEventTable, events_df: DataFrame, load_id: str | None = None
) -> None:
    """Insert the events missing from the table. Legitimate duplicates are preserved and nothing is deleted.

    Events have no unique key, so rows are matched on all columns except those added by schema evolution,
    which older rows lack. Pass `load_id` to match against only that load's rows and resume an interrupted write.
    """
    table.recover()
    source_df = materialize(table.conformed(events_df))
    target_df = table.read_partitions(
        table.partitions_of(with_partition_columns(source_df))
    )
    if load_id is not None:
        target_df = target_df.filter(F.col("load_id") == load_id)
    added_cols = source_df.columns[len(EVENT_COLUMNS) :]
    table.add_events(
        find_missing_rows(source_df, target_df.select(*source_df.columns), added_cols),
        load_id,
    )


def reclean(table: ParquetEventTable, rules: Sequence[Rule]) -> DataFrame:
    """Apply cleaning rules to the stored events. Return field_name, old_text, new_text and rows_changed.

    Rules can't rewrite the event type, which would move rows between partitions.
    """
    field_to_col = {rule.field: get_stored_column(rule) for rule in rules}
    if TYPE_KEY in field_to_col:
        raise ValueError(
            f"Stored events can't change their {TYPE_KEY}; load them again instead."
        )
    if not field_to_col:
        schema = (
            "field_name string, old_text string, new_text string, rows_changed bigint"
        )
        return create_empty_df(table.spark, schema)

    # Rules depend only on these columns, so evaluate them once per distinct combination of values.
    value_counts_df = (
        table.read()
        .groupBy(*table.partition_by, "event_type", *field_to_col.values())
        .count()
    )
    cleaned_df = clean_columns(
        value_counts_df.withColumn("old", F.struct(*field_to_col.values())), rules
    )
    diff_structs = (
        F.struct(
            F.lit(key).alias("field_name"),
            F.col("old")[name].alias("old_text"),
            F.col(name).alias("new_text"),
        )
        for key, name in field_to_col.items()
    )
    diff_df = cleaned_df.select(
        *table.partition_by, "count", F.inline(F.array(*diff_structs))
    )
    changes_df = materialize(diff_df.filter("old_text IS DISTINCT FROM new_text"))
    if partitions := table.partitions_of(changes_df):
        table.replace(clean_columns(table.read_partitions(partitions), rules))
    return changes_df.groupBy("field_name", "old_text", "new_text").agg(
        F.sum("count").alias("rows_changed")
    )
