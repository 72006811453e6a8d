"""Seeded two-pass shuffle of a corpus into shards, using only column expressions.

The first pass hashes the records into buckets that fit in memory; the second applies a Fisher-Yates shuffle to each
bucket. Concatenating the buckets gives a uniformly random permutation of the corpus, which is split into equal shards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.frames import bind, stored, unpack_with_results
from playtally.operators.lookup import join_lookup

BUCKET_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 256  # estimated in-memory size of a record's non-text columns
_BUCKETS_PER_BLOCK = 4096
_COPIES_PER_DRAW = 16  # above this count, rows with the same id and text are salted to spread them across buckets
_COPIES_PER_TASK = 4096


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return a permutation of range(size), built by swapping positions i and hash(seed, i) mod (i + 1) at each step i.

    SQL arrays are immutable, and copying the array for each swap would take quadratic time, so the swaps are traced
    instead. A step's target position holds the index of the previous step with the same target; if there was none, it
    holds the value that the position's own step moved there. Pointer jumping resolves these chains in log(size) passes.
    """

    def build_access(step: Column) -> Column:
        # Steps from `size` onward represent the final read of each position.
        position = F.when(
            step < size, F.pmod(F.xxhash64(seed, step), step + 1)
        ).otherwise(step - size)
        return F.struct(position.cast("int").alias("place"), step.alias("step"))

    def build_pointers(accesses: Column) -> Column:
        """Return one entry per step: -1 - n if it reads the value n, otherwise a step that reads the same value."""

        def build_pointer(current: Column, index: Column) -> Column:
            previous = F.get(accesses, index - 1)
            pointer = (
                F.when(previous["place"] == current["place"], -1 - previous["step"])
                .when(current["place"] == current["step"], -1 - current["step"])
                .otherwise(current["place"])
            )
            return F.struct(current["step"].alias("step"), pointer.alias("found"))

        return F.sort_array(F.transform(accesses, build_pointer))["found"]

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return F.transform(
            pointers,
            lambda entry: F.when(entry < 0, entry).otherwise(F.get(pointers, entry)),
        )

    accesses = F.sort_array(
        F.transform(F.sequence(F.lit(0), 2 * size - 1), build_access)
    )
    resolved = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(size))),
        bind(accesses, build_pointers),
        jump_pointers,
    )
    return F.transform(F.slice(resolved, size + 1, size), lambda entry: -1 - entry)


def _compare_by_draw(one: Column, other: Column) -> Column:
    return (
        F.when(one["draw"] < other["draw"], -1)
        .when(one["draw"] > other["draw"], 1)
        .otherwise(0)
    )


def _with_draws(docs: DataFrame, seed: int) -> DataFrame:
    """Return each record as a `row` struct with its `draw`, a seeded hash that is unique for almost all rows."""
    hashed = docs.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.struct("*").alias("row"),
    )
    skewed_draws = stored(
        hashed.groupBy("draw").count().filter(F.col("count") > _COPIES_PER_DRAW)
    )
    if skewed_draws.isEmpty():
        return hashed
    with_counts = join_lookup(hashed, skewed_draws, "draw")
    first = F.col("first")
    count = F.col("count")
    duplicate_counts = with_counts.filter(count.isNotNull()).groupBy("row").count()
    copy_ranges = duplicate_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), count, F.lit(_COPIES_PER_TASK)))
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_number = F.explode(
        F.sequence(first, F.least(count, first + _COPIES_PER_TASK - 1))
    )
    copies = copy_ranges.repartition(num_partitions, "row", "first").withColumn(
        "number", copy_number
    )
    rehashed = copies.select(F.xxhash64(F.lit(seed), F.to_json("row"), "number"), "row")
    return with_counts.filter(count.isNull()).drop("count").union(rehashed)


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Return the number of records preceding each bucket. Only per-block totals are moved to a single partition."""
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    sizes = stored(
        sizes.withColumn("block", F.floor(F.col("bucket") / _BUCKETS_PER_BLOCK))
    )
    blocks = sizes.groupBy("block").agg(F.sum("size").alias("size"))
    blocks = blocks.select(
        "block",
        (F.sum("size").over(Window.orderBy("block")) - F.col("size")).alias("before"),
    )
    offset_in_block = F.sum("size").over(
        Window.partitionBy("block").orderBy("bucket")
    ) - F.col("size")
    return stored(
        sizes.join(blocks, "block").select(
            "bucket", (F.col("before") + offset_in_block).alias("first")
        )
    )


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add each row's `shard` and `slot` (position within the shard), replacing any existing columns with those names.

    Shard row counts differ by at most one, and slots are contiguous from 0. The order depends only on the rows and
    the parameters, not on the input partitioning. Rows with nulls and duplicate rows each get their own slot, and
    duplicate texts or rows are distributed like any others, however many there are. A text larger than a bucket
    enlarges its bucket, and an empty input produces no shards.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_rows, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    num_buckets = (
        (text_bytes or 0) + num_rows * _ROW_OVERHEAD_BYTES
    ) // bucket_bytes + 1
    bucketed = _with_draws(docs, seed).withColumn("bucket", F.pmod("draw", num_buckets))

    # Records reach their bucket in arbitrary order; sorting them first makes the shuffle deterministic.
    records = F.array_sort(F.collect_list(F.struct("draw", "row")), _compare_by_draw)
    grouped = (
        bucketed.repartition(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(records.alias("records"))
    )
    order = fisher_yates(F.size("records"), F.xxhash64(F.lit(seed), "bucket"))
    shuffled = grouped.join(_compute_bucket_offsets(bucketed), "bucket").select(
        "first",
        F.posexplode(
            F.transform(order, lambda index: F.col("records")[index]["row"])
        ).alias("index", "row"),
    )

    sharded = shuffled.withColumn(
        "shard", F.expr(f"(first + index) * {num_shards} div {max(num_rows, 1)}")
    )
    slot = F.expr(
        f"first + index - (shard * {num_rows} + {num_shards - 1}) div {num_shards}"
    )
    return unpack_with_results(sharded, shard=F.col("shard").cast("int"), slot=slot)


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` as Parquet to the new directory `path`, and read it back.

    Each shard is a partition directory `shard=N`, whose files are sorted by slot.
    """
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
