"""Tests for folder and Kafka sources. All hostnames are fictitious."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from playtally.session import get_size_bytes, temporary_settings
from playtally.sources.folders import (
    Folder,
    IterationState,
    materialize,
    create_scratch_folder,
)
from playtally.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    repartition_if_needed,
    to_kafka_records,
)
from tests.helpers import at, frame, collect_rows


def test_folder_publish_is_atomic_and_write_once(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "numbers"))
    with pytest.raises(SparkRuntimeException):
        folder.publish(
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        )
    assert not folder.exists()
    assert folder.publish(spark.range(3))
    assert folder.publish(spark.range(9)) is None
    assert Folder(spark, str(tmp_path)).read("id bigint").count() == 3


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "rows"
        )


def test_iteration_state_retains_only_latest_version(spark):
    state = IterationState(spark.range(1, numPartitions=1))
    state.advance(state.rows.selectExpr("id + 1 AS id"))
    [previous_file] = state.rows.inputFiles()
    state.advance(state.rows.selectExpr("id + 1 AS id"))
    assert collect_rows(state.rows) == [(2,)]
    assert not Path(previous_file.removeprefix("file:")).exists()


def test_folder_topic_decodes_binary_payloads(spark, tmp_path):
    binary_df = frame(
        spark,
        [(1, at(0), "é".encode())],
        "seq bigint, arrived_at timestamp, payload binary",
    )
    binary_df.write.parquet(str(tmp_path / "topic"))
    assert collect_rows(FolderTopic(spark, str(tmp_path / "topic")).read()) == [
        (1, at(0), "é")
    ]


def test_repartitions_only_when_most_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(100, numPartitions=count).toDF("seq") for count in (1, cores)
    )
    assert repartition_if_needed(parallel_df) is parallel_df
    assert (repartition_if_needed(single_partition_df) is single_partition_df) == (
        cores <= 2
    )
    assert sorted(
        collect_rows(repartition_if_needed(single_partition_df))
    ) == collect_rows(single_partition_df)


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("2048b", 2048), ("64k", 2**16), ("10MB", 10 * 2**20)]
)
def test_size_settings_are_read_in_bytes(spark, text, size):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_size_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark,
        "kafka://one.example:9092,two.example:9092/raw?minPartitions=64&kafka.client.id=me",
    )
    client_options = {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "kafka.client.id": "me",
    }
    defaults = {"startingOffsets": "earliest", "maxRecordsPerPartition": "500000"}
    assert topic.reader_options() == client_options | defaults | {
        "subscribe": "raw",
        "minPartitions": "64",
    }
    assert topic.writer_options() == client_options | {
        "topic": "raw",
        "kafka.acks": "all",
    }
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic(spark, "kafka://one.example:9092")


def test_kafka_records_convert_to_messages_and_back_without_key(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = frame(
        spark,
        [
            (None, b"a", 0, 0, at(0)),
            (None, b"b", 1, 0, at(1)),
            (None, b"c", 0, 1, at(2)),
        ],
        schema,
    )
    messages_df = from_kafka_records(records_df).orderBy("seq")
    assert messages_df.select("seq").distinct().count() == 3
    assert collect_rows(messages_df, "arrived_at", "payload") == [
        (at(0), "a"),
        (at(1), "b"),
        (at(2), "c"),
    ]
    assert to_kafka_records(messages_df).columns == ["value"]
