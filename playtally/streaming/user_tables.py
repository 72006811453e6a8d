"""Tables maintained incrementally from the clean stream. Events are never dropped for arriving late."""

from abc import abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.analytics.daily_users import LiveDailyUsers
from playtally.analytics.metrics import (
    DAILY_GROUP_COLUMNS,
    INIT_COLUMNS,
    select_init_events,
)
from playtally.functions import utc
from playtally.functions.events import INIT
from playtally.operators.attribution import is_country_update
from playtally.operators.decoding import decode_by_type, match_sides
from playtally.sources.folders import Folder
from playtally.streaming.job import StreamJob, foreach_batch_writer, state_settings
from playtally.streaming.state import KeyedTable


def country_table(folder: Folder) -> KeyedTable:
    """Return the table of each user's latest country, determined by batch, then event time, then seq."""

    def get_latest_inits(inits: DataFrame) -> DataFrame:
        latest = F.max(F.struct("batch_minute", "event_time", "seq", "country"))
        return (
            inits.groupBy("user_id")
            .agg(latest.alias("init"))
            .select("user_id", "init.*")
        )

    schema = "user_id string, batch_minute timestamp, event_time timestamp, seq bigint, country string"
    return KeyedTable(folder, schema, get_latest_inits)


def player_table(folder: Folder) -> KeyedTable:
    """Return the table of each player's latest post-match report (by event time, seq and side) and report count."""

    def merge_reports(reports: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct(
                "event_time",
                "seq",
                "side",
                "coin_balance",
                "level",
                "device",
                "platform",
            )
        )
        merged = reports.groupBy("user_id").agg(
            latest.alias("report"), F.sum("observations").alias("observations")
        )
        return merged.select("user_id", "report.*", "observations")

    schema = (
        "user_id string, event_time timestamp, seq bigint, side string, coin_balance bigint, level bigint, "
        "device string, platform string, observations bigint"
    )
    return KeyedTable(folder, schema, merge_reports)


@dataclass(kw_only=True)
class _UpsertJob(StreamJob):
    """Upserts each batch into a table with one row per user, stored in the `output` folder."""

    output: str

    @property
    @abstractmethod
    def table(self) -> KeyedTable: ...

    @abstractmethod
    def _changes(self, messages: DataFrame) -> DataFrame: ...

    def _writers(self) -> dict[str, DataStreamWriter]:
        changes = self._changes(self.source.stream())
        return {
            "upsert": foreach_batch_writer(
                changes, lambda batch, label: self.table.upsert(label, batch)
            )
        }


@dataclass(kw_only=True)
class UserCountries(_UpsertJob):
    """Maintains the country from each user's latest init event, treating each arrival minute as one batch."""

    @cached_property
    def table(self) -> KeyedTable:
        return country_table(Folder(self.spark, self.output))

    def _changes(self, messages: DataFrame) -> DataFrame:
        inits = decode_by_type(
            messages, [INIT], ["user_id", "country", "event_time"]
        ).filter(is_country_update())
        return inits.select(
            "user_id",
            utc.truncate_to_minute("arrived_at").alias("batch_minute"),
            "event_time",
            "seq",
            "country",
        )

    def results(self) -> DataFrame:
        return self.table.read().select("user_id", "country", "batch_minute", "seq")


@dataclass(kw_only=True)
class PlayerState(_UpsertJob):
    """Maintains each player's current coin balance, level and device. Late messages never overwrite newer state."""

    @cached_property
    def table(self) -> KeyedTable:
        return player_table(Folder(self.spark, self.output))

    def _changes(self, messages: DataFrame) -> DataFrame:
        complete_reports = match_sides(messages).dropna(
            subset=["user_id", "coin_balance", "level", "event_time"]
        )
        return complete_reports.drop("opponent_id", "won", "game_tier").withColumn(
            "observations", F.lit(1)
        )

    def results(self) -> DataFrame:
        return self.table.read().drop("seq", "side")


@dataclass(kw_only=True)
class DailyUsers(StreamJob):
    """Maintains the stored daily-users report, correcting past days when late init events arrive.

    Previously seen users are tracked in Spark's state store, so each micro-batch looks up only its own keys.
    """

    store: LiveDailyUsers

    def _settings(self) -> dict[str, str]:
        return state_settings(self.spark)

    def _writers(self) -> dict[str, DataStreamWriter]:
        self.store.create()
        # In a streaming query, current_timestamp() is checkpointed with the batch, so it is stable on replay.
        inits = select_init_events(
            decode_by_type(self.source.stream(), [INIT], INIT_COLUMNS)
        ).withColumn("at", F.current_timestamp())
        users = inits.groupBy(*DAILY_GROUP_COLUMNS, "user_id").agg(
            (F.min("at") == F.max("at")).alias("is_new")
        )
        return {"count": foreach_batch_writer(users, self._add).outputMode("update")}

    def _add(self, users: DataFrame, label: str) -> None:
        new_users = F.count_if(F.col("is_new") & F.isnotnull("user_id")).alias(
            "new_users"
        )
        self.store.add(users.groupBy(*DAILY_GROUP_COLUMNS).agg(new_users), label)

    def results(self) -> DataFrame:
        return self.store.report()
