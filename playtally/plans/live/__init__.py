"""Plans that replay a recorded topic through the streaming reports, with a stop and restart partway through."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.analytics.daily_users import LiveDailyUsers
from playtally.functions import utc
from playtally.operators.attribution import activity_rollup_aggs, saved_countries
from playtally.plans.workspace import (
    Workspace,
    replay,
    replay_live,
    split_by_arrival_time,
)
from playtally.sources.dataset import Dataset
from playtally.sources.folders import materialize
from playtally.streaming.dedup import Deduplicator
from playtally.streaming.event_time import (
    MinuteCountries,
    MinuteTotals,
    Sessions,
    SlidingRevenue,
)
from playtally.streaming.job import JobPipeline, StreamJob, finish
from playtally.streaming.live_metrics import (
    MinuteBatchMetrics,
    TriggerMetrics,
    format_report_pages,
)
from playtally.streaming.purchase_links import PurchaseLinks
from playtally.streaming.routes import raw_to_metrics
from playtally.streaming.user_tables import DailyUsers, PlayerState, UserCountries


def _run_replay(
    ws: Workspace, data_dir: str, job_cls: type[StreamJob], **kwargs
) -> DataFrame:
    job = job_cls(source=ws.topic("clean"), checkpoint=ws.path("checkpoint"), **kwargs)
    replay(Dataset(ws.spark, data_dir)["clean_messages"], job)
    return job.results()


def _add_batch_number(df: DataFrame, col_name: str) -> DataFrame:
    """Add a 1-based batch number in time order. Only the distinct batch timestamps go to a single partition."""
    batch_number = F.row_number().over(Window.orderBy("batch_minute")).cast("bigint")
    return (
        df.select("batch_minute")
        .distinct()
        .withColumn(col_name, batch_number)
        .join(df, "batch_minute")
    )


def stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals, revenue by country and matches by country for each arrival minute."""
    ws = Workspace(spark)
    reports_df = _run_replay(
        ws, data_dir, MinuteBatchMetrics, output=ws.path("reports")
    )
    return reports_df.orderBy("batch_minute", "report", "country")


def wall_clock_trigger_report(
    spark: SparkSession,
    data_dir: str,
    interval: str = TriggerMetrics.interval,
    triggers: int = 2,
) -> DataFrame:
    """Run the live report on a processing-time trigger as messages arrive. The first batch contains the backlog."""
    ws = Workspace(spark)
    paths = {name: ws.path(name) for name in ("checkpoint", "output")}
    job = TriggerMetrics(source=ws.topic("clean"), interval=interval, **paths)
    replay_live(Dataset(spark, data_dir)["clean_messages"], job, triggers)
    numbered_df = _add_batch_number(job.results(), "trigger_no").drop("batch_minute")
    return numbered_df.orderBy("trigger_no", F.desc("report"), "country")


def _build_metrics_pipeline(ws: Workspace, **kwargs) -> JobPipeline:
    paths = {name: ws.path(name) for name in ("quarantine", "checkpoint", "output")}
    return raw_to_metrics(
        source=ws.topic("raw"), clean=ws.topic("clean"), **paths, **kwargs
    )


def backlog_report_job(
    spark: SparkSession, data_dir: str, triggers: int = 3
) -> DataFrame:
    """Process the raw topic's backlog under a rate limit and print a complete report for each minute, in order.

    The limit is chosen so that the backlog takes at least `triggers` micro-batches.
    """
    ws = Workspace(spark)
    topic, (chunks, end) = ws.topic("raw"), split_by_arrival_time(
        Dataset(spark, data_dir)["raw_messages"], triggers
    )
    for index, chunk_df in enumerate(chunks):
        topic.send(chunk_df, f"stretch-{index}")
    pipeline = _build_metrics_pipeline(
        ws, files_per_trigger=len(topic.read().inputFiles()) // triggers
    )
    finish(pipeline, end)
    return _add_batch_number(
        materialize(format_report_pages(pipeline.stages[-1].figures())), "position"
    )


def raw_to_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw topic, compute per-minute metrics and roll them up by day and country."""
    pipeline = _build_metrics_pipeline(Workspace(spark), printing=False)
    replay(Dataset(spark, data_dir)["raw_messages"], pipeline)
    metrics_df = pipeline.stages[-1].figures().filter("country IS NOT NULL")
    return metrics_df.groupBy(
        utc.day("batch_minute").alias("arrival_date"), "country"
    ).agg(*activity_rollup_aggs())


def stream_user_country_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted user-to-country table after processing the entire clean topic."""
    ws = Workspace(spark)
    return _run_replay(ws, data_dir, UserCountries, output=ws.path("countries"))


def stream_player_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's current coin balance, level and device."""
    ws = Workspace(spark)
    return _run_replay(ws, data_dir, PlayerState, output=ws.path("players"))


def stream_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily users report, maintained incrementally from the clean stream."""
    ws = Workspace(spark)
    return _run_replay(
        ws,
        data_dir,
        DailyUsers,
        store=LiveDailyUsers(spark, ws.table_name("daily_users")),
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the clean topic, dropping payloads repeated within ten minutes."""
    ws = Workspace(spark)
    return _run_replay(ws, data_dir, Deduplicator, sink=ws.topic("unique"))


def stream_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, revenue and active users by event-time minute."""
    ws = Workspace(spark)
    return _run_replay(
        ws,
        data_dir,
        MinuteTotals,
        output=ws.path("minutes"),
        side_output=ws.path("untimely"),
    )


def stream_minute_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, revenue and matches by event-time minute and country from the saved lookup table."""
    ws = Workspace(spark)
    countries_df = materialize(saved_countries(Dataset(spark, data_dir)["known_users"]))
    return _run_replay(
        ws, data_dir, MinuteCountries, output=ws.path("minutes"), countries=countries_df
    )


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and revenue by product over a one-hour window that slides every 15 minutes."""
    ws = Workspace(spark)
    return _run_replay(ws, data_dir, SlidingRevenue, output=ws.path("windows"))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's events and report matches and spend per session."""
    ws = Workspace(spark)
    return _run_replay(ws, data_dir, Sessions, output=ws.path("sessions"))


def stream_purchase_after_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the match that the buyer had just played."""
    ws = Workspace(spark)
    return _run_replay(ws, data_dir, PurchaseLinks, output=ws.path("links"))
