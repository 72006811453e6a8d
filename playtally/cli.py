"""Clean, load and analyse game telemetry: one command per job.

Every setting can also be given as an environment variable, such as PLAYTALLY_SOURCE or PLAYTALLY_CHECKPOINT.
"""

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playtally import commands
from playtally.analytics.catalog import EVENT_REPORTS, POSTMATCH_REPORTS, TOPIC_REPORTS
from playtally.analytics.daily_users import LiveDailyUsers, report_daily_users
from playtally.analytics.postmatch import PostmatchTable
from playtally.operators.attribution import saved_countries
from playtally.operators.removal import ExpiredTotals
from playtally.operators.rules import read_rules
from playtally.operators.validation import Contracts, read_contracts
from playtally.plans.catalog import discover_plans
from playtally.schemas import parse_columns
from playtally.session import build_session
from playtally.sources.event_table import (
    EventTable,
    iceberg_catalog_settings,
    open_event_table,
)
from playtally.sources.topics import Topic, open_topic
from playtally.streaming.cleaner import Cleaner, QuarantineRepairer
from playtally.streaming.dedup import Deduplicator
from playtally.streaming.event_time import (
    MinuteCountries,
    MinuteTotals,
    Sessions,
    SlidingRevenue,
)
from playtally.streaming.job import JobPipeline, StreamJob, finish, await_queries
from playtally.streaming.live_metrics import MinuteBatchMetrics, TriggerMetrics
from playtally.streaming.loader import PostmatchLoader, TableLoader, TopicCopier
from playtally.streaming.purchase_links import PurchaseLinks
from playtally.streaming.routes import raw_to_metrics, raw_to_table
from playtally.streaming.user_tables import DailyUsers, PlayerState, UserCountries


class Setting(NamedTuple):
    """A CLI option's help text and the parser that converts its string value to a job argument."""

    help: str
    parse: Callable[[str], Any] = str


class Command(NamedTuple):
    """A subcommand's function or streaming job, with its space-separated required and optional setting names."""

    action: Callable[..., Any]
    required: str
    optional: str = ""


def _open_topic(address: str) -> Topic:
    return open_topic(SparkSession.active(), address)


def _open_event_table(name: str) -> EventTable:
    return open_event_table(SparkSession.active(), name)


def _open_report_store(name: str) -> LiveDailyUsers:
    return LiveDailyUsers(SparkSession.active(), name)


def _open_postmatch_table(name: str) -> PostmatchTable:
    return PostmatchTable(SparkSession.active(), name)


def _open_expired_totals(name: str) -> ExpiredTotals:
    return ExpiredTotals(SparkSession.active(), name)


def _read_parquet(path: str) -> DataFrame:
    return SparkSession.active().read.parquet(path)


def _countries(path: str) -> DataFrame:
    return saved_countries(_read_parquet(path))


def _load_contracts(folder: str) -> Contracts:
    return read_contracts(None if folder == "standard" else folder)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _choice_setting(choices: Mapping[str, Any]) -> Setting:
    names = ", ".join(choices)

    def parse_choice(name: str) -> Any:
        if name not in choices:
            raise ValueError(f"Nothing is called {name!r}; choose from {names}.")
        return choices[name]

    return Setting(f"one of: {names}", parse_choice)


SETTINGS = {
    "source": Setting(
        "topic to read: a folder, or kafka://host:port/topic", _open_topic
    ),
    "sink": Setting("topic to write", _open_topic),
    "clean": Setting(
        "topic for the clean messages between the two stages", _open_topic
    ),
    "quarantine": Setting("folder for rejected messages"),
    "checkpoint": Setting("folder for the job's progress and state"),
    "output": Setting("folder for the results"),
    "side_output": Setting(
        "folder for messages that don't count, such as those that come out of order"
    ),
    "state": Setting("a job's checkpoint, or the output folder of a table of users"),
    "files_per_trigger": Setting("rate limit of each stage that reads a folder", int),
    "printing": _choice_setting({"on": True, "off": False}),
    "interval": Setting("time between triggers, such as '30 seconds'"),
    "rules": Setting(
        "YAML file of cleaning rules, in place of the standard ones", read_rules
    ),
    "plugins": Setting(
        "Python modules that register rule types of your own, separated by commas"
    ),
    "contracts": Setting(
        "what to validate against: 'standard', or a folder of JSON Schema files",
        _load_contracts,
    ),
    "table": Setting(
        "event table: namespace.table, or catalog.namespace.table", _open_event_table
    ),
    "catalog_uri": Setting(
        "address of an Iceberg REST catalog; the table's catalog is bound to it"
    ),
    "warehouse": Setting("where the catalog keeps its tables"),
    "s3_endpoint": Setting(
        "address of a self-hosted S3 store under the Iceberg catalog"
    ),
    "store": Setting("report table: namespace.table", _open_report_store),
    "sides": Setting(
        "table of post-match reports: namespace.table", _open_postmatch_table
    ),
    "totals": Setting(
        "table for the totals of expired days: namespace.table", _open_expired_totals
    ),
    "requests": Setting("Parquet list of each user_id to erase", _read_parquet),
    "columns": Setting(
        "new columns as name:type=key or name:type=object/key, separated by commas",
        parse_columns,
    ),
    "countries": Setting("Parquet lookup of user_id and country", _countries),
    "allowance": Setting(
        "minutes by which an event may arrive late or early", _parse_minutes
    ),
    "disorder": Setting(
        "minutes by which the partitions of the topic may lag behind each other",
        _parse_minutes,
    ),
    "gap": Setting("longest pause within a session, in minutes", _parse_minutes),
    "memory": Setting("minutes for which a payload is remembered", _parse_minutes),
    "complete_until": Setting(
        "catch up, close all results up to this UTC arrival time, stop",
        datetime.fromisoformat,
    ),
    "since": Setting("first UTC event time to include", datetime.fromisoformat),
    "until": Setting("first UTC event time to leave out", datetime.fromisoformat),
    "cutoff": Setting(
        "first UTC day that stays in the table, or that a model must not learn from",
        date.fromisoformat,
    ),
    "statement": Setting("SQL text"),
    "data": Setting("folder of exported tables"),
    "report": _choice_setting(EVENT_REPORTS),
    "check": _choice_setting(TOPIC_REPORTS),
    "subject": _choice_setting(POSTMATCH_REPORTS),
    "model": _choice_setting(commands.MODELS),
    "plan": _choice_setting(discover_plans()),
}

_STREAM_SETTINGS = "source checkpoint"
_RULE_SETTINGS = "rules plugins"
_CATALOG_SETTINGS = "catalog_uri warehouse s3_endpoint"
_ORDERING_SETTINGS = "interval disorder side_output"
_WATERMARK_SETTINGS = f"{_ORDERING_SETTINGS} complete_until"
_EVENT_TIME_SETTINGS = f"{_WATERMARK_SETTINGS} allowance"
_ROUTING_SETTINGS = f"interval files_per_trigger {_RULE_SETTINGS}"

COMMANDS = {
    "clean": Command(
        Cleaner,
        f"{_STREAM_SETTINGS} sink quarantine",
        f"interval {_RULE_SETTINGS} contracts",
    ),
    "repair": Command(
        QuarantineRepairer,
        f"{_STREAM_SETTINGS} sink quarantine rules",
        "interval plugins contracts",
    ),
    "daily-users": Command(report_daily_users, "source", "output"),
    "metrics": Command(
        MinuteBatchMetrics,
        f"{_STREAM_SETTINGS} output",
        f"{_WATERMARK_SETTINGS} printing",
    ),
    "trigger-metrics": Command(
        TriggerMetrics, f"{_STREAM_SETTINGS} output", "interval printing"
    ),
    "load": Command(
        TableLoader, f"{_STREAM_SETTINGS} table", f"interval {_CATALOG_SETTINGS}"
    ),
    "load-postmatch": Command(
        PostmatchLoader, f"{_STREAM_SETTINGS} sides", "interval warehouse"
    ),
    "copy": Command(TopicCopier, f"{_STREAM_SETTINGS} sink", "interval"),
    "raw-to-table": Command(
        raw_to_table,
        f"{_STREAM_SETTINGS} clean quarantine table",
        f"{_ROUTING_SETTINGS} {_CATALOG_SETTINGS}",
    ),
    "raw-to-metrics": Command(
        raw_to_metrics,
        f"{_STREAM_SETTINGS} clean quarantine output",
        f"{_ROUTING_SETTINGS} complete_until printing",
    ),
    "dedup": Command(
        Deduplicator, f"{_STREAM_SETTINGS} sink", f"{_ORDERING_SETTINGS} memory"
    ),
    "user-countries": Command(UserCountries, f"{_STREAM_SETTINGS} output", "interval"),
    "player-state": Command(PlayerState, f"{_STREAM_SETTINGS} output", "interval"),
    "live-daily-users": Command(
        DailyUsers, f"{_STREAM_SETTINGS} store", "interval warehouse"
    ),
    "minute-totals": Command(
        MinuteTotals, f"{_STREAM_SETTINGS} output", _EVENT_TIME_SETTINGS
    ),
    "minute-countries": Command(
        MinuteCountries, f"{_STREAM_SETTINGS} output countries", _EVENT_TIME_SETTINGS
    ),
    "sliding-revenue": Command(
        SlidingRevenue, f"{_STREAM_SETTINGS} output", _EVENT_TIME_SETTINGS
    ),
    "sessions": Command(
        Sessions, f"{_STREAM_SETTINGS} output", f"{_EVENT_TIME_SETTINGS} gap"
    ),
    "purchase-links": Command(
        PurchaseLinks, f"{_STREAM_SETTINGS} output", _EVENT_TIME_SETTINGS
    ),
    "sql": Command(
        commands.answer_sql, "table statement", f"output {_CATALOG_SETTINGS}"
    ),
    "report": Command(
        commands.report_on_table,
        "report table",
        f"since until output {_CATALOG_SETTINGS}",
    ),
    "predict": Command(
        commands.predict, "model table cutoff", f"output {_CATALOG_SETTINGS}"
    ),
    "postmatch": Command(commands.report_on_postmatch, "subject source", "output"),
    "audit": Command(commands.audit_topic, "check source", "output"),
    "validate": Command(commands.count_violations, "source", "contracts output"),
    "try-rules": Command(commands.try_rules, "source rules", "plugins"),
    "compact": Command(commands.compact, "table", "warehouse"),
    "merge": Command(commands.merge, "source table", "warehouse"),
    "reclean": Command(commands.reclean, "table rules", "plugins warehouse"),
    "erase": Command(commands.erase, "table requests", "warehouse"),
    "expire": Command(commands.expire, "table totals cutoff", "warehouse"),
    "add-columns": Command(commands.add_columns, "table columns", "warehouse"),
    "superseded": Command(commands.list_superseded, "state"),
    "run": Command(commands.run_plan, "plan data", "output"),
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("plans", help="Lists the plans that 'run' knows.")
    for name, command in COMMANDS.items():
        summary = _get_doc_summary(command.action)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        required = command.required.split()
        for setting in required + command.optional.split():
            default = os.environ.get(f"PLAYTALLY_{setting.upper()}")
            subparser.add_argument(
                f"--{setting.replace('_', '-')}",
                default=default,
                required=setting in required and default is None,
                help=SETTINGS[setting].help,
            )
        if "checkpoint" in required:
            subparser.add_argument(
                "--once",
                action="store_true",
                help="process what has arrived, then stop",
            )
    return parser


def pop_session_settings(raw_settings: dict[str, str]) -> dict[str, str]:
    """Remove the catalog settings from `raw_settings` and return them as Spark configuration."""
    uri, warehouse, s3_endpoint = (
        raw_settings.pop(name, None) for name in _CATALOG_SETTINGS.split()
    )
    if not uri:
        return {"spark.sql.warehouse.dir": warehouse} if warehouse else {}
    if raw_settings["table"].count(".") < 2 or not warehouse:
        raise ValueError(
            "An Iceberg catalog needs a warehouse and a table named catalog.namespace.table."
        )
    return iceberg_catalog_settings(
        raw_settings["table"].split(".")[0], uri, warehouse, s3_endpoint
    )


def _prepare_job_args(command: str, raw_settings: dict[str, str]) -> dict[str, Any]:
    """Import the plugins, start the Spark session, and parse the remaining settings into job arguments."""
    for module in filter(None, raw_settings.pop("plugins", "").split(",")):
        importlib.import_module(module.strip())
    build_session(f"playtally {command}", pop_session_settings(raw_settings))
    return {name: SETTINGS[name].parse(text) for name, text in raw_settings.items()}


def _run_stream(
    job: StreamJob | JobPipeline, once: bool, complete_until: datetime | None
) -> None:
    if complete_until:
        finish(job, complete_until)
    elif once:
        job.catch_up()
    else:
        await_queries(job.start())


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    raw_settings = {
        name: value
        for name, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    command = raw_settings.pop("command")
    once = raw_settings.pop("once", False)
    if command == "plans":
        print(
            *(
                f"{name:32}{_get_doc_summary(plan)}"
                for name, plan in discover_plans().items()
            ),
            sep="\n",
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    try:
        job_args = _prepare_job_args(command, raw_settings)
    except (ValueError, OSError, ImportError) as error:
        parser.error(str(error))
    complete_until = job_args.pop("complete_until", None)
    result = COMMANDS[command].action(**job_args)
    if isinstance(result, StreamJob | JobPipeline):
        _run_stream(result, once, complete_until)
