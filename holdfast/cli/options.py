"""Argument definitions and parsing for the CLI commands."""

from __future__ import annotations

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from holdfast.cli import commands
from holdfast.functions.times import as_utc
from holdfast.jobs.refresh import REFRESH_INTERVAL
from holdfast.jobs.serving import REPORTS
from holdfast.operators.contacts import COOLDOWN
from holdfast.operators.outreach import MAX_CONTACTS_PER_RUN
from holdfast.operators.scoring import STANDARD_RULES, ScoringRules
from holdfast.operators.search import FILTERS
from holdfast.plans.catalog import all_queries
from holdfast.semantic_model import STANDARD_MODEL, SemanticModel
from holdfast.sources.feed import FLUSH_INTERVAL
from holdfast.streaming.ingest import CONSUMER

# Registers a subcommand, given its handler and the shared argument groups it accepts.
CommandRegistrar = Callable[..., ArgumentParser]


def parse_options(argv: Sequence[str] | None) -> Namespace:
    """Parse command-line arguments. The result's ``command`` attribute is the handler to run."""
    parser = ArgumentParser(
        prog="holdfast", description="Churn scoring and customer retention."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def declare(
        handler: Callable, *arg_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = handler.__doc__
        command = subparsers.add_parser(
            handler.__name__, help=summary, description=summary
        )
        command.set_defaults(command=handler)
        for add_group in (*arg_groups, _session):
            add_group(command)
        return command

    for register_commands in (_table_commands, _scoring_commands, _reading_commands):
        register_commands(declare)
    return parser.parse_args(argv)


def _table_commands(declare: CommandRegistrar) -> None:
    bootstrap = declare(
        commands.bootstrap, _warehouse, _extracts, _past_contacts, _result
    )
    _add_flag(bootstrap, "--reset", "start again from empty tables")
    bootstrap.add_argument(
        "--no-validate",
        dest="validate",
        action="store_false",
        help="quarantine nothing",
    )
    declare(commands.attach, _warehouse, _extracts, _past_contacts)
    ingest = declare(commands.ingest, _warehouse, _feed)
    ingest.add_argument(
        "--consumer", default=CONSUMER, help="the name of the saved position"
    )
    _add_trigger_args(ingest, FLUSH_INTERVAL)
    declare(commands.publish, _warehouse, _feed).add_argument(
        "--name",
        default="replay",
        help="a folder takes each name once; give another to send again",
    )
    declare(commands.compact, _warehouse)
    declare(commands.replay, _warehouse).add_argument(
        "--repair",
        help="an SQL expression over body; by default, faulty envelopes are mended",
    )
    declare(commands.history, _warehouse, _clock, _result)
    live = declare(commands.live, _warehouse, _feed)
    live.add_argument("job", choices=[*commands.FEED_JOBS, *commands.SCORE_JOBS])
    _add_trigger_args(live, FLUSH_INTERVAL)
    _add_flag(declare(commands.index, _warehouse), "--rebuild", "index all logs again")


def _scoring_commands(declare: CommandRegistrar) -> None:
    refresh = declare(commands.refresh, _warehouse, _clock, _rules, _result)
    _add_flag(
        refresh, "--incremental", "recompute only customers with new or expired rows"
    )
    backfill = declare(commands.backfill, _warehouse, _rules)
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    retain = declare(commands.retain, _warehouse, _clock, _policy, _result)
    _add_flag(
        retain, "--backlog", "store a draft for every candidate, and log no contact"
    )
    _add_trigger_args(
        declare(commands.watch, _warehouse, _rules, _policy), REFRESH_INTERVAL
    )
    declare(commands.check, _warehouse, _feed, _clock, _rules, _policy, _result)
    declare(commands.cycle, _warehouse, _feed, _clock, _rules, _policy, _result)
    train = declare(commands.train, _warehouse, _clock, _result)
    train.add_argument("model", choices=["churn", "sentiment", "clusters"])
    train.add_argument("--labels", help="Parquet rows of customer_id and churned")


def _reading_commands(declare: CommandRegistrar) -> None:
    declare(commands.report, _warehouse, _result).add_argument(
        "name", choices=REPORTS, metavar="name", help="one of %(choices)s"
    )
    declare(commands.catalog, _warehouse, _model, _result)
    metrics = declare(commands.metrics, _warehouse, _model, _result)
    metrics.add_argument("measures", nargs="+", help="name or name:aggregation")
    metrics.add_argument(
        "--by", nargs="+", default=[], help="name, or name:grain for a time"
    )
    metrics.add_argument(
        "--where", nargs="+", default=[], type=_pair, metavar="DIMENSION=VALUE"
    )
    _add_flag(metrics, "--subtotals", "add every subset of the dimensions")
    sql = declare(commands.sql, _warehouse, _result)
    sql.add_argument("text")
    sql.add_argument("--limit", type=int)
    search = declare(commands.search, _warehouse, _result)
    search.add_argument("text")
    search.add_argument("--limit", type=int, default=10)
    search.add_argument("--not-before", type=_moment)
    search.add_argument("--before", type=_moment)
    mode_group = search.add_mutually_exclusive_group()
    _add_flag(
        mode_group,
        "--synonyms",
        "also find codes that the glossary relates to the text",
    )
    _add_flag(
        mode_group,
        "--by-customer",
        "list every customer with a log that holds all the terms",
    )
    for name in FILTERS:
        search.add_argument(f"--{name.replace('_', '-')}")
    query = declare(commands.query, _clock, _result)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    _extracts(query)


def _session(command: ArgumentParser) -> None:
    command.add_argument("--master", help="Spark master, unless spark-submit names it")
    command.add_argument(
        "--conf", action="append", default=[], type=_pair, metavar="KEY=VALUE"
    )


def _warehouse(command: ArgumentParser) -> None:
    command.add_argument("warehouse", help="the folder that holds the tables")


def _extracts(command: ArgumentParser) -> None:
    command.add_argument("extracts", help="a folder with one <table>.parquet per table")


def _past_contacts(command: ArgumentParser) -> None:
    _add_flag(command, "--with-contacts", "also take the log of past retention emails")


def _feed(command: ArgumentParser) -> None:
    command.add_argument(
        "feed", help="kafka://host:port/topic, jsonl:<folder> or Parquet messages"
    )


def _clock(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of", type=_moment, help="an ISO time; UTC if it names no zone"
    )


def _rules(command: ArgumentParser) -> None:
    command.add_argument(
        "--rules",
        type=_rules_file,
        default=STANDARD_RULES,
        help="a JSON file of scoring rules",
    )


def _model(command: ArgumentParser) -> None:
    command.add_argument(
        "--model",
        type=_model_file,
        default=STANDARD_MODEL,
        help="a TOML file of a semantic model",
    )


def _policy(command: ArgumentParser) -> None:
    command.add_argument(
        "--cap", type=int, default=MAX_CONTACTS_PER_RUN, help="emails per run"
    )
    command.add_argument(
        "--cooldown-days", dest="cooldown", type=_days, default=COOLDOWN
    )
    _add_flag(
        command, "--fixed-text", "fill in a fixed email instead of asking a text model"
    )
    command.add_argument(
        "--template", type=_text_file, help="a file with the prompt's template"
    )


def _result(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    command.add_argument(
        "--rows", type=int, default=100, help="otherwise, show this many rows"
    )


def _add_trigger_args(command: ArgumentParser, default_interval: timedelta) -> None:
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        type=_seconds,
        default=default_interval,
        help="seconds between batches",
    )
    trigger_group.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="catch up and then stop",
    )


def _add_flag(command: ArgumentParser, name: str, help_text: str) -> None:
    command.add_argument(name, action="store_true", help=help_text)


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected name=value, not {text!r}")
    return key, value


def _text_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise ArgumentTypeError(str(error)) from error


def _rules_file(path: str) -> ScoringRules:
    try:
        return ScoringRules.from_dict(json.loads(_text_file(path)))
    except (TypeError, ValueError) as error:
        raise ArgumentTypeError(f"{path}: {error}") from error


def _model_file(path: str) -> SemanticModel:
    try:
        return SemanticModel.from_toml(_text_file(path))
    except ValueError as error:
        raise ArgumentTypeError(f"{path}: {error}") from error
