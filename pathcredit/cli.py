"""Command-line interface for the jobs. Each command prints a JSON summary."""

from __future__ import annotations

import argparse
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pathcredit.catalog import all_queries
from pathcredit.operators.journeys import Selection
from pathcredit.plans.backfill import backfill, monthly_windows
from pathcredit.plans.erasure import erase
from pathcredit.plans.incremental import run_incremental
from pathcredit.plans.refresh import (
    merge_feeds,
    persist,
    read_feeds,
    refresh,
    score_stale_conversions,
)
from pathcredit.plans.repair import resend
from pathcredit.plans.reporting import export_journeys, export_report, rebuild_report
from pathcredit.plans.run import AttributionRun, run_attribution
from pathcredit.plans.scorers import Scorer, ServiceScorer, builtin_scorer
from pathcredit.schemas import (
    CONVERSION_FEED,
    CORE_TABLES,
    ERASURE_REQUESTS,
    SESSION_FEED,
)
from pathcredit.scoring.batching import BatchLimits
from pathcredit.scoring.client import CallPolicy
from pathcredit.scoring.service import ScoringService
from pathcredit.session import get_session
from pathcredit.sources.inputs import Inputs
from pathcredit.sources.store import Store
from pathcredit.streaming.jobs import STREAM_JOBS

API_KEY_VARIABLE = "PATHCREDIT_API_KEY"

Summary = dict[str, Any]


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pathcredit").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    print(json.dumps(options.command(options), indent=2))


def _init(options: Namespace) -> Summary:
    """Initialize a store from Parquet tables and create any missing tables."""
    store = _open_store(options)
    if options.inputs:
        inputs = Inputs(store.spark, options.inputs)
        store.adopt(inputs, filter(inputs.has, CORE_TABLES))
    return {"created_empty": store.ensure_tables()}


def _run(options: Namespace) -> Summary:
    """Score journeys, store the credit, rebuild the channel report and export it."""
    selection = _build_selection(options)
    scorer = _build_scorer(options)
    return asdict(
        run_attribution(
            _open_store(options), options.output, selection, scorer, options.run_id
        )
    )


def _refresh(options: Namespace) -> Summary:
    """Merge new feed messages, rescore affected conversions and publish the report."""
    store = _open_store(options)
    messages = read_feeds(Inputs(store.spark, options.feeds))
    return asdict(
        refresh(store, messages, options.output, _build_scorer(options), options.run_id)
    )


def _merge(options: Namespace) -> Summary:
    """Merge new feed messages and mark affected conversions as stale."""
    store = _open_store(options)
    return {
        "changed": merge_feeds(store, read_feeds(Inputs(store.spark, options.feeds)))
    }


def _score(options: Namespace) -> Summary:
    """Score journeys and stage the run's scores without updating stored credit."""
    run = AttributionRun(_open_store(options), options.run_id)
    if not options.stale:
        run.score(_build_selection(options), _build_scorer(options))
    elif _build_selection(options) == Selection():
        score_stale_conversions(run, _build_scorer(options))
    else:
        raise SystemExit(
            "--stale cannot be combined with dates or a number of conversions"
        )
    return {"run_id": run.run_id, **run.counts()}


def _persist(options: Namespace) -> Summary:
    """Write a run's staged scores to the credit table."""
    run = AttributionRun(_open_store(options), options.run_id)
    persist(run)
    return {"run_id": run.run_id, **run.counts()}


def _resend(options: Namespace) -> Summary:
    """Retry the unscored journeys of an earlier run and store their credit."""
    store = _open_store(options)
    unscored = AttributionRun(store, options.of_run).unscored()
    run = resend(store, unscored, _build_scorer(options), options.run_id)
    return {"run_id": run.run_id, **run.counts()}


def _erase(options: Namespace) -> Summary:
    """Write a new store that excludes users with erasure requests."""
    store = _open_store(options)
    requests = Inputs(store.spark, options.requests).read(ERASURE_REQUESTS)
    return {"removed": erase(store, requests, Store(store.spark, options.into))}


def _backfill(options: Namespace) -> Summary:
    """Backfill a date range month by month. Rerun the command to resume."""
    months = monthly_windows(options.start_date, options.end_date)
    scorer = _build_scorer(options)
    return {
        "months_left": backfill(
            _open_store(options), months, scorer, options.name, options.max_months
        )
    }


def _incremental(options: Namespace) -> Summary:
    """Merge new feed messages and rescore affected conversions without rebuilding the report."""
    store = _open_store(options)
    feeds = Inputs(store.spark, options.feeds)
    scored = run_incremental(
        store, feeds.read(SESSION_FEED), feeds.read(CONVERSION_FEED)
    )
    return {"attribution_rows_count": scored.count()}


def _report(options: Namespace) -> Summary:
    """Rebuild the stored channel report from the stored credit."""
    return {"channel_reporting_rows_count": rebuild_report(_open_store(options))}


def _export(options: Namespace) -> Summary:
    """Export the stored channel report as CSV, overwriting the previous export."""
    return {"csv_path": export_report(_open_store(options), options.output)}


def _export_journeys(options: Namespace) -> Summary:
    """Export unscored journeys as CSV for upload to the scoring service."""
    return export_journeys(
        _open_store(options), options.output, _build_selection(options)
    )._asdict()


def _stream(options: Namespace) -> Summary:
    """Run a streaming job on Parquet files in a landing directory."""
    job = STREAM_JOBS[options.job]
    store = _open_store(options)
    limits = (
        {"maxBytesPerTrigger": str(options.max_batch_bytes)}
        if options.max_batch_bytes
        else {}
    )
    if options.every:
        job.start(options.landing, store, options.every, **limits).awaitTermination()
    else:
        job.drain(options.landing, store, **limits)
    return {"job": options.job}


def _compact(options: Namespace) -> Summary:
    """Compact the core tables into snapshots and list the directories still in use."""
    store = _open_store(options)
    tables = [store.table(spec) for spec in CORE_TABLES]
    for table in tables:
        table.compact()
    return {table.spec.name: table.folders() for table in tables}


def _query(options: Namespace) -> Summary:
    """Write the result of a predefined query to a new Parquet directory."""
    all_queries()[options.name].run(get_session(), options.inputs).write.parquet(
        options.output
    )
    return {"query": options.name, "path": options.output}


def _queries(options: Namespace) -> Summary:
    """List the predefined queries."""
    return {name: query.purpose for name, query in all_queries().items()}


def _open_store(options: Namespace) -> Store:
    return Store(get_session(), options.store)


def _build_selection(options: Namespace) -> Selection:
    return Selection(options.start_date, options.end_date, options.max_conversions)


def _build_scorer(options: Namespace) -> Scorer:
    if not options.endpoint:
        return builtin_scorer
    api_key = os.environ.get(API_KEY_VARIABLE)
    return ServiceScorer(
        ScoringService(
            options.endpoint, api_key, options.conversion_type, options.timeout
        ),
        BatchLimits(options.journeys_per_request, options.sessions_per_request),
        options.redistribution,
        CallPolicy(
            max_attempts=options.attempts, max_in_flight=options.calls_in_flight
        ),
        options.keep_partial,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pathcredit", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], Summary], *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for dir_option in dir_options:
            subparser.add_argument(f"--{dir_option}", required=True, metavar="FOLDER")
        return subparser

    init_parser = add_command("init", _init, "store")
    init_parser.add_argument(
        "--inputs", metavar="FOLDER", help="Parquet tables to read in place"
    )

    run_parser = add_command("run", _run, "store", "output")
    score_parser = add_command("score", _score, "store")
    score_parser.add_argument(
        "--stale", action="store_true", help="just what merges have made stale"
    )
    resend_parser = add_command("resend", _resend, "store")
    resend_parser.add_argument("--of-run", type=int, required=True, metavar="RUN_ID")
    for command_parser in (
        run_parser,
        score_parser,
        resend_parser,
        add_command("refresh", _refresh, "store", "feeds", "output"),
    ):
        command_parser.add_argument(
            "--run-id", type=int, help="finish the stopped run with this id"
        )
        _add_scorer_args(command_parser)
    _add_selection_args(run_parser)
    _add_selection_args(score_parser)
    add_command("persist", _persist, "store").add_argument(
        "--run-id", type=int, required=True
    )

    backfill_parser = add_command("backfill", _backfill, "store")
    backfill_parser.add_argument("--start-date", required=True, metavar="YYYY-MM-DD")
    backfill_parser.add_argument("--end-date", required=True, metavar="YYYY-MM-DD")
    backfill_parser.add_argument(
        "--name", default="backfill", help="a new name scores all months again"
    )
    backfill_parser.add_argument("--max-months", type=int, help="stop after this many")
    _add_scorer_args(backfill_parser)

    add_command("incremental", _incremental, "store", "feeds")
    add_command("merge", _merge, "store", "feeds")
    add_command("erase", _erase, "store", "requests", "into")
    add_command("report", _report, "store")
    add_command("export", _export, "store", "output")
    _add_selection_args(
        add_command("export-journeys", _export_journeys, "store", "output")
    )

    stream_parser = add_command("stream", _stream, "store", "landing")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--max-batch-bytes", type=int, help="cut a backlog into smaller batches"
    )

    add_command("compact", _compact, "store")
    query_parser = add_command("query", _query, "inputs", "output")
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    add_command("queries", _queries)
    return parser


def _add_selection_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("which conversions")
    group.add_argument("--start-date", metavar="YYYY-MM-DD")
    group.add_argument("--end-date", metavar="YYYY-MM-DD")
    group.add_argument("--max-conversions", type=int, help="only the earliest so many")


def _add_scorer_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "outside scorer (the default is the built-in model)"
    )
    group.add_argument(
        "--endpoint", metavar="URL", help=f"the key is read from {API_KEY_VARIABLE}"
    )
    group.add_argument("--conversion-type", default=ScoringService.conversion_type)
    group.add_argument("--timeout", type=float, default=ScoringService.timeout_seconds)
    group.add_argument(
        "--redistribution", metavar="JSON", help="object to pass to the service"
    )
    group.add_argument("--journeys-per-request", type=int, default=BatchLimits.journeys)
    group.add_argument("--sessions-per-request", type=int, default=BatchLimits.sessions)
    group.add_argument("--attempts", type=int, default=CallPolicy.max_attempts)
    group.add_argument("--calls-in-flight", type=int, default=CallPolicy.max_in_flight)
    group.add_argument(
        "--keep-partial", action="store_true", help="store credit despite failures"
    )
