"""The command line: one command per job, and ``query`` for stages, reports and models."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from cartquote.jobs.catalog_history import CatalogHistory
from cartquote.jobs.current_quotes import CurrentQuotes
from cartquote.jobs.ingest import ingest_requests
from cartquote.jobs.price import price_carts
from cartquote.jobs.purge import purge_lapsed_households
from cartquote.jobs.quote_store import CARTS_PER_COMMIT, DAYS_PER_COMMIT, QuoteStore
from cartquote.queries import QUERIES
from cartquote.session import get_session
from cartquote.sources import files
from cartquote.sources.inputs import DEFAULT_RUN_TIME, InputError, Inputs, read_inputs
from cartquote.sources.schemas import INPUT_SCHEMAS
from cartquote.streaming.base import StreamJob, read_stream
from cartquote.streaming.bookings import CartBookingStream
from cartquote.streaming.guessing import CodeGuessingStream
from cartquote.streaming.quotes import (
    HourlySavingsStream,
    LineRequoteStream,
    QuoteStream,
)
from cartquote.streaming.redemptions import RedemptionIndexStream
from cartquote.streaming.reservations import CodeReservationStream
from cartquote.streaming.sessions import ShoppingSessionStream
from cartquote.warehouse.tables import Warehouse

_STREAMS: dict[str, Callable[..., StreamJob]] = {
    "quotes": QuoteStream,
    "line-requotes": LineRequoteStream,
    "hourly-savings": HourlySavingsStream,
    "redemption-index": RedemptionIndexStream,
    "code-guessing": CodeGuessingStream,
    "shopping-sessions": lambda spark, _, path: ShoppingSessionStream(spark, path),
    "code-reservations": CodeReservationStream,
    "cart-bookings": CartBookingStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(arguments)
    except InputError as error:
        print(f"cartquote: {error}", file=sys.stderr)
        return 1
    return 0


def _price(arguments: Namespace) -> None:
    """Price every cart and write the quotes to a new folder."""
    inputs = _inputs(arguments)
    print(
        f"{price_carts(inputs.spark, inputs, arguments.output).count()} quote rows written"
    )


def _backfill(arguments: Namespace) -> None:
    """Price the unfinished days of a range into a quote store."""
    inputs = _read_all_inputs(arguments)
    days = QuoteStore(inputs.spark, arguments.store).backfill(
        inputs,
        arguments.first_day,
        arguments.last_day,
        arguments.rerun,
        arguments.days_per_commit,
        arguments.carts_per_commit,
    )
    print(f"{len(days)} days priced")


def _reprice(arguments: Namespace) -> None:
    """Update a quote store to the current rules, and write the changed carts to a new folder."""
    inputs = _read_all_inputs(arguments)
    changes = QuoteStore(inputs.spark, arguments.store).reprice(
        inputs, arguments.output
    )
    print(f"{changes.count()} carts changed")


def _refresh(arguments: Namespace) -> None:
    """Update a quote store from the inputs BEFORE, and write the rows to withdraw and to add."""
    inputs = _read_all_inputs(arguments)
    before = Inputs.from_folder(
        inputs.spark, arguments.before, run_time=inputs.run_time
    )
    deltas = QuoteStore(inputs.spark, arguments.store).refresh(
        before, inputs, arguments.output
    )
    print(f"{deltas.count()} quote rows changed")


def _upsert(arguments: Namespace) -> None:
    """Merge a batch of carts into the store of each household's latest quote."""
    inputs = _read_all_inputs(arguments)
    CurrentQuotes(inputs.spark, arguments.store).merge(inputs)


def _ingest(arguments: Namespace) -> None:
    """Turn JSON requests into cart tables, setting the faulty ones aside."""
    receipt = ingest_requests(get_session(), arguments.requests, arguments.output)
    for status, count in sorted(receipt.groupBy("status").count().collect()):
        print(f"{count} {status}")


def _snapshot(arguments: Namespace) -> None:
    """Add the catalog of the inputs to a catalog history."""
    inputs = _inputs(arguments)
    version = CatalogHistory(inputs.spark, arguments.history).load(
        inputs, arguments.valid_from
    )
    print(f"catalog version {version}")


def _replay(arguments: Namespace) -> None:
    """Price every cart by the catalog of its own time, and write the quotes to a new folder."""
    inputs = _inputs(arguments)
    totals = CatalogHistory(inputs.spark, arguments.history).price(
        inputs, arguments.output
    )
    print(f"{totals.count()} carts priced")


def _purge(arguments: Namespace) -> None:
    """Write the tables that hold personal data to a new folder, without lapsed households."""
    folders = arguments.input, arguments.output
    for row in sorted(
        purge_lapsed_households(get_session(), *folders, arguments.cutoff).collect()
    ):
        print("{}: {} kept, {} removed, {} changed".format(*row))


def _load(arguments: Namespace) -> None:
    """Store the inputs as the tables of a warehouse, in place of any earlier ones."""
    inputs = _read_all_inputs(arguments)
    Warehouse(inputs.spark, arguments.warehouse, arguments.database).load(
        inputs, arguments.buckets
    )


def _sql(arguments: Namespace) -> None:
    """Attach a warehouse, run SQL statements and show the first rows of any answer."""
    spark = get_session()
    Warehouse(spark, arguments.warehouse, arguments.database).attach()
    for answer in map(spark.sql, arguments.statements):
        if answer.columns:
            answer.show()


def _stream(arguments: Namespace) -> None:
    """Start or resume a streaming job on the files that arrive in INBOX/<table>."""
    inputs = _inputs(arguments)
    job = _STREAMS[arguments.job](inputs.spark, inputs, arguments.store)
    streams = [
        read_stream(
            inputs.spark, table, f"{arguments.inbox}/{table}", arguments.max_files
        )
        for table in job.streamed_tables
    ]
    trigger = (
        {"processingTime": f"{arguments.every} seconds"} if arguments.every else {}
    )
    job.start(*streams, **trigger).awaitTermination()


def _query(arguments: Namespace) -> None:
    """Write a stage, report or model to OUTPUT/result, and any files it makes to OUTPUT/files."""
    inputs = _inputs(arguments)
    query = QUERIES[arguments.name]
    makes_files = "output" in inspect.signature(query).parameters
    options = {"output": f"{arguments.output}/files"} if makes_files else {}
    result = files.write_table(
        query(inputs.spark, inputs, **options), f"{arguments.output}/result"
    )
    print(f"{result.count()} rows written")


def _list(_: Namespace) -> None:
    """Show what the query command can compute."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _inputs(arguments: Namespace) -> Inputs:
    """The tables that the input folder has; a job names any other that it needs."""
    spark = get_session()
    present = [
        n
        for n in INPUT_SCHEMAS
        if files.exists(spark, f"{arguments.input}/{n}.parquet")
    ]
    return Inputs.from_folder(spark, arguments.input, present, arguments.run_time)


def _read_all_inputs(arguments: Namespace) -> Inputs:
    return read_inputs(get_session(), _inputs(arguments))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cartquote", description="Discounts and deposits for carts."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    choices = {"name": QUERIES, "job": _STREAMS}

    def command(run: Callable[[Namespace], None], *positionals: str) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in positionals:
            sub.add_argument(name, metavar=name.upper(), choices=choices.get(name))
        if "input" in positionals:
            sub.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                default=DEFAULT_RUN_TIME,
                help="the time of carts that have none (default: %(default)s)",
            )
        return sub

    command(_price, "input", "output")
    backfill = command(_backfill, "input", "store")
    backfill.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    backfill.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    backfill.add_argument(
        "--rerun", action="store_true", help="replace complete days too"
    )
    backfill.add_argument("--days-per-commit", type=int, default=DAYS_PER_COMMIT)
    backfill.add_argument("--carts-per-commit", type=int, default=CARTS_PER_COMMIT)
    command(_reprice, "input", "store", "output")
    command(_refresh, "before", "input", "store", "output")
    command(_upsert, "input", "store")
    command(_ingest, "requests", "output")
    snapshot = command(_snapshot, "input", "history")
    snapshot.add_argument(
        "--valid-from", type=datetime.fromisoformat, default=datetime.min
    )
    command(_replay, "input", "history", "output")
    purge = command(_purge, "input", "output")
    purge.add_argument("--cutoff", type=date.fromisoformat, required=True)
    load = command(_load, "input", "warehouse")
    sql = command(_sql, "warehouse")
    load.add_argument(
        "--buckets", type=int, help="by default in proportion to the lines"
    )
    sql.add_argument("statements", metavar="STATEMENT", nargs="+")
    for sub in (load, sql):
        sub.add_argument(
            "--database", default="cartquote", help="(default: %(default)s)"
        )
    stream = command(_stream, "job", "input", "inbox", "store")
    stream.epilog = f"JOB is one of: {', '.join(_STREAMS)}"
    stream.add_argument(
        "--every", type=int, help="seconds between batches; else stop when done"
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")
    command(_query, "name", "input", "output")
    command(_list)
    return parser
