"""Load, edit and query card and loan data on Spark."""

import inspect
import logging
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardlens.catalog import QUERIES, SUBJECTS
from cardlens.operators.sizing import Measured
from cardlens.plans.desk import pages, replay
from cardlens.plans.desk.lookups import NAME_COLUMNS
from cardlens.plans.desk.requests import Refusal
from cardlens.plans.desk.single import Desk, by_ssn
from cardlens.plans.edits import applying
from cardlens.plans.edits.rules import EDITABLE_FIELDS
from cardlens.plans.loading import loads, loan_feed, merging, publishing, updating
from cardlens.plans.loading.cleaning import TABLE_KEYS
from cardlens.plans.reports.refresh import refresh_reports
from cardlens.session import build_session
from cardlens.sources import files
from cardlens.sources.database import URL_SETTING, Database
from cardlens.sources.schemas import LINE_FEEDS
from cardlens.sources.warehouse import Warehouse

Command = Callable[[SparkSession, Namespace], DataFrame]


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a folder of raw Parquet tables."""
    query = QUERIES[args.name]
    if args.warehouse is None:
        return query(spark, args.data)
    if "target" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} stores no tables; use --output to save its result"
        )
    return query(spark, args.data, target=args.warehouse)


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the four curated tables from JSON and CSV source files."""
    sources = loads.SourceFiles(
        args.customers, args.branches, args.transactions, args.loans, args.area_codes
    )
    return loads.build_warehouse(Warehouse(spark, args.warehouse), sources)


def _append(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the daily deliveries of transactions that are not loaded yet."""
    table = Warehouse(spark, args.warehouse)["transactions"]
    loads.append_deliveries(
        table, files.read_raw_table(spark, args.data, "card_transactions")
    )
    return loads.compute_delivery_totals(
        table.read().where(f"loaded_in_run = {table.notes()['runs']}")
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a follow-up extract of JSON Lines into a stored table."""
    warehouse = Warehouse(spark, args.warehouse)
    (feed,) = [feed for feed in LINE_FEEDS if feed.name == args.feed]
    if args.feed == "customer" and args.area_codes is None:
        raise SystemExit("merging customers needs --area-codes")
    lines = files.read_extract(spark, args.extract, feed)
    if args.feed == "customer":
        area_codes = files.read_area_codes(spark, args.area_codes)
        merged = merging.upsert_customers(warehouse, lines, area_codes)
    elif args.feed == "branch":
        merged = merging.upsert_branches(warehouse, lines)
    else:
        merged = merging.merge_transactions(warehouse, lines)
    return merged.groupBy("merge_action").count()


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a Parquet table of extract lines of all feeds, and account for every line."""
    lines = spark.read.parquet(args.lines)
    area_codes = files.read_area_codes(spark, args.area_codes)
    return updating.update_warehouse(
        Warehouse(spark, args.warehouse), lines, area_codes
    )


def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the loan endpoints listed in a text file and load their applications."""
    warehouse = Warehouse(spark, args.warehouse)
    endpoints = spark.read.text(args.urls).toDF("url").where("url <> ''")
    responses = loan_feed.fetch_responses(warehouse, endpoints)
    health = loan_feed.endpoint_health(responses)
    failed = health.where("usable_count = 0")
    if health.isEmpty() or not failed.isEmpty():
        failed.show(truncate=False)
        raise SystemExit(
            "not every endpoint delivered a document; the loans are left as they were"
        )
    loan_feed.load_responses(warehouse, responses)
    return health


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the curated tables to the database of the spark.cardlens.jdbc.* settings."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = {name: warehouse[name].read_with_keys() for name in TABLE_KEYS}
    return publishing.publish(_get_database(spark), tables)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a table's many small appends, and list the folders that it no longer uses."""
    unused = Warehouse(spark, args.warehouse)[args.table].compact().unused_folders()
    return spark.createDataFrame(
        [(folder,) for folder in unused], "unused_folder string"
    )


def _reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the tables behind the seven charts."""
    state_names = files.read_state_names(spark, args.states)
    return refresh_reports(Warehouse(spark, args.warehouse), state_names)


def _answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a Parquet table of service-desk requests."""
    return pages.process_request_batch(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.requests)
    )


def _pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give the whole answer to each of a Parquet table of requests, in numbered pages."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = [
        warehouse[name].read_with_keys() for name in ("transactions", "customers")
    ]
    return pages.get_paginated_results(spark.read.parquet(args.requests), *tables)


def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Parquet tables of requests and of edits together, in the order of their times."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = spark.read.parquet(args.requests)
    edits = spark.read.parquet(args.edits)
    _publish_edits(warehouse, replay.replay_session(warehouse, requests, edits))
    return warehouse["session_answers"].read()


def _edit_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a Parquet table of customer edits and show those that were refused."""
    warehouse = Warehouse(spark, args.warehouse)
    edits = spark.read.parquet(args.edits)
    _publish_edits(warehouse, applying.store_edits(warehouse, edits))
    return (
        warehouse["refused_edits"]
        .read()
        .join(edits.select("edit_id").distinct(), "edit_id")
    )


def _edit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set one field of one customer."""
    warehouse = Warehouse(spark, args.warehouse)
    edit = applying.create_single_edit(spark, args.ssn, args.field, args.value)
    _publish_edits(warehouse, applying.store_edits(warehouse, edit))
    if (
        refusal := warehouse["refused_edits"]
        .read()
        .join(edit, "edit_id", "left_semi")
        .first()
    ):
        raise SystemExit(f"refused: {refusal.reason}")
    return warehouse["customers"].read().where(by_ssn(args.ssn))


def _choices(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the transaction types and branch states that have totals."""
    return _create_service_desk(spark, args).choices().orderBy("menu_name", "choice")


def _zip_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a month's transactions by the customers of a ZIP code."""
    period = {"year_text": args.year, "month_text": args.month}
    return _run_lookup(spark, args, "zip_month", zip_text=args.zip, **period)


def _type_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count and total the transactions of a type."""
    return _require_matches(
        _create_service_desk(spark, args).type_totals(args.type, args.contains)
    )


def _state_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count and total the transactions at a state's branches."""
    return _require_matches(
        _create_service_desk(spark, args).state_totals(args.state, args.contains)
    )


def _account(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the branches and cards that a customer has used."""
    return _run_customer_lookup(spark, args, "account")


def _bill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give a card's bill for a month."""
    period = {"year_text": args.year, "month_text": args.month}
    return _run_lookup(spark, args, "bill", card_text=args.card, **period)


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a customer's transactions between two dates."""
    return _run_customer_lookup(
        spark, args, "history", start_text=args.start, end_text=args.end
    )


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(f"no database is configured; set {URL_SETTING}")
    return database


def _publish_edits(warehouse: Warehouse, accepted: Measured) -> None:
    """Show stored edits at once in the configured database, if it has the customers."""
    edited = accepted.select("ssn")
    database = Database.from_settings(warehouse.spark)
    if database is not None and database.has_table("customers"):
        publishing.publish_edits(
            database, warehouse["customers"].read_with_keys(), edited
        )


def _create_service_desk(spark: SparkSession, args: Namespace) -> Desk:
    names = ("transactions", "customers", "branches")
    if args.warehouse is None:
        tables = [
            publishing.read_published(_get_database(spark), name) for name in names
        ]
    else:
        tables = [
            Warehouse(spark, args.warehouse)[name].read_with_keys() for name in names
        ]
    return Desk(
        *tables, files.read_state_names(spark, args.states) if args.states else None
    )


def _run_lookup(
    spark: SparkSession, args: Namespace, kind: str, **typed: str | int
) -> DataFrame:
    try:
        return _require_matches(_create_service_desk(spark, args).ask(kind, **typed))
    except Refusal as refusal:
        raise SystemExit(f"refused: {refusal}") from None


def _run_customer_lookup(
    spark: SparkSession, args: Namespace, topic: str, **typed: str
) -> DataFrame:
    if args.name is None:
        return _run_lookup(spark, args, f"{topic}_ssn", ssn=args.ssn, **typed)
    return _run_lookup(
        spark, args, f"{topic}_name", **dict(zip(NAME_COLUMNS, args.name)), **typed
    )


def _require_matches(answer: DataFrame) -> DataFrame:
    if answer.isEmpty():
        print("no match")
    return answer


def _typed_day(text: str) -> str:
    """A day is typed as digits, or else like ``2024-01-31``."""
    return text.replace("-", "") if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else text


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cardlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add(run: Command, **required: Callable[[str], object]) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for option, convert in required.items():
            command.add_argument(
                f"--{option.replace('_', '-')}", type=convert, required=True
            )
        command.add_argument(
            "--output", help="save the whole result as Parquet in this new folder"
        )
        command.set_defaults(run=run)
        return command

    def add_lookup(run: Command, **required: Callable[[str], object]) -> ArgumentParser:
        command = add(run, **required)
        command.add_argument(
            "--warehouse", help="without it, the configured database is asked"
        )
        command.add_argument(
            "--states", help="the CSV list of states, to show their names"
        )
        return command

    query = add(_query, data=str)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--warehouse", help="where a query that stores tables keeps them"
    )
    add(_build, warehouse=str, **dict.fromkeys(TABLE_KEYS, str), area_codes=str)
    add(_append, warehouse=str, data=str)
    merge = add(_merge, warehouse=str, extract=str)
    merge.add_argument("feed", choices=[feed.name for feed in LINE_FEEDS])
    merge.add_argument("--area-codes")
    add(_update, warehouse=str, lines=str, area_codes=str)
    add(_fetch, warehouse=str, urls=str)
    add(_publish, warehouse=str)
    add(_compact, warehouse=str, table=str)
    add(_reports, warehouse=str, states=str)
    add(_answer, warehouse=str, requests=str)
    add(_pages, warehouse=str, requests=str)
    add(_replay, warehouse=str, requests=str, edits=str)
    add(_edit_batch, warehouse=str, edits=str)
    edit = add(_edit, warehouse=str, ssn=int, value=str)
    edit.add_argument("--field", choices=EDITABLE_FIELDS, required=True)

    add_lookup(_choices)
    add_lookup(_zip_month, zip=str, year=str, month=str)
    add_lookup(_bill, card=str, year=str, month=str)
    for totals in (
        add_lookup(_type_totals, type=str),
        add_lookup(_state_totals, state=str),
    ):
        totals.add_argument(
            "--contains", action="store_true", help="match it as a substring"
        )
    for personal in (
        add_lookup(_account),
        add_lookup(_history, start=_typed_day, end=_typed_day),
    ):
        who = personal.add_mutually_exclusive_group(required=True)
        who.add_argument("--ssn", type=int)
        who.add_argument("--name", nargs=3, metavar=("FIRST", "MIDDLE", "LAST"))
    return parser


def _print_queries() -> None:
    for subject, queries in SUBJECTS.items():
        print(subject)
        for name, query in queries.items():
            print(f"  {name:<28} {query.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Its result is saved whole with ``--output``, or else a page is shown."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        _print_queries()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.output is None:
        result.show(pages.PAGE_ROWS, truncate=False)
    else:
        result.write.parquet(args.output)
