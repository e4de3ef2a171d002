"""CLI subcommands. Each command's docstring is its help text, and its return value is the exit status."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from hirelake.catalog import get_named_queries
from hirelake.cli.context import Run
from hirelake.cli.options import (
    BATCH,
    CONNECTIONS,
    DATE_OPTIONS,
    FORMAT,
    OUTPUT_OPTIONS,
    SEARCH_OPTIONS,
    SKIP_WAREHOUSE,
    STORE_OPTIONS,
    Option,
    flag_option,
)
from hirelake.models.pay import estimate_pay, score_offers
from hirelake.models.profiles import find_profiles
from hirelake.models.sector import classify_sectors, score_postings
from hirelake.pages.layouts import FULL_LAYOUT, NAMED_LAYOUT
from hirelake.plans.all_sources import DEFAULT_RANGE, SOURCES, run_all_sources
from hirelake.plans.api.etl import run_api_etl
from hirelake.plans.collection.daily import land_collection, run_daily_pipeline
from hirelake.plans.collection.landing import LandingZone
from hirelake.plans.collection.paging import collect_searches, load_collected_pages
from hirelake.plans.files.audit import run_file_audit
from hirelake.plans.files.sync import sync_stores, upload_store
from hirelake.plans.health import run_health_checks
from hirelake.plans.market.curated import publish_postings
from hirelake.plans.market.report import (
    WAREHOUSE,
    publish_best_available_report,
    publish_market_report,
    compute_snapshot_counts,
    get_snapshot_sources,
    compute_warehouse_counts,
)
from hirelake.plans.scraping.crawls import PAGE_LIMIT
from hirelake.plans.scraping.run import load_crawls, scrape_crawls
from hirelake.plans.views import register_views
from hirelake.plans.warehouse.checks import check_warehouse, summarise_violations
from hirelake.plans.warehouse.database import load_database, read_database
from hirelake.plans.warehouse.facts import load_skill_facts
from hirelake.plans.web.enriched import load_web_jobs
from hirelake.plans.web.etl import SOURCE_FOLDERS, load_records, run_web_etl
from hirelake.plans.web.relay import land_in_store, load_from_stores
from hirelake.plans.web.searches import land_records, run_search_merge
from hirelake.sinks.files import write_records
from hirelake.sinks.quarantine import read_quarantine
from hirelake.sinks.snapshots import read_last_snapshot
from hirelake.sinks.versions import list_obsolete_versions
from hirelake.sources.files import (
    LOCAL,
    PROCESSED_FOLDER,
    REMOTE,
    empty_files_frame,
    read_store,
)
from hirelake.sources.searches import read_requests
from hirelake.sources.tables import find_missing_inputs
from hirelake.streaming.offers import (
    count_collection,
    follow_listing_spells,
    ingest_api_files,
    append_new_offers,
    record_search_matches,
)
from hirelake.streaming.postings import upsert_stream_to_warehouse, track_skill_demand

Command = Callable[[Run], int | None]

COMMANDS: dict[Command, tuple[Option, ...]] = {}

QUERY = Option(
    "query", "one of: %(choices)s", choices=list(get_named_queries()), metavar="NAME"
)

LAYOUTS = {"named": NAMED_LAYOUT, "full": FULL_LAYOUT}

STREAMS: dict[str, Callable[[Run], object]] = {
    "api-files": lambda ctx: ingest_api_files(ctx.file_stream(), ctx.lake),
    "new-offers": lambda ctx: append_new_offers(ctx.stream("api_offers"), ctx.lake),
    "collection": lambda ctx: count_collection(ctx.stream("api_offers"), ctx.lake),
    "matches": lambda ctx: record_search_matches(
        ctx.stream("api_offers"), ctx.table("search_requests"), ctx.lake
    ),
    "spells": lambda ctx: follow_listing_spells(ctx.stream("api_offers"), ctx.lake),
    "skill-demand": lambda ctx: track_skill_demand(
        ctx.stream("web_postings"), ctx.skill_terms(), ctx.lake
    ),
    "warehouse": lambda ctx: upsert_stream_to_warehouse(
        ctx.stream("web_postings"), ctx.skill_terms(), ctx.warehouse()
    ),
}

TRAINERS: dict[str, Callable[[Run], DataFrame]] = {
    "sector": lambda ctx: classify_sectors(
        ctx.table("web_postings"), ctx.lake, ctx.batch
    ),
    "pay": lambda ctx: estimate_pay(ctx.table("api_offers"), ctx.lake, ctx.batch),
    "profiles": lambda ctx: find_profiles(*ctx.warehouse().read(), ctx.lake),
}

SCORERS: dict[str, Callable[[Run], DataFrame]] = {
    "sector": lambda ctx: score_postings(
        ctx.table("web_postings"), ctx.lake, ctx.args.trained
    ),
    "pay": lambda ctx: score_offers(
        ctx.table("api_offers"), ctx.lake, ctx.args.trained
    ),
}


def command(*options: Option) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name, with the given options."""

    def register(func: Command) -> Command:
        COMMANDS[func] = options
        return func

    return register


@command(
    Option(
        "--requests",
        "JSON list of requests, in place of the search_requests table",
        metavar="FILE",
    ),
    Option("--page-limit", "most result pages per search", type=int),
    flag_option(
        "--all-pages", "page every search to its end, beyond the limits of the service"
    ),
    flag_option("--load", "also load the landed offers into the warehouse"),
    BATCH,
)
def search(ctx: Run) -> None:
    """Run the configured searches over the offers and land their result pages."""
    args = ctx.args
    requests = (
        read_requests(ctx.spark, args.requests)
        if args.requests
        else ctx.table("search_requests")
    )
    collect_searches(
        ctx.table("api_offers"),
        requests,
        ctx.lake,
        ctx.batch,
        args.page_limit,
        to_the_end=args.all_pages,
    )
    if args.load:
        load_collected_pages(ctx.lake, ctx.batch)


@command(
    *STORE_OPTIONS,
    *DATE_OPTIONS,
    flag_option("--force", "replace what the lake's zone holds for these days"),
)
def collect(ctx: Run) -> None:
    """Land API offers for one day, a date range or all dates in the local store if given, otherwise in the lake."""
    args = ctx.args
    start = args.day or args.start
    end = args.day or args.end
    if not ctx.stores():
        LandingZone(ctx.lake).collect(
            ctx.table("api_offers"), start, end, force=args.force
        )
    elif args.force:
        raise SystemExit(
            "The files of a store are never withdrawn, so --force works only on the lake's own zone."
        )
    else:
        print(
            land_collection(ctx.table("api_offers"), ctx.stores(LOCAL), start, end),
            "files landed",
        )


@command(
    *STORE_OPTIONS,
    *DATE_OPTIONS,
    flag_option(
        "--skip-upload", "load from the local store, and leave the remote one alone"
    ),
)
def daily(ctx: Run) -> None:
    """Land, upload and load API offers for one day, a date range or all dates."""
    args = ctx.args
    stores = ctx.stores(LOCAL) if args.skip_upload else ctx.stores(LOCAL, REMOTE)
    date_range = args.day or args.start, args.day or args.end
    print(
        run_daily_pipeline(
            ctx.table("api_offers"),
            stores,
            ctx.lake,
            *date_range,
            upload=not args.skip_upload,
        )
    )


@command(
    Option(
        "--action",
        "the stage to run",
        choices=("scrape", "etl", "analyze", "all"),
        default="all",
    ),
    Option("--page-limit", "most result pages per crawl", type=int, default=PAGE_LIMIT),
    Option(
        "--layout", "the built-in selectors to use", choices=LAYOUTS, default="named"
    ),
    Option(
        "--selectors",
        "JSON object with other selectors for some fields",
        type=Path,
        metavar="FILE",
    ),
    *SEARCH_OPTIONS,
    *OUTPUT_OPTIONS,
)
def crawl(ctx: Run) -> None:
    """Parse stored crawls into records, load them, and publish the market report from the warehouse."""
    args = ctx.args
    if args.action in ("scrape", "all"):
        layout = LAYOUTS[args.layout].updated(
            args.selectors.read_text("utf-8") if args.selectors else "{}"
        )
        pages = ctx.table("search_pages"), ctx.table("job_pages")
        scrape_crawls(
            *pages, ctx.lake, args.page_limit, args.keywords, args.locations, layout
        )
    if args.action in ("etl", "all"):
        load_crawls(ctx.skill_terms(), ctx.lake, ctx.batch, ctx.outputs())
    if args.action in ("analyze", "all"):
        publish_market_report(*ctx.warehouse().read(), ctx.lake)


@command(*STORE_OPTIONS)
def land(ctx: Run) -> None:
    """Land scraped records, one envelope per search and save time, in the local store if given, otherwise in the lake."""
    if ctx.stores():
        print(
            land_in_store(ctx.table("web_postings"), ctx.stores(LOCAL)[LOCAL]),
            "files landed",
        )
    else:
        land_records(ctx.table("web_postings"), ctx.lake)


@command(
    *SEARCH_OPTIONS,
    Option("--name", "name of the merged output", default="all_searches"),
)
def merge(ctx: Run) -> None:
    """Merge the results of several searches into one set of postings."""
    run_search_merge(
        ctx.table("web_postings"),
        ctx.lake,
        ctx.args.name,
        ctx.args.keywords,
        ctx.args.locations,
    )


@command(*STORE_OPTIONS)
def upload(ctx: Run) -> None:
    """Sync new and changed files from the local store to the remote store, or to the lake table representing it."""
    if ctx.stores():
        print(upload_store(ctx.spark, ctx.stores(LOCAL, REMOTE)), "files uploaded")
    else:
        sync_stores(ctx.files(), ctx.lake).groupBy("action").count().show()


@command(
    *STORE_OPTIONS,
    *DATE_OPTIONS,
    SKIP_WAREHOUSE,
    flag_option("--csv", "export the enriched offers as CSV"),
)
def api_etl(ctx: Run) -> None:
    """Load the raw API files for a date range into the warehouse, or export them as CSV."""
    args = ctx.args
    end = args.end or ctx.day
    date_range = args.start or end, end
    run_api_etl(
        ctx.files_to_load(*date_range),
        ctx.lake,
        *date_range,
        warehouse=not args.skip_warehouse,
        csv=args.csv,
    )


@command(
    *STORE_OPTIONS,
    Option("--source", "whose files to load", choices=SOURCE_FOLDERS, default="web"),
    *OUTPUT_OPTIONS,
)
def web_etl(ctx: Run) -> int:
    """Load the raw scraped files for one source, and fail if no store can be read."""
    load_args = ctx.skill_terms(), ctx.lake, ctx.args.source, ctx.batch, ctx.outputs()
    if not ctx.stores():
        run_web_etl(ctx.files_to_load(), *load_args)
        return 0
    store, counts = load_from_stores(ctx.stores(), *load_args)
    print(f"store {store}: {counts}")
    return int(store is None)


@command(*STORE_OPTIONS, *OUTPUT_OPTIONS)
def relay(ctx: Run) -> None:
    """Land the scraped records in the local store, upload them, and load them."""
    stores = ctx.stores(LOCAL, REMOTE)
    land(ctx)
    upload(ctx)
    store, counts = load_from_stores(
        stores, ctx.skill_terms(), ctx.lake, "web", ctx.batch, ctx.outputs()
    )
    print(f"store {store}: {counts}")


@command(*OUTPUT_OPTIONS)
def records_etl(ctx: Run) -> None:
    """Deduplicate and load the table of scraped records."""
    records = ctx.table("web_postings").dropDuplicates(["record_id"])
    load_records(
        records,
        ["record_id"],
        ctx.skill_terms(),
        ctx.lake,
        "scraped",
        ctx.batch,
        ctx.outputs(),
    )


@command(
    *STORE_OPTIONS,
    *DATE_OPTIONS,
    Option(
        "--sources", "the sources to load", nargs="+", choices=SOURCES, default=SOURCES
    ),
)
def all_sources(ctx: Run) -> int:
    """Load multiple sources, isolating failures per source."""
    args = ctx.args
    date_range = args.start or ctx.day - DEFAULT_RANGE, args.end or ctx.day
    files = ctx.files_to_load(*date_range)
    return _report_statuses(
        run_all_sources(
            files,
            ctx.skill_terms(),
            ctx.warehouse(),
            ctx.day,
            args.sources,
            *date_range,
        )
    )


@command(BATCH)
def publish(ctx: Run) -> None:
    """Refresh the enriched web postings, the skill facts and the curated postings."""
    inputs = ctx.table("api_offers"), ctx.table("web_postings"), ctx.skill_terms()
    load_web_jobs(ctx.table("web_postings"), ctx.lake, ctx.batch)
    load_skill_facts(*inputs, ctx.lake)
    publish_postings(*inputs, ctx.lake)


@command(Option("--jdbc-url", "address of the database", required=True), CONNECTIONS)
def database(ctx: Run) -> None:
    """Load the warehouse into a relational database."""
    load_database(*ctx.warehouse().read(), ctx.database(), ctx.lake)


@command(Option("stream", choices=STREAMS), *STORE_OPTIONS)
def stream(ctx: Run) -> None:
    """Run a streaming job on all unprocessed input, then stop."""
    STREAMS[ctx.args.stream](ctx)


@command(
    *STORE_OPTIONS,
    Option("--jdbc-url", "address of a database to try ahead of the warehouse"),
    CONNECTIONS,
)
def report(ctx: Run) -> int:
    """Write the market report from a database, the warehouse or the latest snapshot, in that order; fail if none is usable."""
    stores = ctx.stores()

    def read_processed_files(store: str) -> DataFrame:
        if store in stores:
            return read_store(ctx.spark, stores[store], store, PROCESSED_FOLDER)
        return (
            empty_files_frame(ctx.spark)
            if stores or not ctx.args.data
            else ctx.table("lake_files")
        )

    sources = (
        {"database": lambda: compute_warehouse_counts(*read_database(ctx.database()))}
        if ctx.args.jdbc_url
        else {}
    )
    sources[WAREHOUSE] = lambda: compute_warehouse_counts(*ctx.warehouse().read())
    sources["snapshot"] = lambda: compute_snapshot_counts(read_last_snapshot(ctx.lake))
    report_df = publish_best_available_report(
        sources | get_snapshot_sources(read_processed_files), ctx.lake
    )
    report_df.orderBy("section", desc("n"), "item").show(100, truncate=False)
    return int(report_df.isEmpty())


@command(QUERY)
def describe(ctx: Run) -> None:
    """Print the description of a named query."""
    print(inspect.getdoc(get_named_queries()[ctx.args.query]))


@command(QUERY, BATCH, FORMAT)
def query(ctx: Run) -> None:
    """Run a named query over the input tables and export its result."""
    _export_records(
        ctx,
        get_named_queries()[ctx.args.query](ctx.spark, ctx.data_dir),
        ctx.args.query,
    )


@command(Option("statement", "Spark SQL over the lake's tables"), BATCH, FORMAT)
def sql(ctx: Run) -> None:
    """Run a SQL statement over the warehouse and the curated postings, and export its result."""
    register_views(ctx.lake)
    _export_records(ctx, ctx.spark.sql(ctx.args.statement), "sql")


@command(Option("model", choices=TRAINERS), BATCH, FORMAT)
def train(ctx: Run) -> None:
    """Train a model and export its predictions."""
    _export_records(ctx, TRAINERS[ctx.args.model](ctx), ctx.args.model)


@command(
    Option("model", choices=SCORERS),
    Option("--trained", "batch of the training", required=True),
    BATCH,
    FORMAT,
)
def score(ctx: Run) -> None:
    """Export predictions from a saved model without retraining it."""
    _export_records(ctx, SCORERS[ctx.args.model](ctx), ctx.args.model)


@command()
def check_inputs(ctx: Run) -> int:
    """List missing input tables and columns, and fail if there are any."""
    missing = find_missing_inputs(ctx.spark, ctx.data_dir)
    print(
        "\n".join(f"missing: {name}" for name in missing)
        or "All input tables are complete."
    )
    return int(bool(missing))


@command(*STORE_OPTIONS)
def audit(ctx: Run) -> None:
    """Count the raw files by status, and quarantine the corrupt ones."""
    run_file_audit(ctx.files(), ctx.lake).groupBy("store", "status").count().show()


@command()
def check(ctx: Run) -> int:
    """Validate the warehouse's key constraints, and fail on any violation."""
    return _report_statuses(
        summarise_violations(check_warehouse(*ctx.warehouse().read(), ctx.lake))
    )


@command(*STORE_OPTIONS, BATCH)
def health(ctx: Run) -> int:
    """Run health checks on raw files, collected records and warehouse keys, and fail if any check fails."""
    inputs = (
        ctx.files(),
        ctx.table("api_offers"),
        ctx.table("web_postings"),
        ctx.warehouse().read(),
    )
    return _report_statuses(run_health_checks(*inputs, ctx.lake, ctx.batch))


@command(
    Option("name", "the quarantine to open, such as api_files or web_records"),
    BATCH,
    FORMAT,
)
def rejects(ctx: Run) -> None:
    """Export quarantined records so they can be repaired."""
    _export_records(
        ctx, read_quarantine(ctx.lake, ctx.args.name), f"rejected_{ctx.args.name}"
    )


@command(Option("output", "a table or report inside the lake, such as warehouse/jobs"))
def obsolete(ctx: Run) -> None:
    """List the superseded versions of an output, which a retention job can delete."""
    for version in list_obsolete_versions(
        ctx.spark, f"{ctx.lake.root}/{ctx.args.output}"
    ):
        print(version.path)


def _export_records(ctx: Run, df: DataFrame, name: str) -> None:
    print(write_records(df, ctx.lake.exports(f"{name}/{ctx.batch}"), ctx.args.format))


def _report_statuses(status_df: DataFrame) -> int:
    status_df.show(truncate=False)
    return int(not status_df.filter(col("status") == "failed").isEmpty())
