"""Run the valuation jobs from the command line or through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from lintel.errors import LintelError
from lintel.models.catalog import PRICE_MODELS, TIER_MODELS
from lintel.operators.enrichment import MarketLookups
from lintel.plans import ingestion
from lintel.plans.preparation import MARKET_STATE
from lintel.plans.serving import Valuer, value_requests
from lintel.plans.valuation import STAGES, RunSettings, run_valuation
from lintel.plans.workspace import LOG, Workspace
from lintel.session import build_session
from lintel.sources.schemas import REQUESTS
from lintel.sources.tables import read_input
from lintel.streaming.arrivals import Arrivals
from lintel.streaming.listings import prepare_listings
from lintel.streaming.market import MARKET_FILE_SCHEMA, maintain_city_stats
from lintel.streaming.requests import value_arriving_requests

INGESTIONS = {
    "market": ingestion.ingest_market,
    "listing-csv": partial(ingestion.ingest_listings, extension=".csv"),
    "listing-workbooks": partial(ingestion.ingest_listings, extension=".xlsx"),
    "deliveries": ingestion.load_deliveries,
    "city-stats": ingestion.city_stats_from_files,
}


def _build_run_settings(options: argparse.Namespace) -> RunSettings:
    return RunSettings(
        **{field.name: getattr(options, field.name) for field in fields(RunSettings)}
    )


def _handle_run(workspace: Workspace, options: argparse.Namespace) -> None:
    run_valuation(workspace, _build_run_settings(options), options.start_at)


def _handle_stage(workspace: Workspace, options: argparse.Namespace) -> None:
    STAGES[options.name](workspace, _build_run_settings(options))


def _handle_ingest(workspace: Workspace, options: argparse.Namespace) -> None:
    INGESTIONS[options.kind](workspace, options.files)


def _handle_enrich_deliveries(
    workspace: Workspace, options: argparse.Namespace
) -> None:
    ingestion.enrich_deliveries(workspace, options.deliveries, options.market_files)


def _handle_value(workspace: Workspace, options: argparse.Namespace) -> None:
    value_requests(workspace, read_input(workspace.spark, options.requests, REQUESTS))


def _handle_stream(workspace: Workspace, options: argparse.Namespace) -> None:
    spark = workspace.spark
    output_path = f"{workspace.root}/streams/{options.kind}"
    source = Arrivals(options.arrivals, options.files_per_batch, options.interval)
    if options.kind == "listings":
        query = prepare_listings(
            spark,
            source,
            MarketLookups.load(spark, workspace.model_path(MARKET_STATE)),
            output_path,
        )
    elif options.kind == "market":
        query = maintain_city_stats(spark, source, output_path, options.market_schema)
    else:
        query = value_arriving_requests(
            spark, source, Valuer.load(workspace), output_path
        )
    query.awaitTermination()


def _add_run_settings(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--listings", help="Parquet, CSV or workbook of listings, or a delivery folder"
    )
    parser.add_argument("--market", help="Parquet, CSV or workbook of market rows")
    parser.add_argument(
        "--lexicon", help="table of word, kind and weight (default: a starter lexicon)"
    )
    parser.add_argument(
        "--stop-words", help="table with a word column (default: Spark's English list)"
    )
    parser.add_argument(
        "--price-models", nargs="+", choices=PRICE_MODELS, help="default: all"
    )
    parser.add_argument(
        "--tier-models", nargs="+", choices=TIER_MODELS, help="default: all"
    )
    parser.add_argument(
        "--effort",
        choices=("full", "quick"),
        default="full",
        help="how widely to search settings",
    )
    parser.add_argument(
        "--rank-error",
        type=float,
        default=0.0,
        help="estimate quantiles within this rank error",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lintel", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--workspace", required=True, help="folder for tables, models and reports"
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", _handle_run, "run the whole valuation")
    run_parser.add_argument(
        "--start-at",
        choices=STAGES,
        default="enrich",
        help="continue a stopped run at this stage",
    )
    _add_run_settings(run_parser)

    stage_parser = add_command(
        "stage", _handle_stage, "run one stage from the stored outputs of earlier ones"
    )
    stage_parser.add_argument("name", choices=STAGES)
    _add_run_settings(stage_parser)

    ingest_parser = add_command(
        "ingest", _handle_ingest, "turn delivered files into a typed table"
    )
    ingest_parser.add_argument("kind", choices=INGESTIONS)
    ingest_parser.add_argument(
        "--files", required=True, help="folder of delivered files"
    )

    enrich_parser = add_command(
        "enrich-deliveries",
        _handle_enrich_deliveries,
        "turn listing and market files into enriched listings",
    )
    enrich_parser.add_argument(
        "--deliveries", required=True, help="folder of delivered listing folders"
    )
    enrich_parser.add_argument(
        "--market-files", required=True, help="folder of market CSV files"
    )

    value_parser = add_command("value", _handle_value, "value a table of new homes")
    value_parser.add_argument(
        "--requests", required=True, help="Parquet, CSV or workbook of requests"
    )

    stream_parser = add_command(
        "stream", _handle_stream, "process Parquet files as they arrive"
    )
    stream_parser.add_argument("kind", choices=("listings", "market", "requests"))
    stream_parser.add_argument(
        "--arrivals", required=True, help="folder in which files arrive"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=Arrivals.files_per_batch
    )
    stream_parser.add_argument(
        "--interval", help='keep running and look this often, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--market-schema",
        default=MARKET_FILE_SCHEMA,
        help="columns and types of market files",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    LOG.setLevel(logging.INFO)
    try:
        options.handler(Workspace(build_session(), options.workspace), options)
    except LintelError as error:
        LOG.error("%s", error)
        return 1
    return 0
