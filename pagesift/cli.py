"""Command-line interface with one subcommand per pipeline stage and one for an end-to-end run."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pagesift.operators.sampling import generate_seed
from pagesift.plans import dashboard, extract, ingest, load, quality
from pagesift.plans.monthly import run_monthly
from pagesift.plans.transform import transform_archives, transform_json_lines
from pagesift.schemas import SchemaMismatch
from pagesift.session import build_session
from pagesift.settings import (
    NO_CAPS,
    TRIAL_CAPS,
    Cleaning,
    InvalidSetting,
    MinHashTables,
    Similarity,
    TrialCaps,
)
from pagesift.sinks.crawl_outputs import FINAL_DOCS, PREVIEWS, RUN_REPORT, CrawlOutputs
from pagesift.sinks.raw_folder import RawFolder
from pagesift.sinks.warehouse import (
    TableMissing,
    TableNotEmpty,
    WarehouseTable,
    WriteMode,
)
from pagesift.sources.archives import find_archives
from pagesift.sources.manifests import read_manifests

_USER_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    InvalidSetting,
    SchemaMismatch,
    TableMissing,
    TableNotEmpty,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pagesift").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"pagesift {args.command}"),
            args,
        )
    except _USER_ERRORS as error:
        raise SystemExit(f"pagesift {args.command}: {error}") from None


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Land a crawl's listed archives, or a sample of them, in the raw folder."""
    raw_folder = RawFolder(spark, args.root)
    report_df = ingest.ingest(
        _read_crawl_manifest(spark, args),
        args.source,
        raw_folder,
        args.keep_existing,
        args.sample_size,
        args.seed,
    )
    _print_failed_files(report_df)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Land only those listed archives that the raw folder lacks."""
    ingest.resume(
        _read_crawl_manifest(spark, args), args.source, RawFolder(spark, args.root)
    ).groupBy("action").count().show()


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write the documents of a crawl's archives, or of a single one, as JSON Lines."""
    archives_df = _list_archives(spark, args)
    if args.docs_per_file:
        extract.sample_archives(
            archives_df, args.output, args.docs_per_file, _cleaning(args)
        )
    else:
        extract.archives_to_json_lines(archives_df, args.output, _cleaning(args))


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Clean and deduplicate a crawl's archives, or its JSON Lines, into final_docs and duplicate_audit."""
    outputs = CrawlOutputs(spark, args.root, not args.unpartitioned, args.output_prefix)
    settings = (
        _cleaning(args),
        _similarity(args),
        _build_trial_limits(args),
        args.reports,
    )
    if args.json_lines:
        report = transform_json_lines(args.json_lines, outputs, args.crawl, *settings)
    else:
        report = transform_archives(
            _list_archives(spark, args), outputs, [args.crawl], *settings
        )
    for counts in report:
        print(counts.asDict())


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print the reports and previews that `transform --reports` wrote for a crawl."""
    outputs = _get_crawl_outputs(spark, args)
    report_df = (
        outputs.read(RUN_REPORT, [args.crawl])
        .where(f"item_no <= {args.rows}")
        .orderBy("section", "item_no")
    )
    for df in (
        report_df,
        outputs.read(PREVIEWS, [args.crawl]).orderBy("listing", "list_rank"),
    ):
        _print_dataframe(df.drop("crawl_id"))


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Check a crawl's final documents against the transform's rules, and fail if one is broken."""
    docs = load.read_final_docs(
        spark, _get_crawl_outputs(spark, args).finished_path(args.crawl, FINAL_DOCS)
    )
    for row in quality.validate(docs, _cleaning(args)).collect():
        if violations := [
            f"{name} {row[name]}" for name in quality.QUALITY_CHECKS if row[name]
        ]:
            raise SystemExit(
                f"pagesift validate: faults among {row.row_count} documents: {', '.join(violations)}"
            )
    print("No rule is broken")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a crawl's final documents, or those under any prefixes, into the warehouse table."""
    table = WarehouseTable(spark, args.table, args.partition_by or None)
    if not (args.prefixes or args.root and args.crawl):
        raise InvalidSetting("Give --root and --crawl, or --from")
    prefixes = args.prefixes or [
        _get_crawl_outputs(spark, args).finished_path(args.crawl, FINAL_DOCS)
    ]
    load.load_prefixes(prefixes, table, args.mode, not args.never_create)
    _print_row_count(table, args)


def _monthly(spark: SparkSession, args: Namespace) -> None:
    """Ingest, transform and load a crawl."""
    table = WarehouseTable(spark, args.table)
    report = run_monthly(
        _read_crawl_manifest(spark, args),
        args.source,
        args.root,
        table,
        cleaning=_cleaning(args),
        similarity=_similarity(args),
        sample_size=args.sample_size,
        caps=_build_trial_limits(args),
        retry_seconds=args.retry_seconds,
    )
    _print_failed_files(report.files)
    _print_row_count(table, args)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the dashboard's figures for the warehouse table."""
    docs = WarehouseTable(spark, args.table).read()
    for metrics_df in (
        dashboard.summary(docs),
        dashboard.top_domains(docs, args.top),
        dashboard.docs_over_time(docs),
    ):
        _print_dataframe(metrics_df)


def _print_dataframe(df: DataFrame) -> None:
    print(df.toPandas().to_string(index=False), end="\n\n")


def _print_failed_files(files_df: DataFrame) -> None:
    failed_df = files_df.where("status = 'failed'")
    if not failed_df.isEmpty():
        print("These files could not be fetched; `pagesift resume` tries them again.")
        failed_df.select("source_file", "error").show(truncate=False)


def _print_row_count(table: WarehouseTable, args: Namespace) -> None:
    if args.view:
        table.publish_view(args.view)
    print(f"{table.path} holds {table.row_count()} rows")


def _list_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.input:
        return find_archives(spark, {args.crawl: args.input})
    return RawFolder(spark, args.root).archives([args.crawl])


def _get_crawl_outputs(spark: SparkSession, args: Namespace) -> CrawlOutputs:
    return CrawlOutputs(spark, args.root, prefix=args.output_prefix)


def _read_crawl_manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_manifests(
        spark,
        {
            args.crawl: args.manifest
            or f"{args.source}/crawl-data/{args.crawl}/wet.paths.gz"
        },
    )


def _cleaning(args: Namespace) -> Cleaning:
    return Cleaning(
        args.min_chars,
        args.max_chars or None,
        tuple(args.blocked_words),
        args.strip_links,
    )


def _similarity(args: Namespace) -> Similarity:
    minhash = (
        None
        if args.miss_no_pair
        else MinHashTables(args.hash_tables, args.hashes_per_table)
    )
    return Similarity(args.max_distance, args.ngram_size, args.num_features, minhash)


def _build_trial_limits(args: Namespace) -> TrialCaps:
    overrides = {
        cap.name: getattr(args, cap.name)
        for cap in fields(TrialCaps)
        if getattr(args, cap.name) is not None
    }
    return replace(TRIAL_CAPS if args.trial else NO_CAPS, **overrides)


def _build_parser() -> ArgumentParser:
    option_groups = (ArgumentParser(add_help=False) for _ in range(10))
    (
        crawl,
        archives,
        results,
        source,
        sample,
        table,
        output,
        cleaning,
        similarity,
        trial,
    ) = option_groups
    crawl.add_argument(
        "--root", required=True, help="folder that holds raw/ and dedup_outputs/"
    )
    crawl.add_argument("--crawl", required=True, help="id of the crawl")
    archives.add_argument(
        "--input",
        help="an archive, or a folder with archives at any depth; default ROOT/raw/CRAWL",
    )
    results.add_argument(
        "--output-prefix",
        default="dedup_outputs",
        help="folder under ROOT for the crawls' outputs",
    )
    source.add_argument(
        "--source",
        required=True,
        help="folder or bucket under which the manifest's paths lie",
    )
    source.add_argument(
        "--manifest", help="default: SOURCE/crawl-data/CRAWL/wet.paths.gz"
    )
    sample.add_argument(
        "--sample-size", type=int, help="land only this many archives, drawn at random"
    )
    table.add_argument("--table", required=True, help="folder of the warehouse table")
    output.add_argument("--output", required=True, help="folder to write to")
    cleaning.add_argument("--min-chars", type=int, default=Cleaning.min_chars)
    cleaning.add_argument(
        "--max-chars", type=int, default=Cleaning.max_chars, help="0 leaves texts whole"
    )
    cleaning.add_argument("--blocked-words", nargs="*", default=Cleaning.blocked_words)
    cleaning.add_argument(
        "--strip-links",
        action="store_true",
        help="ignore links and numbers when comparing",
    )
    similarity.add_argument(
        "--max-distance", type=float, default=Similarity.max_distance
    )
    similarity.add_argument("--ngram-size", type=int, default=Similarity.ngram_size)
    similarity.add_argument(
        "--num-features",
        type=int,
        help="compare this many hashed features instead of shingles",
    )
    similarity.add_argument("--hash-tables", type=int, default=MinHashTables.tables)
    similarity.add_argument(
        "--hashes-per-table", type=int, default=MinHashTables.hashes_per_table
    )
    similarity.add_argument(
        "--miss-no-pair",
        action="store_true",
        help="use the exact search instead of MinHash",
    )
    trial.add_argument(
        "--trial",
        action="store_true",
        help="transform only a small sample: apply all three caps",
    )
    for cap in fields(TrialCaps):
        help_text = (
            f"default: no limit, or {getattr(TRIAL_CAPS, cap.name)} with --trial"
        )
        trial.add_argument(f"--{cap.name.replace('_', '-')}", type=int, help=help_text)

    parser = ArgumentParser(
        prog="pagesift", description="Clean and deduplicate crawled web text on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, *parents) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command("ingest", _ingest, crawl, source, sample)
    ingest_parser.add_argument(
        "--seed", help="seed of the sample; default CRAWL:SAMPLE_SIZE"
    )
    ingest_parser.add_argument(
        "--new-seed",
        dest="seed",
        action="store_const",
        const=generate_seed(),
        help="random seed",
    )
    ingest_parser.add_argument(
        "--keep-existing",
        action="store_true",
        help="do not clear the crawl's raw folder first",
    )
    add_command("resume", _resume, crawl, source)
    extract_parser = add_command("extract", _extract, crawl, archives, output, cleaning)
    extract_parser.add_argument(
        "--docs-per-file",
        type=int,
        help="write only url and text of this many per archive",
    )
    transform_parser = add_command(
        "transform", _transform, crawl, archives, results, cleaning, similarity, trial
    )
    transform_parser.add_argument(
        "--json-lines",
        help="take the documents from this file or folder, not from raw/",
    )
    transform_parser.add_argument(
        "--unpartitioned",
        action="store_true",
        help="write final_docs without date folders",
    )
    transform_parser.add_argument(
        "--reports",
        action="store_true",
        help="also write this run's reports and previews",
    )
    add_command("report", _report, crawl, results).add_argument(
        "--rows", type=int, default=50, help="most per section"
    )
    add_command("validate", _validate, crawl, results, cleaning)
    load_parser = add_command("load", _load, results, table)
    load_parser.add_argument("--root", help="folder that holds dedup_outputs/")
    load_parser.add_argument("--crawl", help="id of the crawl")
    load_parser.add_argument(
        "--from",
        dest="prefixes",
        nargs="+",
        help="load all *.parquet files below these instead",
    )
    load_parser.add_argument(
        "--mode",
        choices=[mode.value for mode in WriteMode],
        default=WriteMode.TRUNCATE.value,
    )
    load_parser.add_argument(
        "--never-create", action="store_true", help="fail if the table is missing"
    )
    load_parser.add_argument(
        "--partition-by",
        default="crawl_date",
        help="a date or timestamp column, or '' for none",
    )
    monthly_parser = add_command(
        "monthly", _monthly, crawl, source, sample, table, cleaning, similarity, trial
    )
    monthly_parser.add_argument(
        "--retry-seconds",
        type=float,
        default=300,
        help="pause before a failed stage is tried again",
    )
    for command_parser in (load_parser, monthly_parser):
        command_parser.add_argument(
            "--view", help="also show the table in the catalog under this DATABASE.NAME"
        )
    add_command("dashboard", _dashboard, table).add_argument(
        "--top", type=int, default=15, help="number of domains"
    )
    return parser
