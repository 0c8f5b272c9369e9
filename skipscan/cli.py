"""The command line: ``python -m skipscan COMMAND ...``.

The exit status is 0 on success, 1 if ``verify`` finds differences, and 2 if a run is refused.
"""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skipscan.errors import DumpError
from skipscan.functions.filters import Filter
from skipscan.functions.free_form import parse_free_form_filters
from skipscan.functions.json_decode import LineFormat
from skipscan.jobs import maintenance, steps
from skipscan.jobs.chunked import Pace
from skipscan.jobs.database_source import DatabaseSource
from skipscan.jobs.recovery import add_column_to_truncated_keys
from skipscan.jobs.source import Source, TableSource
from skipscan.operators.chunks import Chunking
from skipscan.operators.compare import get_expected_tuples
from skipscan.plans.estimates import estimate_step_sizes
from skipscan.plans.intervals import DEFAULT_INTERVALS
from skipscan.queries import find_query
from skipscan.session import build_session
from skipscan.sources.credentials import Credentials
from skipscan.sources.database import DatabaseTable
from skipscan.sources.jsonl import Dump, write_jsonl
from skipscan.streaming.dumps import start_dump
from skipscan.streaming.runner import read_table_stream

EXIT_MISMATCH = 1
EXIT_ERROR = 2

_MAX_DISPLAY_ROWS = 100


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skipscan").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args) or 0
    except DumpError as refusal:
        print(f"skipscan: {refusal}", file=sys.stderr)
        return EXIT_ERROR


def list_indexes(spark: SparkSession, args: Namespace) -> None:
    """Print each index of a table with its columns in order."""
    for index in _build_source(spark, args).indexes:
        print(f"{index.name}: {', '.join(name or '?' for name in index.columns)}")


def first_column(spark: SparkSession, args: Namespace) -> None:
    """Write the distinct values of a column that leads an index."""
    source = _build_source(spark, args)
    steps.run_first_column(
        source,
        args.column,
        args.output_directory,
        filters=_parse_filters(args.filter, source.schema),
        force_index=args.force_index,
        intervals=args.intervals,
        whole_seconds=args.whole_seconds,
    )


def add_column(spark: SparkSession, args: Namespace) -> None:
    """Widen a folder of key lines by the next column of an index."""
    source = _build_source(spark, args)
    steps.run_add_column(
        source,
        args.input_directory,
        args.column_to_add,
        args.output_directory,
        held=args.held,
        optional_keys=args.optional_keys,
        filters=_parse_filters(args.filter, source.schema),
        value_filters=_parse_filters(args.value_filter, source.schema),
        sort_column=args.sort_column,
        chunking=Chunking(every=args.checkpoint_every),
        force_index=args.force_index,
        quarantine_dir=args.quarantine,
        whole_seconds=args.whole_seconds,
        pace=_build_pace(args),
    )


def fetch_rows(spark: SparkSession, args: Namespace) -> None:
    """Write every row of each key line, with any further columns, whether an index has them or not."""
    source = _build_source(spark, args)
    steps.run_fetch_rows(
        source,
        args.input_directory,
        args.columns,
        args.output_directory,
        held=args.held,
        filters=_parse_filters(args.filter, source.schema),
        sort_column=args.sort_column,
        chunking=Chunking(every=args.checkpoint_every),
        force_index=args.force_index,
        quarantine_dir=args.quarantine,
        pace=_build_pace(args),
    )


def recover_times(spark: SparkSession, args: Namespace) -> None:
    """Widen a dump whose times were cut to whole seconds, with the exact times from a Parquet table."""
    add_column_to_truncated_keys(
        spark.read.parquet(args.parquet),
        args.input_directory,
        args.held or Dump.open(spark, args.input_directory).schema.names,
        args.column_to_add,
        args.output_directory,
        quarantine_dir=args.quarantine,
        unmatched_dir=args.unmatched,
        chunking=Chunking(every=args.checkpoint_every),
    )


def chain(spark: SparkSession, args: Namespace) -> None:
    """Walk an index with one step per column, and print the folder of the last step."""
    source = _build_source(spark, args)
    written = steps.run_chain(
        source,
        args.columns,
        args.output_directory,
        filters=_parse_filters(args.filter, source.schema),
        chunking=Chunking(every=args.checkpoint_every),
        force_index=args.force_index,
        intervals=args.intervals,
        pin=args.pin,
        pace=_build_pace(args),
    )
    print(written.folder)


def dump(spark: SparkSession, args: Namespace) -> None:
    """Write the distinct tuples of a Parquet table from one scan, without any index."""
    table = spark.read.parquet(args.parquet)
    steps.run_dump(
        table,
        args.columns,
        args.output_directory,
        filters=_parse_filters(args.filter, table.schema),
        chunking=Chunking(every=args.checkpoint_every),
        whole_seconds=args.whole_seconds,
        pace=_build_pace(args),
    )


def estimate(spark: SparkSession, args: Namespace) -> None:
    """Print about how many lines each step of a dump of a Parquet table would write."""
    for step in sorted(
        estimate_step_sizes(spark.read.parquet(args.parquet), args.columns).collect()
    ):
        print(
            f"step {step.step_no} ({step.column_name}): about {step.est_lines:,} lines"
        )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Append the unseen tuples of the Parquet files that have landed in a folder since the last run."""
    schema = spark.read.parquet(args.parquet).schema
    rows = read_table_stream(spark, args.parquet, schema)
    filters = _parse_filters(args.filter, schema)
    start_dump(
        rows, args.columns, args.output_directory, filters, args.every
    ).awaitTermination()


def verify(spark: SparkSession, args: Namespace) -> int:
    """Count a dump's missing and surplus tuples, compared with a Parquet table, and its unsound lines."""
    line_format = _resolve_line_format(spark, args.input_directory, args.schema)
    findings = maintenance.verify_dump(
        args.input_directory,
        _load_expected_tuples(spark, args, line_format),
        line_format,
    )
    print(", ".join(f"{count} {finding}" for finding, count in findings.items()))
    return EXIT_MISMATCH if any(findings.values()) else 0


def repair(spark: SparkSession, args: Namespace) -> None:
    """Rewrite those chunk folders of a dump that differ from a Parquet table."""
    line_format = _resolve_line_format(spark, args.input_directory, args.schema)
    sort_column = args.sort_column or line_format.schema.names[0]
    expected = _load_expected_tuples(spark, args, line_format)
    report = maintenance.repair_dump(
        args.input_directory, expected, line_format, sort_column
    )
    for folder in sorted(report.where("is_rewritten").collect()):
        print(
            f"{folder.chunk_dir}: rewritten, {folder.n_before} lines before and {folder.n_after} after"
        )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge dumps of the same columns into a new one without repeats."""
    line_format = _resolve_line_format(spark, args.input_directories[0], args.schema)
    maintenance.compact_dumps(
        spark,
        args.input_directories,
        args.output_directory,
        line_format,
        args.sort_column or line_format.schema.names[0],
        Chunking(every=args.checkpoint_every),
        args.quarantine,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a dump into a Parquet table, in place of what was loaded under the same name."""
    line_format = _resolve_line_format(spark, args.input_directory, args.schema)
    maintenance.load_dump(
        spark,
        args.input_directory,
        args.table_directory,
        args.name,
        line_format,
        args.time_column,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on the tables of the metering database."""
    result = find_query(args.name)(spark, args.data_directory)
    if args.output_directory:
        write_jsonl(result, args.output_directory)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    if args.parquet:
        listing = spark.read.parquet(args.index_listing) if args.index_listing else None
        return TableSource(args.table_name, spark.read.parquet(args.parquet), listing)
    table = DatabaseTable(
        spark, Credentials.from_file(spark, args.credential_file), args.table_name
    )
    return DatabaseSource(table, max_connections=args.max_connections)


def _build_pace(args: Namespace) -> Pace:
    return Pace(args.resume, args.max_chunks, args.chunks_per_pass)


def _parse_filters(texts: Sequence[str], schema: StructType) -> list[Filter]:
    return [each for text in texts for each in parse_free_form_filters(text, schema)]


def _resolve_line_format(
    spark: SparkSession, dump_dir: str, stated: str | None
) -> LineFormat:
    """The lines of a dump: of several columns, the last may be null."""
    schema = StructType.fromDDL(stated) if stated else Dump.open(spark, dump_dir).schema
    return LineFormat(schema, optional=schema.names[1:][-1:])


def _load_expected_tuples(
    spark: SparkSession, args: Namespace, line_format: LineFormat
) -> DataFrame:
    table = spark.read.parquet(args.parquet)
    return get_expected_tuples(
        table,
        line_format.schema.names,
        _parse_filters(args.filter, table.schema),
        args.whole_seconds,
    )


def _build_option_parser(*flags: str, **settings: object) -> ArgumentParser:
    """One option, in the form in which several commands can share it."""
    holder = ArgumentParser(add_help=False)
    holder.add_argument(*flags, **settings)
    return holder


def _build_source_parser() -> ArgumentParser:
    holder = _build_option_parser(
        "-t",
        "--table-name",
        required=True,
        help="the table's name in the database or the index listing",
    )
    place = holder.add_mutually_exclusive_group(required=True)
    place.add_argument(
        "-c",
        "--credential-file",
        help="a YAML or JSON file with the database's connection settings",
    )
    place.add_argument(
        "--parquet", help="the path of a Parquet table to read instead of a database"
    )
    holder.add_argument(
        "--index-listing",
        help="a Parquet table that lists the indexes of the --parquet table",
    )
    holder.add_argument(
        "--max-connections",
        type=int,
        help="the most statements that the database gets at once",
    )
    return holder


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="skipscan",
        description="Dump the distinct tuples of chosen columns as JSON lines.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], int | None], *options: ArgumentParser
    ) -> None:
        name = run.__name__.replace("_", "-")
        commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        ).set_defaults(run=run)

    def flag(name: str, meaning: str) -> ArgumentParser:
        return _build_option_parser(name, action="store_true", help=meaning)

    def repeated(*flags: str, meaning: str) -> ArgumentParser:
        return _build_option_parser(
            *flags, action="append", default=[], help=f"{meaning}; may be repeated"
        )

    source = _build_source_parser()
    parquet = _build_option_parser(
        "--parquet", required=True, help="the path of the Parquet table"
    )
    columns = _build_option_parser(
        "--columns", nargs="+", required=True, help="the columns to dump, in order"
    )
    folder = _build_option_parser(
        "-i",
        "--input-directory",
        "--input_directory",
        required=True,
        help="the JSON lines to read",
    )
    output = _build_option_parser(
        "-o",
        "--output-directory",
        required=True,
        help="the folder to write, which must not exist",
    )
    filters = repeated(
        "-f",
        "--filter",
        meaning="a condition such as 'channel >= 1' or 'billed_on < June 2024'",
    )
    rule = _build_option_parser(
        "--no-force-index",
        dest="force_index",
        action="store_false",
        help="allow steps that no index has",
    )
    intervals = _build_option_parser(
        "-p",
        "--intervals",
        "--partitions",
        type=int,
        default=DEFAULT_INTERVALS,
        help="key ranges per database scan",
    )
    sort_column = _build_option_parser(
        "-s", "--sort-column", help="the column by which chunks are cut"
    )
    chunks = _build_option_parser(
        "-e",
        "--checkpoint-every",
        type=int,
        default=Chunking.every,
        help="sort values per chunk folder",
    )
    seconds = flag("--whole-seconds", "times have no fractions in the lines")
    pace = (
        flag("--resume", "continue a stopped run in its folder"),
        _build_option_parser(
            "--max-chunks", type=int, help="stop after this many chunks of a step"
        ),
        _build_option_parser(
            "--chunks-per-pass",
            type=int,
            help="how many chunks share one read of the source",
        ),
    )
    held = _build_option_parser(
        "--held",
        nargs="+",
        help="the columns that every key line has, if the lines do not agree on them",
    )
    added = _build_option_parser(
        "-a",
        "--column-to-add",
        required=True,
        help="the column by which the keys are widened",
    )
    quarantine = _build_option_parser(
        "--quarantine",
        help="a new folder for unusable lines, which otherwise fail the run",
    )
    schema = _build_option_parser(
        "--schema",
        help="the columns, as in 'device_id bigint, channel int', of a dump from elsewhere",
    )

    command(list_indexes, source)
    column = _build_option_parser(
        "-i", "--column", "--index", required=True, help="the column to enumerate"
    )
    command(first_column, source, column, output, filters, intervals, rule, seconds)
    command(
        add_column,
        *(
            source,
            folder,
            added,
            output,
            filters,
            sort_column,
            chunks,
            rule,
            seconds,
            quarantine,
            held,
            *pace,
        ),
        _build_option_parser(
            "--optional-keys",
            nargs="+",
            default=[],
            help="further keys, on which the lines that have them match",
        ),
        repeated("--value-filter", meaning="a condition on the added column"),
        _build_option_parser(
            "-p",
            "--partitions",
            dest="max_connections",
            type=int,
            help="the same as --max-connections",
        ),
    )
    command(
        fetch_rows,
        source,
        folder,
        columns,
        output,
        filters,
        sort_column,
        chunks,
        rule,
        quarantine,
        held,
        *pace,
    )
    command(
        recover_times,
        *(parquet, folder, held, added, output, chunks),
        _build_option_parser(
            "--quarantine",
            required=True,
            help="a new folder for unsound lines and lines without a time",
        ),
        _build_option_parser(
            "--unmatched",
            required=True,
            help="a new folder for the keys that match no row",
        ),
    )
    pin = _build_option_parser(
        "--pin",
        metavar="COLUMN",
        help="a rising id by which to leave out rows inserted during the run",
    )
    command(
        chain, source, columns, output, filters, chunks, intervals, rule, pin, *pace
    )
    command(dump, parquet, columns, output, filters, chunks, seconds, *pace)
    command(estimate, parquet, columns)
    command(
        follow,
        *(parquet, columns, filters),
        _build_option_parser(
            "-o",
            "--output-directory",
            required=True,
            help="a new folder, or the one of the run before",
        ),
        _build_option_parser(
            "--every",
            metavar="INTERVAL",
            help="keep running, and look for files this often, as in '5 minutes'",
        ),
    )
    command(verify, parquet, folder, filters, seconds, schema)
    command(repair, parquet, folder, filters, seconds, schema, sort_column)
    folders = _build_option_parser(
        "-i", "--input-directories", nargs="+", required=True, help="the dumps to merge"
    )
    command(compact, folders, output, schema, sort_column, chunks, quarantine)
    command(
        load,
        *(folder, schema),
        _build_option_parser(
            "--table-directory", required=True, help="the folder of the Parquet table"
        ),
        _build_option_parser(
            "--name",
            required=True,
            help="the name under which the dump's rows are kept",
        ),
        _build_option_parser(
            "--time-column", help="the column by whose month the rows are partitioned"
        ),
    )
    command(
        query,
        _build_option_parser(
            "name", help="the module and function, as in intervals.interval_profile"
        ),
        _build_option_parser(
            "-d",
            "--data-directory",
            required=True,
            help="the folder that holds the tables",
        ),
        _build_option_parser(
            "-o",
            "--output-directory",
            help="a new folder for the result; without it, the first rows are shown",
        ),
    )
    return parser
