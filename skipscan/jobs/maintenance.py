"""Maintenance jobs for completed dumps: compaction, verification, repair and loading into a typed table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit, zeroifnull
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from skipscan.errors import InvalidColumnError, DumpError
from skipscan.functions.columns import col, select_columns, get_column_type
from skipscan.functions.json_decode import LineFormat, decode_lines, is_valid_record
from skipscan.functions.literals import array_literal, range_index
from skipscan.functions.times import WHOLE_SECONDS_PATTERN
from skipscan.jobs.chunked import get_completed_chunks, write_chunks
from skipscan.jobs.steps import get_step_folder
from skipscan.operators.chunks import Chunking, ChunkPlan
from skipscan.operators.compare import reconcile
from skipscan.sources.files import (
    Location,
    finished_note,
    encode_folder_name,
    decode_folder_name,
    publish,
    require_absent,
    archive_folder,
)
from skipscan.sources.jsonl import FOLDER_ID_COLUMN, Dump, read_lines, write_subfolders
from skipscan.sources.key_files import get_valid_records
from skipscan.sources.scratch import materialize, scratch_scope
from skipscan.sources.small_tables import create_small_df
from skipscan.sources.stored import MONTH_COLUMN, stage_parquet


def compact_dumps(
    spark: SparkSession,
    input_dirs: Sequence[str],
    output_dir: str,
    line_format: LineFormat,
    sort_column: str,
    chunking: Chunking = Chunking(),
    quarantine_dir: str | None = None,
) -> Dump:
    """Merge and deduplicate several dumps into new chunks. ``quarantine_dir`` is required if any line is invalid."""
    _validate_sort_column(line_format, sort_column)
    for path in filter(None, [output_dir, quarantine_dir]):
        require_absent(Location(spark, path))
    truncation_flags = {
        input_dump.whole_seconds
        for path in input_dirs
        if (input_dump := Dump.find(Location(spark, path)))
    }
    if len(truncation_flags) > 1:
        raise DumpError(
            "dumps with and without the fractions of their times cannot be merged"
        )
    is_truncated = (
        any(truncation_flags) or line_format.time_spelling == WHOLE_SECONDS_PATTERN
    )
    dump = Dump(
        Location(spark, output_dir), line_format.schema, whole_seconds=is_truncated
    )
    with scratch_scope(spark):
        tuples_df = get_valid_records(
            read_lines(spark, *input_dirs), line_format, quarantine_dir
        ).select("record.*")
        plan = ChunkPlan.of(tuples_df, sort_column, chunking)
        write_chunks(
            tuples_df.distinct().where, plan, dump, {"compacted": list(input_dirs)}
        )
    return dump


def summarize_chain_chunks(spark: SparkSession, chain_dir: str) -> DataFrame:
    """Read a completed multi-step chain and report each chunk's key range, line count and successful attempt."""
    root, reports = Location(spark, chain_dir), []
    for run_no in range(2, len(root.subfolders()) + 1):
        dump = Dump.open(spark, get_step_folder(root, run_no).path)
        key = col(dump.schema.names[0])
        stats_df = dump.rows("_chunk").groupBy("_chunk")
        stats_df = stats_df.agg(
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            count("*").alias("n"),
        )
        attempts_df = create_small_df(
            spark,
            get_completed_chunks(dump.folder).items(),
            "_chunk string, attempt_no int",
        )
        reports.append(
            attempts_df.join(stats_df, "_chunk", "left").withColumn(
                "run_no", lit(run_no)
            )
        )
    if not reports:
        raise DumpError(f"{chain_dir} is not a chain with chunked steps")
    chunk_id = F.col("_chunk").cast("long").alias("chunk_id")
    n_lines = zeroifnull("n").alias("n_lines")
    return reduce(DataFrame.union, reports).select(
        "run_no", chunk_id, "first_key", "last_key", n_lines, "attempt_no"
    )


def verify_dump(
    dump_dir: str, expected_df: DataFrame, line_format: LineFormat
) -> dict[str, int]:
    """Count a dump's missing tuples (``missing``), unexpected tuples (``surplus``) and invalid lines (``unsound``)."""
    spark = expected_df.sparkSession
    with scratch_scope(spark):
        decoded_df = materialize(
            decode_lines(read_lines(spark, dump_dir), line_format).select(
                "status", "record"
            )
        )
        diff_df = reconcile(
            decoded_df.where(is_valid_record()).select("record.*"), expected_df
        )
        counts = dict(diff_df.groupBy("finding").count().collect())
        return {
            "missing": 0,
            "surplus": 0,
            **counts,
            "unsound": decoded_df.where(~is_valid_record()).count(),
        }


def repair_dump(
    dump_dir: str, expected_df: DataFrame, line_format: LineFormat, sort_column: str
) -> DataFrame:
    """Repair a chunked dump to contain exactly the tuples in ``expected_df``, rewriting only the affected folders.

    A folder's key range runs from its minimum valid key to the start of the next range, so a missing folder's keys are
    assigned to an adjacent folder. Folders with invalid lines or mismatched tuples are rewritten, and folders with no
    valid lines are dropped. Rewritten and dropped folders are archived under ``_replaced``.

    Returns each remaining ``chunk_dir`` with ``is_rewritten`` and its line counts ``n_before`` and ``n_after``.
    """
    _validate_sort_column(line_format, sort_column)
    spark = expected_df.sparkSession
    schema = line_format.schema
    root = Location(spark, dump_dir)
    subfolders = root.subfolders()
    with scratch_scope(spark):
        decoded_df = materialize(
            decode_lines(read_lines(spark, root.path), line_format).select(
                "chunk_dir", "record"
            )
        )
        folders = [
            folder
            for folder in _summarize_folders(decoded_df, sort_column, subfolders)
            if folder.n_sound
        ]
        folder_names = [folder.chunk_dir for folder in folders]

        current_folder_id = range_index(
            F.col("chunk_dir"), folder_names, StringType()
        ).alias(FOLDER_ID_COLUMN)
        current_df = decoded_df.where(F.col("record").isNotNull()).select(
            "record.*", current_folder_id
        )
        target_folder_id = _folder_index_for_key(
            root, folders, col(sort_column), get_column_type(schema, sort_column)
        )
        target_df = select_columns(expected_df, schema.names).withColumn(
            FOLDER_ID_COLUMN, target_folder_id
        )
        mismatched_ids = {
            folder_id
            for (folder_id,) in reconcile(current_df, target_df)
            .select(FOLDER_ID_COLUMN)
            .distinct()
            .collect()
        }
        needs_rewrite = [
            folder_id in mismatched_ids or folder.n_sound < folder.n_lines
            for folder_id, folder in enumerate(folders)
        ]

        folders_to_rewrite = {
            folder_id: name
            for folder_id, name in enumerate(folder_names)
            if needs_rewrite[folder_id]
        }
        if folders_to_rewrite:
            tuples_df = target_df.where(
                get(array_literal(needs_rewrite, BooleanType()), FOLDER_ID_COLUMN)
            ).distinct()
            write_subfolders(tuples_df, root, folders_to_rewrite)
    for name in set(subfolders) - set(folder_names):
        archive_folder(root / name)

    report_rows = [
        (folder.chunk_dir, is_rewritten, folder.n_lines)
        for folder, is_rewritten in zip(folders, needs_rewrite)
    ]
    report_df = create_small_df(
        spark, report_rows, "chunk_dir string, is_rewritten boolean, n_before long"
    )
    line_counts_df = (
        read_lines(spark, root.path)
        .groupBy("chunk_dir")
        .agg(count("*").alias("n_after"))
    )
    return report_df.join(line_counts_df, "chunk_dir", "left").withColumn(
        "n_after", zeroifnull("n_after")
    )


def _summarize_folders(
    decoded_df: DataFrame, sort_column: str, subfolders: Sequence[str]
) -> list[Row]:
    """Return the line counts and minimum key of each non-empty folder, sorted by name."""
    summary_df = decoded_df.groupBy("chunk_dir").agg(
        count("*").alias("n_lines"),
        count("record").alias("n_sound"),
        F.min(F.col("record")[sort_column]).alias("start"),
    )
    folders = sorted(summary_df.collect())
    if not {folder.chunk_dir for folder in folders} <= set(subfolders):
        raise DumpError(
            "only a dump whose files all lie directly in chunk folders can be repaired"
        )
    return folders


def _folder_index_for_key(
    root: Location, folders: Sequence[Row], key: Column, key_type: DataType
) -> Column:
    """Return the index of the folder whose range contains the key. If lower bounds tie, use the first by name."""
    folder_id_by_bound: dict[object, int] = {}
    for folder_id, folder in sorted(
        enumerate(folders),
        key=lambda entry: decode_folder_name(entry[1].chunk_dir, root),
    ):
        folder_id_by_bound.setdefault(folder.start, folder_id)
    lower_bounds = sorted(folder_id_by_bound)
    folder_ids = array_literal(
        [folder_id_by_bound[bound] for bound in lower_bounds], IntegerType()
    )
    return get(folder_ids, range_index(key, lower_bounds, key_type))


def load_dump(
    spark: SparkSession,
    dump_dir: str,
    table_dir: str,
    dump_name: str,
    line_format: LineFormat,
    time_column: str | None,
) -> DataFrame:
    """Load a dump's valid lines into a Parquet table and return the table, including each row's ``chunk_dir``.

    The table is partitioned by ``dump_name`` and by the month of the time column. Reloading the same files is a no-op;
    if they have changed, for example after a repair, the dump's partition is overwritten. Invalid lines are written to
    ``_quarantine`` in that partition. Very long names are shortened; ``decode_folder_column`` restores them.
    """
    lines_df = read_lines(spark, dump_dir)
    marker = {"files": _compute_files_digest(lines_df)}
    table_root = Location(spark, table_dir)
    partition = table_root / f"dump_name={encode_folder_name(dump_name, table_root)}"
    if finished_note(partition) != marker:
        with scratch_scope(spark), table_root.temporary_child("_writing") as staging:
            valid_df = get_valid_records(
                lines_df, line_format, (staging / "quarantine").path
            )
            stage_parquet(
                valid_df.select("chunk_dir", "record.*"),
                (staging / "rows").path,
                time_column,
            )
            (staging / "quarantine").move_to(staging / "rows" / "_quarantine")
            archive_folder(partition)
            publish(staging / "rows", partition, marker)
    schema = StructType(
        [StructField("chunk_dir", StringType()), *line_format.schema.fields]
    )
    return spark.read.schema(
        schema.add("dump_name", "string").add(MONTH_COLUMN, "integer")
    ).parquet(table_root.path)


def _compute_files_digest(lines_df: DataFrame) -> str:
    """Hash the input file paths to detect changes. Dump files are immutable, and rewrites produce new file names."""
    return hashlib.sha256("\n".join(sorted(lines_df.inputFiles())).encode()).hexdigest()


def _validate_sort_column(line_format: LineFormat, sort_column: str) -> None:
    if (
        sort_column not in line_format.schema.names
        or sort_column in line_format.optional
    ):
        raise InvalidColumnError(
            f"the sort column {sort_column!r} must be a member that every sound line has"
        )
