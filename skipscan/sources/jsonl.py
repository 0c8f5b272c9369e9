"""Read and write JSON Lines folders, either flat or with one subfolder per chunk or extract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skipscan.errors import DumpError, IncompleteDumpError
from skipscan.functions.json_encode import encode_json_line
from skipscan.sources.files import (
    JOB_FILE,
    NO_SUCCESS_MARKER_OPTIONS,
    Location,
    input_folder_name,
    finished_note,
    for_each_folder,
    repartition_by_folder,
    mark_finished,
    publish,
    require_absent,
    archive_folder,
)

READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
# Partition column that the writers below use to route each row to its subfolder.
FOLDER_ID_COLUMN = "_folder_no"

# Maximum subfolders per write task. Above this, rows are repartitioned first to avoid small files.
_SUBFOLDERS_PER_TASK = 16
_MIN_SALT_BUCKETS = 4
_METADATA_FIELDS = ("is_distinct", "whole_seconds", "optional")


@dataclass(frozen=True)
class Dump:
    """A JSON Lines output folder and its metadata.

    Attributes:
        schema: the JSON fields and their types, in the order they were added.
        is_distinct: whether the writer guaranteed unique lines, which lets the next step skip a shuffle.
        whole_seconds: whether timestamps were truncated to seconds, and so may no longer match the source rows.
        optional: fields that are omitted from a line when null.
    """

    folder: Location
    schema: StructType
    is_distinct: bool = False
    whole_seconds: bool = False
    optional: Sequence[str] = ()

    @classmethod
    def find(cls, folder: Location) -> Dump | None:
        """Return the completed dump in a folder, or None if the folder is missing or was written by another tool."""
        metadata = finished_note(folder)
        if metadata is None and (folder / JOB_FILE).exists():
            raise IncompleteDumpError(
                f"the run that writes {folder} has not finished; resume it first"
            )
        if not metadata or "schema" not in metadata:
            return None
        properties = {
            name: metadata[name] for name in _METADATA_FIELDS if name in metadata
        }
        return cls(folder, StructType.fromJson(metadata["schema"]), **properties)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Dump:
        """Like :meth:`find`, but raise ``DumpError`` if no dump is found."""
        dump = cls.find(Location(spark, path))
        if dump is None:
            raise DumpError(f"{path} is not a dump that records its columns")
        return dump

    def finish(self) -> Dump:
        """Mark the folder as complete and save the metadata that :meth:`open` needs."""
        properties = {name: getattr(self, name) for name in _METADATA_FIELDS}
        mark_finished(self.folder, {"schema": self.schema.jsonValue(), **properties})
        return self

    def line(self) -> Column:
        """Return an expression that serializes a row as a JSON line in this dump's format."""
        return encode_json_line(self.schema, self.whole_seconds, self.optional)

    def rows(self, folder_column: str | None = None) -> DataFrame:
        """Read the typed rows, adding each row's subfolder name as ``folder_column`` if given."""
        df = read_jsonl(self.folder.spark, self.folder.path, self.schema)
        return (
            df.select("*", input_folder_name().alias(folder_column))
            if folder_column
            else df
        )

    def lines(self) -> DataFrame:
        return read_lines(self.folder.spark, self.folder.path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read typed rows recursively from ``path``, without partition discovery. A malformed line fails the job."""
    options = {
        **READ_OPTIONS,
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "allowSingleQuotes": "false",
    }
    return spark.read.schema(schema).options(**options).json(path)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read every raw ``line`` under the paths, with its source ``file`` and parent folder name (``chunk_dir``)."""
    return with_source_file(spark.read.options(**READ_OPTIONS).text(list(paths)))


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Project a batch or streaming text source to the columns that :func:`read_lines` returns."""
    file = col("_metadata.file_path")
    return text_df.select(
        file.alias("file"),
        input_folder_name().alias("chunk_dir"),
        col("value").alias("line"),
    )


def write_jsonl(
    rows: DataFrame, path: str, whole_seconds: bool = False, is_distinct: bool = False
) -> Dump:
    """Write rows to a new folder. ``is_distinct`` declares that there are no duplicates; this is not verified."""
    folder = Location(rows.sparkSession, path)
    require_absent(folder)
    stage_jsonl(rows, folder.path, whole_seconds)
    return Dump(
        folder, rows.schema, is_distinct and not whole_seconds, whole_seconds
    ).finish()


def stage_jsonl(rows: DataFrame, path: str, whole_seconds: bool = False) -> None:
    """Write rows to a new folder without marking it as complete."""
    rows.select(
        encode_json_line(rows.schema, whole_seconds).alias("line")
    ).write.options(**NO_SUCCESS_MARKER_OPTIONS).text(path)


def write_dumps_concurrently(
    dfs_by_subfolder: Mapping[str, DataFrame], root: Location
) -> None:
    """Write dumps with different schemas to new subfolders concurrently, so small ones do not leave cores idle."""
    root.make_folder()

    def write_dump(name: str) -> Dump:
        return write_jsonl(dfs_by_subfolder[name], (root / name).path)

    # Each writer gets its own copy of the job group and other local properties, which threads must not share.
    writers = {
        name: inheritable_thread_target(root.spark)(write_dump)
        for name in dfs_by_subfolder
    }
    for_each_folder(lambda name: writers[name](name), writers)


def write_subfolders(
    rows: DataFrame,
    root: Location,
    folder_names: Mapping[int, str],
    line: Column | None = None,
) -> None:
    """Write rows to subfolders in one Spark job, using ``folder_names`` to map ``FOLDER_ID_COLUMN`` to a name.

    Each row is serialized with the ``line`` expression, which defaults to its other columns as JSON. Subfolders with
    no rows are still created. An existing subfolder is archived, but only after its replacement has been written.
    """
    line = (
        encode_json_line(rows.drop(FOLDER_ID_COLUMN).schema) if line is None else line
    )
    with root.temporary_child("_writing") as staging:
        staged = stage_subfolders(rows, line, staging, list(folder_names))

        def publish_subfolder(folder_id: int) -> None:
            archive_folder(root / folder_names[folder_id])
            publish(staged[folder_id], root / folder_names[folder_id])

        for_each_folder(publish_subfolder, folder_names)


def stage_subfolders(
    rows: DataFrame, line: Column, staging: Location, folder_ids: Sequence[int]
) -> dict[int, Location]:
    """Stage lines partitioned by ``FOLDER_ID_COLUMN``. Return the location for each ID, even if it has no rows."""
    staged = {
        folder_id: staging / f"{FOLDER_ID_COLUMN}={folder_id}"
        for folder_id in folder_ids
    }
    if len(folder_ids) > _SUBFOLDERS_PER_TASK:
        parallelism = staging.spark.sparkContext.defaultParallelism
        rows = repartition_by_folder(
            rows,
            FOLDER_ID_COLUMN,
            lanes=max(_MIN_SALT_BUCKETS, parallelism // len(folder_ids)),
        )
    if len(folder_ids) == 1:
        # Skip partitionBy, which would sort the rows even though there is only one output partition.
        rows.select(line.alias("line")).write.options(**NO_SUCCESS_MARKER_OPTIONS).text(
            staged[folder_ids[0]].path
        )
    else:
        rows.select(FOLDER_ID_COLUMN, line.alias("line")).write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        ).partitionBy(FOLDER_ID_COLUMN).text(staging.path)
    return staged
