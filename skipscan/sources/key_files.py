"""Read and validate untrusted JSON Lines input. Invalid lines are quarantined or fail the run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, col, desc, when
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from skipscan.errors import InvalidLinesError
from skipscan.functions.columns import select_columns, select_fields
from skipscan.functions.json_decode import (
    NULL_KEY,
    LineFormat,
    decode_lines,
    is_valid_record,
    flag_null_keys,
    with_member_names,
)
from skipscan.functions.literals import array_literal
from skipscan.functions.types import TIMESTAMP_TYPES
from skipscan.sources.files import NO_SUCCESS_MARKER_OPTIONS, Location, write_once
from skipscan.sources.jsonl import Dump, read_lines
from skipscan.sources.scratch import materialize


@dataclass(frozen=True)
class KeyFolder:
    """A folder of key files. A ``dump`` written by this library is read directly; otherwise each line is validated."""

    folder: Location
    line_format: LineFormat
    dump: Dump | None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        key_columns: Sequence[str] | None = None,
        optional_columns: Sequence[str] = (),
    ) -> KeyFolder:
        """Open a table's key files, whose lines must have all ``key_columns`` and may have any ``optional_columns``.

        If not specified, the columns come from the dump's metadata, or are inferred from the lines, which must agree.
        """
        # Reads are already recursive, and a "/*" glob would also match hidden subfolders.
        folder = Location(spark, path.removesuffix("/*"))
        dump = Dump.find(folder)
        if not key_columns and dump:
            key_columns, optional_columns = (
                dump.schema.names,
                optional_columns or dump.optional,
            )
        key_columns = key_columns or infer_key_columns(
            spark, folder.path, table_schema, optional_columns
        )
        columns = [
            *(name for name in key_columns if name not in optional_columns),
            *optional_columns,
        ]
        line_format = replace(
            build_key_format(table_schema, columns), optional=list(optional_columns)
        )
        if (
            dump
            and dump.whole_seconds
            and any(
                isinstance(field.dataType, TIMESTAMP_TYPES)
                for field in line_format.schema
            )
        ):
            raise InvalidLinesError(
                f"the times in {folder} lack their fractions and would miss rows; use recover-times"
            )
        return cls(folder, line_format, dump)

    @property
    def columns(self) -> list[str]:
        """The required columns, followed by the optional ones."""
        return self.line_format.schema.names

    @property
    def optional(self) -> list[str]:
        return list(self.line_format.optional)

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def is_distinct(self) -> bool:
        """Whether the metadata guarantees unique keys, without scanning the data."""
        return (
            self.dump is not None
            and self.dump.is_distinct
            and set(self.columns) == set(self.dump.schema.names)
        )

    def rows(self, quarantine_dir: str | None) -> DataFrame:
        """Read the typed keys, with nulls for missing optional columns.

        A line with a null key matches nothing. Without ``quarantine_dir`` it does not fail the run: the line is kept
        if the null is in a required column, and dropped if it is in an optional one.
        """
        if quarantine_dir is None and self.dump is not None:
            return select_columns(self.dump.rows(), self.columns)
        line_format = (
            self.line_format
            if quarantine_dir
            else replace(self.line_format, optional=self.columns)
        )
        decoded_df = decode_lines(
            read_lines(self.folder.spark, self.folder.path), line_format
        )
        if self.optional:
            decoded_df = flag_null_keys(decoded_df, self.optional)
            decoded_df = (
                decoded_df
                if quarantine_dir
                else decoded_df.where(col("status") != NULL_KEY)
            )
        return (
            handle_rejected_lines(decoded_df, quarantine_dir)
            .where(is_valid_record())
            .select("record.*")
        )


def build_key_format(
    table_schema: StructType, key_columns: Sequence[str]
) -> LineFormat:
    """Build the line format for the key columns. Integers widen to long, so any 64-bit key is valid, matched or not."""
    fields = [
        (
            StructField(field.name, LongType())
            if isinstance(field.dataType, IntegralType)
            else field
        )
        for field in select_fields(table_schema, key_columns)
    ]
    return LineFormat(StructType(fields))


def infer_key_columns(
    spark: SparkSession, path: str, table_schema: StructType, ignored: Sequence[str]
) -> list[str]:
    """Infer which table columns the JSON objects under ``path`` contain. Raise if lines disagree or none are found."""
    candidates = array_literal(
        [name for name in table_schema.names if name not in ignored], StringType()
    )
    names_df = with_member_names(read_lines(spark, path)).select(
        array_intersect("names", candidates).alias("names")
    )
    column_sets = [
        names
        for (names,) in names_df.distinct().orderBy(desc("names")).take(2)
        if names
    ]
    if len(column_sets) != 1:
        reason = (
            f"some lines have {column_sets[0]} and others {column_sets[1]}"
            if column_sets
            else "no line has a column of the table"
        )
        raise InvalidLinesError(
            f"in {path}, {reason}; state the keys with --held and --optional-keys"
        )
    return column_sets[0]


def get_valid_records(
    lines_df: DataFrame, line_format: LineFormat, quarantine_dir: str | None
) -> DataFrame:
    """Return the ``chunk_dir`` and ``record`` of each valid line. See :func:`handle_rejected_lines` for the rest."""
    decoded_df = handle_rejected_lines(
        decode_lines(lines_df, line_format), quarantine_dir
    )
    return decoded_df.where(is_valid_record()).select("chunk_dir", "record")


def handle_rejected_lines(
    decoded_df: DataFrame, quarantine_dir: str | None
) -> DataFrame:
    """Quarantine each rejected ``line`` with its ``file`` and ``reason``; without ``quarantine_dir``, raise on any.

    Returns the decoded lines without their raw text, materialized to avoid parsing them again. Quarantine output
    completed by an earlier attempt of the same run is not overwritten.
    """
    is_rejected = ~is_valid_record()
    decoded_df = materialize(
        decoded_df.withColumns(
            {name: when(is_rejected, col(name)) for name in ("file", "line")}
        )
    )
    rejected_df = decoded_df.where(is_rejected).select(
        "file", "line", col("status").alias("reason")
    )
    if quarantine_dir is not None:
        write_once(
            Location(decoded_df.sparkSession, quarantine_dir),
            rejected_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).json,
        )
    elif example := rejected_df.first():
        raise InvalidLinesError(
            f"{example.file} has an unusable line ({example.reason}): {example.line!r}"
        )
    return decoded_df.drop("file", "line")
