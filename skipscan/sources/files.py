"""Folder utilities and the output commit protocol for any file system that Spark supports.

A folder is complete once it contains a ``_SUCCESS`` marker, which may hold JSON metadata. A replacement folder is
staged under a hidden name and then moved into place. Existing output is never deleted: it is archived under
``_replaced``. Spark's readers skip all names that start with an underscore. Only one job at a time may write under a
given folder.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    replace,
    spark_partition_id,
    substring_index,
    url_decode,
    when,
)

from skipscan.errors import OutputExistsError

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
JOB_FILE = "_job.json"
REPLACED_DIR = "_replaced"
# Disable Spark's success marker. This module writes it instead, as it must not appear until a folder is fully in place.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_EMPTY_NAME = "~"
_LABELS, _LABEL_FILE = "_labels", "label.txt"
# File names are limited to 255 bytes, which must fit two names plus the suffix of an archived folder.
_MAX_NAME_LENGTH = 100
_MAX_THREADS = 8


class Location:
    """A file or folder path, resolved the same way as by Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded file URI, as reported by Spark."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, for libraries that do not go through Spark."""
        return self._system.makeQualified(self._handle).toUri().toASCIIString()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._system.makeQualified(self._handle).getParent().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def n_bytes(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._handle).getLength()

    def subfolders(self) -> list[str]:
        """Return the sorted names of non-hidden subfolders, or an empty list if this folder does not exist."""
        entries = self._system.listStatus(self._handle) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def move_to(self, target: Location) -> None:
        require_absent(target)
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self} to {target}")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_child(self, prefix: str, remove_at_exit: bool = False) -> Location:
        """Return a uniquely named child. Only these generated paths are ever deleted, never caller-supplied ones."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        if remove_at_exit:
            child.make_folder()
            self._system.deleteOnExit(child._handle)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Yield a uniquely named child and delete it when the context exits."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            self._system.delete(child._handle, True)

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


def for_each_folder(func: Callable, folders: Iterable) -> list:
    """Apply ``func`` to each folder and return the results. Uses a thread pool because the work is I/O-bound."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        return list(pool.map(func, folders))


def require_absent(folder: Location) -> None:
    if folder.exists():
        raise OutputExistsError(f"{folder} exists already")


def claim_output_folder(
    folder: Location, job_spec: Mapping[str, object], resume: bool
) -> None:
    """Create a job's output folder or, with ``resume``, reuse one created with an identical ``job_spec``."""
    spec_json = json.dumps(job_spec, indent=2, sort_keys=True, default=str)
    job_file = folder / JOB_FILE
    if not (resume and folder.exists()):
        require_absent(folder)
        job_file.write_text(spec_json)
    elif not job_file.exists() or job_file.read_text() != spec_json:
        raise OutputExistsError(
            f"{folder} was started with other keys or options, so it cannot be resumed with these"
        )


def is_finished(folder: Location) -> bool:
    return (folder / SUCCESS_MARKER).exists()


def mark_finished(
    folder: Location, metadata: Mapping[str, object] | None = None
) -> None:
    (folder / SUCCESS_MARKER).write_text(json.dumps(metadata) if metadata else "")


def finished_note(folder: Location) -> dict | None:
    """Return the metadata in a folder's success marker (possibly empty), or None if the folder is not finished."""
    if not is_finished(folder):
        return None
    text = (folder / SUCCESS_MARKER).read_text()
    return json.loads(text) if text.startswith("{") else {}


def archive_folder(folder: Location) -> None:
    """Move a folder, if it exists, under ``_replaced``, where it is hidden from readers but can be inspected."""
    if folder.exists():
        archive_dir = folder.parent / REPLACED_DIR
        archive_dir.make_folder()
        folder.move_to(archive_dir.new_child(folder.name))
        log.info("set %s aside under %s", folder, archive_dir)


def publish(
    staging_dir: Location,
    target: Location,
    metadata: Mapping[str, object] | None = None,
) -> None:
    """Move a staging folder into place and mark it finished. If nothing was staged, only the marker is written."""
    if staging_dir.exists():
        staging_dir.move_to(target)
    mark_finished(target, metadata)


def write_once(target: Location, write_fn: Callable[[str], None]) -> None:
    """Stage the output of ``write_fn`` and publish it to ``target``, unless an earlier attempt already finished."""
    if not is_finished(target):
        with target.parent.temporary_child("_writing") as staging_dir:
            write_fn(staging_dir.path)
            archive_folder(target)
            publish(staging_dir, target)


def repartition_by_folder(df: DataFrame, folder_column: str, lanes: int) -> DataFrame:
    """Shuffle rows so that a partitioned write gives each subfolder a few large files instead of one per task.

    Each subfolder's rows are salted into ``lanes`` buckets by source partition id, so even duplicate rows are spread
    out. Adaptive query execution further splits skewed buckets by size.
    """
    salted_df = df.withColumn("_lane", spark_partition_id() % lanes)
    return salted_df.hint("rebalance", folder_column, "_lane").drop("_lane")


def encode_folder_name(label: str, root: Location) -> str:
    """Encode any label as a non-hidden subfolder name under ``root``; :func:`decode_folder_column` reverses this.

    A label that is too long is shortened to a prefix and a hash, and stored in full under ``_labels``.
    """
    name = (
        re.sub(r"^_|[.~]", lambda match: f"%{ord(match[0]):02X}", quote(label, safe=""))
        or _EMPTY_NAME
    )
    if len(name) > _MAX_NAME_LENGTH:
        name = f"{re.sub('[^A-Za-z0-9]', '', label)[:32]}~{hashlib.sha256(label.encode()).hexdigest()[:32]}"
        if not (root / _LABELS / name).exists():
            (root / _LABELS / name / _LABEL_FILE).write_text(label)
    return name


def decode_folder_name(name: str, root: Location) -> str:
    """Decode a single folder name to its label. Scalar version of :func:`decode_folder_column`."""
    if name == _EMPTY_NAME:
        return ""
    is_shortened = "~" in name and (root / _LABELS / name).exists()
    return (
        (root / _LABELS / name / _LABEL_FILE).read_text()
        if is_shortened
        else unquote(name)
    )


def decode_folder_column(name: Column, root: Location) -> Column:
    special_names = [_EMPTY_NAME, *(root / _LABELS).subfolders()]
    labels_by_name = from_json(
        lit(
            json.dumps(
                {
                    encoded: decode_folder_name(encoded, root)
                    for encoded in special_names
                }
            )
        ),
        "map<string,string>",
    )
    return coalesce(labels_by_name[name], _percent_decode(name))


def input_folder_name() -> Column:
    """Return a column with the parent folder name of each row's input file."""
    return _percent_decode(
        substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    )


def _percent_decode(text: Column) -> Column:
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)
