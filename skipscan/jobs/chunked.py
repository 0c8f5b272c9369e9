"""Write a dump as key-ordered chunk folders, each acting as a checkpoint that a later run can resume from."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skipscan.errors import DumpError
from skipscan.functions.columns import int_div
from skipscan.operators.chunks import ChunkPlan
from skipscan.sources.files import (
    Location,
    claim_output_folder,
    finished_note,
    for_each_folder,
    is_finished,
    publish,
    archive_folder,
)
from skipscan.sources.jsonl import FOLDER_ID_COLUMN, Dump, stage_subfolders
from skipscan.sources.scratch import materialize_parts, scratch_scope
from skipscan.sources.small_tables import iter_batches

log = logging.getLogger(__name__)

_WAVES_PER_PASS = 16
_MAX_CONCURRENT_WAVES = 8


@dataclass(frozen=True)
class Pace:
    """Execution options for a chunked write.

    Attributes:
        resume: whether to resume earlier output of the same job, keeping its completed chunks.
        max_chunks: maximum number of chunks to write, leaving the rest to a later run.
        chunks_per_pass: maximum number of chunks that share one key-range scan; the default depends on the source.
            Each pass materializes its rows once and then commits its chunks sequentially, in key order.
        before_chunk: callback invoked with the chunk's folder and the total chunk count just before it is published.
        attempt: attempt number recorded on completed chunks; defaults to the highest in the output folder plus one.
    """

    resume: bool = False
    max_chunks: int | None = None
    chunks_per_pass: int | None = None
    before_chunk: Callable[[Location, int], None] = lambda folder, n_chunks: None
    attempt: int | None = None

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.max_chunks, self.chunks_per_pass)
        ):
            raise DumpError("a run and a pass must each take at least one chunk")


def write_chunks(
    read_range: Callable[[Column], DataFrame],
    plan: ChunkPlan,
    dump: Dump,
    job_metadata: Mapping[str, object],
    pace: Pace = Pace(),
) -> None:
    """Write the plan's pending chunks and mark the dump as complete once all chunks are written.

    ``read_range`` returns the rows matching a range predicate on the sort column. ``job_metadata`` is stored with the
    dump and must match when resuming.
    """
    root = dump.folder
    folder_names = plan.folder_names
    claim_output_folder(
        root,
        {**job_metadata, "whole_seconds": dump.whole_seconds, **_describe_plan(plan)},
        pace.resume,
    )
    completed = get_completed_chunks(root)
    marker = {"run": pace.attempt or max(completed.values(), default=0) + 1}
    pending_ids = [
        chunk_id for chunk_id, name in enumerate(folder_names) if name not in completed
    ]
    selected_ids = pending_ids[: pace.max_chunks]
    for chunk_ids in _split_into_passes(selected_ids, pace.chunks_per_pass):
        df = read_range(plan.spanning(chunk_ids[0], chunk_ids[-1])).withColumn(
            FOLDER_ID_COLUMN, plan.chunk_id()
        )
        with root.temporary_child("_writing") as staging, closing(
            _stage_chunks(df, chunk_ids, dump, staging)
        ) as chunks:
            for chunk_id, staged in chunks:
                pace.before_chunk(root / folder_names[chunk_id], len(folder_names))
                archive_folder(root / folder_names[chunk_id])
                publish(staged, root / folder_names[chunk_id], marker)
                log.info(
                    "%s: finished chunk %d of %d", root, chunk_id + 1, len(folder_names)
                )
    if selected_ids == pending_ids and not is_finished(root):
        dump.finish()


def _stage_chunks(
    df: DataFrame, chunk_ids: Sequence[int], dump: Dump, staging: Location
) -> Iterator[tuple[int, Location]]:
    """Stage consecutive chunks, yielding each chunk's ID and location in order as soon as it is written.

    Rows are materialized once, partitioned by wave (a batch of chunks). Each wave is a separate Spark job that reads
    only its partition, so earlier waves survive a failure. Waves run concurrently so small ones leave no cores idle.
    """
    spark = df.sparkSession
    waves = list(iter_batches(chunk_ids, -(-len(chunk_ids) // _WAVES_PER_PASS)))

    def stage_wave(wave_df: DataFrame, wave: Sequence[int]) -> dict[int, Location]:
        return stage_subfolders(wave_df, dump.line(), staging / str(wave[0]), wave)

    with scratch_scope(spark), ThreadPoolExecutor(_MAX_CONCURRENT_WAVES) as pool:
        wave_id = int_div(col(FOLDER_ID_COLUMN) - chunk_ids[0], len(waves[0]))
        wave_dfs = (
            materialize_parts(df, wave_id, len(waves)) if len(waves) > 1 else [df]
        )
        futures = [
            pool.submit(inheritable_thread_target(spark)(stage_wave), wave_df, wave)
            for wave_df, wave in zip(wave_dfs, waves)
        ]
        try:
            for future in futures:
                yield from future.result().items()
        finally:
            pool.shutdown(cancel_futures=True)


def get_completed_chunks(root: Location) -> dict[str, int]:
    """Map each completed chunk's folder name to the 1-based number of the run that completed it."""
    folder_names = root.subfolders()
    markers = for_each_folder(finished_note, [root / name for name in folder_names])
    return {
        name: marker.get("run", 1)
        for name, marker in zip(folder_names, markers)
        if marker is not None
    }


def _describe_plan(plan: ChunkPlan) -> dict[str, object]:
    digest = hashlib.sha256(repr(plan.bounds).encode()).hexdigest()
    return {"sort_column": plan.column, "n_chunks": len(plan.bounds), "bounds": digest}


def _split_into_passes(
    chunk_ids: Sequence[int], max_size: int | None
) -> Iterator[list[int]]:
    """Yield batches of consecutive chunk IDs, limited to ``max_size`` IDs each if given."""
    batch: list[int] = []
    for chunk_id in chunk_ids:
        if batch and (chunk_id != batch[-1] + 1 or len(batch) == max_size):
            yield batch
            batch = []
        batch.append(chunk_id)
    if batch:
        yield batch
