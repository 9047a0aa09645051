"""Backfill a streaming job's output by replaying historical raw data."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import lit

from castmart.functions.times import epoch_micros
from castmart.plans.transform import filter_by_days
from castmart.session import run_concurrently
from castmart.sources.dataset import read_table
from castmart.sources.tables import copy_into
from castmart.streaming.backlog import Batch, split_backlog
from castmart.streaming.job import StreamingJob, StreamingJobReport


def replay(
    job: StreamingJob, data_dir: str, end_feed: bool = True
) -> StreamingJobReport:
    """Feed the raw tables of ``data_dir`` to a job whose warehouse has an empty raw layer.

    The rows are copied in unchanged and in landing order, in batches within the job's limit.
    The job is stopped after each and resumes from its checkpoint. With ``end_feed`` everything
    still open is published after the last one; without it the job can go on to live files.
    """
    if any(job.warehouse.table(name).days() for name in job.follows):
        raise ValueError(
            f"a replay needs an empty raw layer, unlike that of {job.warehouse.root}"
        )
    source_dfs = {name: read_table(job.spark, data_dir, name) for name in job.follows}
    batches = split_backlog(source_dfs, job.limit)

    def copy_batch(name: str, batch: Batch) -> None:
        is_in_batch = epoch_micros("landed_at").between(batch.first, batch.last)
        batch_df = filter_by_days(source_dfs[name], batch.days(name)).filter(
            is_in_batch
        )
        output_df = batch_df.withColumn("snapshot", lit(f"replay{batch.last}"))
        copy_into(job.warehouse.table(name), output_df)

    progress = []
    for batch in batches:
        run_concurrently(
            job.spark, *[partial(copy_batch, name, batch) for name in source_dfs]
        )
        is_last = batch is batches[-1]
        if is_last and end_feed:
            job.advance_clock()
        progress += job.run_batch(flush=is_last)
    return job.report(progress)
