"""Backfill a streaming job from an archived log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.intervals import Interval
from platetrace.sources.landing import Landing
from platetrace.streaming.base import StreamJob


def replay(job: StreamJob, passages: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay the log through the job in ingest time order, and return the job's result.

    The log is landed in ``<job folder>/landing``, where live extraction can continue afterwards.
    It is split into ``num_batches``; the job stops after each and resumes from its checkpoint.
    Rerunning the backfill resumes after the last landed interval.
    """
    landing = Landing(job.spark, f"{job.folder}/landing")
    if resume_from := landing.complete_until():
        passages = passages.filter(F.col("ingest_time") >= F.lit(resume_from))
    ingest_s = F.unix_seconds("ingest_time")
    min_s, max_s = passages.agg(F.min(ingest_s), F.max(ingest_s)).first()
    if min_s is None:
        job.drain(landing.read_stream())
    else:
        for _ in landing.land_in_turn(
            passages, Interval.from_seconds(min_s, max_s + 1), num_batches
        ):
            job.drain(landing.read_stream())
    return job.read()
