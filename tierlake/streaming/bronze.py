"""Keep bronze current as trip files arrive.

Each micro-batch holds whole files.  For every period in the batch the
newest file seen so far (latest ``published_at``, ties to the larger
``file_id``, empty placeholders never) replaces that period's bronze
partition through one dynamic-overwrite write, so a file's rows are
committed together or not at all, and replaying a batch writes the same
partitions again.  A file older than the one already loaded for its period
is skipped.  The stream's checkpoint records which files were processed, so
a restarted stream resumes with the next file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.plans.lake import Lake
from tierlake.plans.pipeline import BRONZE
from tierlake.sources.trips import LOAD_FIRST, LOAD_LAST
from tierlake.streaming.sources import require_known_files


def _newer(a, b) -> bool:
    """Whether manifest row ``a`` supersedes ``b`` (later publication, ties larger id)."""
    return (a.published_at, a.file_id) > (b.published_at, b.file_id)


def ingest_batch(lake: Lake, manifest: DataFrame, first: str, last: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        info = {r.file_id: r for r in manifest.select("file_id", "period", "published_at", "byte_size").collect()}
        require_known_files(batch)
        batch = batch.filter(F.col("period").between(first, last))
        # Which files the batch holds: a metadata-only pass (no data columns read).
        ids = [r.file_id for r in batch.select("file_id").distinct().collect() if r.file_id is not None]
        loaded = lake.loaded_files(*BRONZE)
        chosen: dict[str, object] = {}
        for fid in ids:
            m = info[fid]
            if m.published_at is None or m.byte_size == 0:
                continue
            current = info.get(loaded.get(m.period))
            if current is not None and current.file_id != fid and _newer(current, m):
                continue
            if m.period not in chosen or _newer(m, chosen[m.period]):
                chosen[m.period] = m
        if not chosen:
            return
        keep = [m.file_id for m in chosen.values()]
        rows = batch.filter(F.col("file_id").isin(keep)).withColumnRenamed("period", "source_period")
        lake.replace_partitions(rows.drop("file_id", "file_name"), *BRONZE, "source_period")
        periods = list(chosen)
        counts = {r.source_period: r.n for r in lake.read(*BRONZE).filter(
            F.col("source_period").isin(periods)).groupBy("source_period").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        lake.log_loads(*BRONZE, [(m.period, m.file_id, counts.get(m.period, 0)) for m in chosen.values()])

    return write


def run_bronze_ingest(
    stream: DataFrame, lake: Lake, manifest: DataFrame, checkpoint: str,
    first: str = LOAD_FIRST, last: str = LOAD_LAST, available_now: bool = True,
) -> StreamingQuery:
    """Start the bronze ingest; bronze stays readable by name while it runs."""
    w = (stream.writeStream.foreachBatch(ingest_batch(lake, manifest, first, last))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
