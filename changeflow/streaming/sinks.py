"""Stream sinks that survive restarts and replays."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.columns import row_json
from changeflow.sinks.versioned import (
    VERSION_WIDTH, _fs, committed_attempt, write_once, write_version,
)


def start(df: DataFrame, checkpoint: str, writer_fn=None, fmt: str | None = None,
          path: str | None = None, partition_by=(), available_now: bool = True,
          processing_time: str | None = None, output_mode: str = "append",
          name: str | None = None) -> StreamingQuery:
    """Start a streaming query with a checkpoint, either into a file sink or ``foreachBatch``."""
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    if writer_fn is not None:
        w = w.foreachBatch(writer_fn)
        return w.start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format(fmt or "parquet").start(path)


def print_lines(rows: DataFrame, line: str | Column) -> None:
    """Print ``line`` of every row from the tasks that read it, one call for each Arrow batch."""
    def show(batches):
        for batch in batches:
            if batch.num_rows:
                print("\n".join(map(str, batch.column(0).to_pylist())))
            yield batch.slice(0, 0)
    text = rows.select(F.col(line) if isinstance(line, str) else line).toDF("line")
    text.mapInArrow(show, "line string").write.format("noop").mode("overwrite").save()


def batch_folder_writer(out_dir: str, print_rows: bool = False):
    """A ``foreachBatch`` function writing each micro-batch to its own folder.

    The folder is named by the batch id. A replayed batch whose folder holds a
    completed attempt is skipped; a failed attempt is left unused. Either way
    each batch's rows are visible once.
    With ``print_rows``, every row written is printed by the task that reads it
    back from the files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/batch={batch_id:0{VERSION_WIDTH}d}"
        if committed_attempt(batch.sparkSession, folder):
            return
        path = write_once(batch, folder)
        if print_rows:
            print_lines(batch.sparkSession.read.parquet(path), row_json(F.struct("*")))
    return write


def result_writer(out_dir: str, result):
    """A ``foreachBatch`` function that replaces a published result after each micro-batch.

    For streaming aggregates in ``complete`` mode: ``result`` derives the new result from all
    groups so far. Each batch writes its own version, so a replayed one changes nothing.
    """
    def write(groups: DataFrame, batch_id: int) -> None:
        groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_version(result(groups), out_dir, batch_id + 1)
        finally:
            groups.unpersist()
    return write


def read_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Everything written by :func:`batch_folder_writer` (empty if nothing was written)."""
    fs, p, _ = _fs(spark, out_dir)
    names = [f.name for f in schema.fields]
    paths = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            done = committed_attempt(spark, st.getPath().toString())
            if st.isDirectory() and st.getPath().getName().startswith("batch=") and done:
                paths.append(done)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*names)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded run to finish and surface its error, if any."""
    query.awaitTermination()
    return query


def run_counting_late(query: StreamingQuery, every_seconds: int = 10) -> int:
    """Wait for a run to finish; the rows its stateful operators dropped as late.

    Spark keeps the progress of the last hundred micro-batches only, so it is
    read while the query runs.
    """
    late: dict[int, int] = {}

    def read() -> None:
        for progress in query.recentProgress:
            late[progress["batchId"]] = sum(
                op.get("numRowsDroppedByWatermark", 0) for op in progress["stateOperators"])

    while not query.awaitTermination(every_seconds):
        read()
    read()
    return sum(late.values())
