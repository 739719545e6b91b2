"""Idempotent per-micro-batch writes."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardlane import settings
from cardlane.sources.sinks import replace_partitions

LOAD_ID = "load_id"
# Messages per parsing task when a micro-batch is spread.
ROWS_PER_TASK = 2_000
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def batch_tasks(spark: SparkSession, max_rows: int = settings.MAX_MESSAGES_PER_TRIGGER, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks that a micro-batch of at most ``max_rows`` messages keeps busy, and never more than the cores."""
    return max(1, min(spark.sparkContext.defaultParallelism, -(-max_rows // rows_per_task)))


def start_query(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream query; ``trigger`` defaults to one micro-batch every 10 seconds.

    Spark doesn't merge small shuffle partitions in stream queries, and each costs a task (and, with
    state, a file) in every micro-batch. So the query gets as many as a micro-batch fills. It keeps
    the settings of the moment it starts, hence the session's own are put back.

    Its state is kept in RocksDB, where a micro-batch touches only the keys that it changes; Spark's
    default store copies all of them each time. A query that goes on from a checkpoint keeps its store.
    """
    partitions = "spark.sql.shuffle.partitions"
    settings_of_query = {partitions: str(min(int(spark.conf.get(partitions)), batch_tasks(spark))), **STATE_STORE}
    before = {name: spark.conf.get(name, None) for name in settings_of_query}
    for name, value in settings_of_query.items():
        spark.conf.set(name, value)
    try:
        writer = writer.option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": settings.TRIGGER_INTERVAL})).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def spread_batch(batch: DataFrame, max_rows: int = settings.MAX_MESSAGES_PER_TRIGGER, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Spread a micro-batch read in few splits (one arriving file, or few broker partitions)
    round-robin before parsing. The trigger caps a batch at ``max_rows`` messages, so the
    target is at most ``max_rows / rows_per_task`` tasks and never more than the cores: a large
    cluster does not cut a small batch into thousands of tiny tasks. A batch already split that
    finely is returned without a shuffle."""
    target = batch_tasks(batch.sparkSession, max_rows, rows_per_task)
    return batch.repartition(target) if batch.rdd.getNumPartitions() < target else batch


def load_number(spark: SparkSession, batch_id: int) -> int:
    """Number of a micro-batch that no other stream query shares: the query's id, which lasts as
    long as its checkpoint, in the upper half and the batch in the lower. Outside a stream query it
    is the batch's own number."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return ((crc32(query.encode()) >> 1 if query else 0) << 32) + int(batch_id)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under a ``load_id`` of its own.

    Partitions are (``partition_by``..., ``load_id``) and written with dynamic overwrite, so a
    retry of the same batch replaces its own files and touches nothing else. A query that starts
    over with a new checkpoint adds to the rows of the old one.
    """
    replace_partitions(df.withColumn(LOAD_ID, F.lit(load_number(df.sparkSession, batch_id))), path, [*(partition_by or []), LOAD_ID])


def read_batches(spark: SparkSession, path: str, schema=None, before: int | None = None, folders: list[str] | None = None) -> DataFrame | None:
    """Rows written by micro-batches before ``before`` and by other stream queries, or None if
    nothing yet. ``folders`` names the partitions to look into; the others aren't even listed."""
    paths = [p for p in ([path] if folders is None else [f"{path}/{f}" for f in folders]) if path_exists(spark, p)]
    if not paths:
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(*paths)
    except AnalysisException:
        return None  # the folder exists but no batch has written rows yet
    if before is not None:
        own = load_number(spark, before)
        df = df.filter((F.col(LOAD_ID) < F.lit(own)) | (F.shiftright(F.col(LOAD_ID).cast("long"), 32) != F.lit(own >> 32)))
    return df


def read_batch(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """The rows that ``write_batch`` has written for this micro-batch, without partition columns."""
    return spark.read.schema(schema).parquet(f"{path}/{LOAD_ID}={load_number(spark, batch_id)}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
