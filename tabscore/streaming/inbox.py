"""Streaming sources over directories of incoming Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabscore.operators.lookups import INPUT_ROWS_METRIC
from tabscore.session import task_count
from tabscore.sources.files import exists, is_folder, make_folder, total_bytes
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import SCHEMAS, literal_table, read_table, table_path

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    # RocksDB keeps state on the executors' disks, so it can far exceed their memory.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Checkpoint only each micro-batch's changes. State is restored from the checkpoint after executor loss.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a read to every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

_INBOX_FILE_BYTES = 64 * 1024, 128 * 1024 * 1024
# By default, Spark ignores files whose timestamp is more than a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def read_folder_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``folder``. Files must not change after they arrive.

    The stream runs in its own session, which inherits the caller's config and uses ``STATE_SETTINGS`` as defaults.
    """
    session = spark.newSession()
    for key, value in (
        STATE_SETTINGS | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    make_folder(spark, folder)
    read_folder(session, folder, schema).createTempView(INPUT_ROWS_METRIC)
    reader = session.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def read_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the Parquet files currently in ``folder``, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(folder)
        if exists(spark, folder)
        else literal_table(spark, [], schema)
    )


def read_inbox(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Call ``read_folder_stream`` with the declared schema of an input table."""
    return read_folder_stream(spark, folder, SCHEMAS[table], files_per_batch)


def replay_table(
    outputs: Outputs, data_dir: str, table: str, num_batches: int
) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches, for backfills and trial runs.

    A Parquet directory with the declared types and enough files is read in place. Any other table is first staged in
    the output directory, preserving row order. Staging happens only once, so a restart sees the same files.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    spark = outputs.spark
    staging_name = f"inbox_{table}"
    folder = table_path(outputs.spark, data_dir, table)
    df = read_table(spark, data_dir, table)
    can_read_in_place = _is_streamable(df, folder) and len(df.inputFiles()) >= max(
        num_batches**2, 2
    )
    if not can_read_in_place and not outputs.has(staging_name):
        num_files = num_batches * task_count(
            spark, total_bytes(spark, folder) // num_batches, *_INBOX_FILE_BYTES
        )
        outputs.publish(
            staging_name,
            df.write.option("maxRecordsPerFile", -(-df.count() // num_files)).parquet,
        )
    if outputs.has(staging_name):
        folder = outputs.current(staging_name)
    num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_inbox(spark, folder, table, -(-num_files // num_batches))


def read_table_stream(
    outputs: Outputs, df: DataFrame, path: str, table: str, key: str
) -> DataFrame:
    """Stream a growing table, read from ``path``, so that each run picks up the rows added since the previous one.

    A Parquet directory with the declared types is read in place. For any other table, such as a single file that is
    repeatedly overwritten, rows with a new ``key`` are staged in the output directory. Duplicates are possible
    if files are rewritten or a run is interrupted.
    """
    spark = outputs.spark
    staging_dir = outputs.path(f"new_{table}")
    if exists(spark, staging_dir):
        df = df.join(read_folder(spark, staging_dir, SCHEMAS[table]), key, "left_anti")
    elif _is_streamable(df, path):
        return read_inbox(spark, path, table)
    df.write.parquet(staging_dir, mode="append")
    return read_inbox(spark, staging_dir, table)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the writers sequentially. Each processes all available data in micro-batches and then stops."""
    for writer in writers:
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _is_streamable(df: DataFrame, path: str) -> bool:
    spark = df.sparkSession
    return (
        path.endswith(".parquet")
        and is_folder(spark, path)
        and spark.read.parquet(path).dtypes == df.dtypes
    )
