"""Trip files as a stream, and the trip ingest that survives restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.schema import DELIVERY_SCHEMA, TRIP_SCHEMA
from meterflow.session import is_file
from meterflow.sources.parts import add_part, read_parts
from meterflow.sources.trips import read_deliveries

# Files per micro-batch: a backlog found at start is taken in slices of this
# many files, so a failed batch repeats a bounded amount of work.
DEFAULT_FILES_PER_TRIGGER = 1000

# Deliveries are read file by file, each with its own schema, so fewer at a time.
DELIVERY_FILES_PER_TRIGGER = 100

# A file source skips files much older than the newest it has seen, and forgets
# their names. Deliveries may arrive weeks late, so none counts as too old here.
MAX_FILE_AGE = "36500d"


def trip_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType = TRIP_SCHEMA,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Trip Parquet files arriving in ``source_dir``, read as a stream.

    Files are taken in arrival order, however old they are; ``file_glob`` selects which file names
    belong to the stream and ``max_files_per_trigger`` bounds each batch. The
    schema is declared, never inferred from whatever file lands first.
    """
    reader = spark.readStream.format("parquet").schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def table_stream(
    spark: SparkSession,
    table_path: str,
    schema: T.StructType = TRIP_SCHEMA,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """A Parquet table read as a stream, whether it is one file or a folder.

    A stream source watches a folder. A table stored as a folder is watched
    as is; a table stored as a single file is watched through its parent
    folder with a filter on its own name, so neighbouring tables stay out.
    """
    path = table_path.rstrip("/")
    if is_file(spark, path):
        parent, name = path.rsplit("/", 1)
        return trip_stream(spark, parent, schema, file_glob=name, max_files_per_trigger=max_files_per_trigger)
    return trip_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)


def arriving_files(spark: SparkSession, path_pattern: str, max_files_per_trigger: int = DELIVERY_FILES_PER_TRIGGER) -> DataFrame:
    """The names of Parquet files as they arrive, as a stream with one ``path`` each.

    ``path_pattern`` may hold ``*`` and is looked up anew for every batch, so a delivery
    in a new folder or file joins a running or restarted stream. Contents are not read.
    """
    columns = "path string, modificationTime timestamp, length bigint, content binary"
    files = spark.readStream.format("binaryFile").schema(columns).option("maxFileAge", MAX_FILE_AGE)
    return files.option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", str(max_files_per_trigger)).load(path_pattern).select("path")


def start_delivery_ingest(
    files: DataFrame, target_dir: str, checkpoint_dir: str, schema: T.StructType = DELIVERY_SCHEMA, available_now: bool = True
) -> StreamingQuery:
    """Adds the rows of arriving files to one table under the declared schema.

    Each file is read with the types it stores and then widened, so one with drifted
    types neither stops the stream nor loses values. Every batch is a part of the table
    that counts once it is whole and is never added twice; read it with
    :func:`read_ingested`. Repeated rows stay repeated.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in batch.collect()]  # names only, a bounded number
        if paths:
            add_part(read_deliveries(batch.sparkSession, paths, schema), target_dir, f"batch-{batch_id}")

    writer = files.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, target_dir: str, schema: T.StructType = DELIVERY_SCHEMA) -> DataFrame:
    """All rows that :func:`start_delivery_ingest` has added so far."""
    return read_parts(spark, target_dir, schema)


def start_trip_ingest(stream: DataFrame, target_dir: str, checkpoint_dir: str, available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Appends arriving trip rows to a Parquet table, exactly once.

    The checkpoint records which files each batch took, and the file sink
    commits a batch's files in its own log only when the batch succeeds. A
    restart with the same checkpoint resumes after the last committed batch,
    so no row is lost or written twice; readers of ``target_dir`` see only
    committed files. Repeated deliveries stay repeated: nothing is de-duplicated.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
