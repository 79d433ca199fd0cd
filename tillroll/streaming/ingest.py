"""Incremental ingest of landed dBase files with Structured Streaming.

The landing folder is a file stream (``binaryFile``): each new file is
decoded once, in the micro-batch that first lists it; the stream's
checkpoint records which files were processed, so a stop and restart neither
skips nor repeats a file. Each micro-batch decodes all seven tables on the
executors in one pass and writes them under ``decoded/batch=<id>/table=<name>``,
replacing that folder if the batch is replayed after a failure -- so rows are
stored exactly once. Files that cannot be decoded in full are written to an
``undecodable_files`` table the same way.

Landing paths carry the upload date (``Branch=../upload_date=../period=..``)
because the file source never re-reads a path it has seen: a corrected export
must land under a new upload folder, which is how uploads arrive anyway.

``retire`` optionally archives or deletes source files once their rows are stored. It is
Spark's own file cleanup (``cleanSource``) that touches them: a micro-batch's files are retired
when the next one begins, by the stream's record of what it has committed. So a stop between
storing and retiring loses nothing, and the next run retires what was left.
``run_landing_ingest`` closes its run with one more micro-batch, over an empty file that it
makes and removes, so that no processed file stays behind.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import POS_FILE_STEMS
from tillroll.sources import dbf
from tillroll.sources.dbf_files import file_system

# The file that closes a run; not a POS file.
CLOSING = "end-of-run-"
# The file source forgets, and never reads, files this much older than the newest one it has seen.
MAX_FILE_AGE = "36500d"
CLEANER_THREADS = "spark.sql.streaming.fileSource.cleaner.numThreads"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_stream(spark: SparkSession, landing: str, max_files: int = 1000, retire: str = "off",
                   archive_dir: str | None = None) -> DataFrame:
    """The landing folder as a stream of files (every ``*.DBF`` below it)."""
    if retire not in ("off", "archive", "delete"):
        raise ValueError("retire must be off, archive or delete")
    r = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
         .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[dD][bB][fF]")
         .option("maxFilesPerTrigger", str(max_files)).option("maxFileAge", MAX_FILE_AGE))
    if retire != "off":
        r = r.option("cleanSource", retire)
        if retire == "archive":
            if not archive_dir:
                raise ValueError("archive mode needs archive_dir")
            r = r.option("sourceArchiveDir", archive_dir)
    return r.load(landing)


def _store_batch(staged: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(~F.col("path").contains(f"/{CLOSING}")).select("path", "content")
        files.persist()
        try:
            # all seven tables in one pass over the batch's files, plus the
            # report of files that cannot be decoded in full
            outputs = {
                "decoded": lambda: dbf.decode_landing(files).write.mode("overwrite").partitionBy("table")
                .parquet(f"{staged}/decoded/batch={batch_id}"),
                "undecodable_files": lambda: dbf.undecodable_files(files).write.mode("overwrite")
                .parquet(f"{staged}/undecodable_files/batch={batch_id}"),
            }
            with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
                list(pool.map(lambda k: outputs[k](), list(outputs)))
        finally:
            files.unpersist()
    return store


def start_landing_ingest(spark: SparkSession, landing: str, staged: str, checkpoint: str,
                         retire: str = "off", archive_dir: str | None = None, max_files: int = 1000,
                         available_now: bool = True) -> StreamingQuery:
    """Start decoding new landed files into the staged tables under ``staged``."""
    stream = landing_stream(spark, landing, max_files, retire, archive_dir)
    w = stream.writeStream.foreachBatch(_store_batch(staged.rstrip("/"))).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    threads = spark.conf.get(CLEANER_THREADS)
    spark.conf.set(CLEANER_THREADS, "0")  # The query itself retires files, and doesn't end before it has.
    try:
        return w.start()
    finally:
        spark.conf.set(CLEANER_THREADS, threads)


def run_landing_ingest(spark: SparkSession, landing: str, staged: str, checkpoint: str, retire: str = "off",
                       archive_dir: str | None = None, max_files: int = 1000) -> None:
    """Decode all files that have landed since the last run, and retire them if asked to.

    Archived files keep their path, below ``archive_dir``.
    """
    run = lambda: start_landing_ingest(spark, landing, staged, checkpoint, retire, archive_dir, max_files).awaitTermination()
    run()
    if retire == "off":
        return
    files, root = file_system(landing.rstrip("/"))
    closing = f"{root}/{CLOSING}{uuid.uuid4().hex}.dbf"
    files.open_output_stream(closing).close()
    try:
        run()
    finally:
        files.delete_file(closing)


def read_staged(spark: SparkSession, staged: str, table: str) -> DataFrame:
    """A staged table as written by the stream (its batch folders merged)."""
    root = staged.rstrip("/")
    if table == "undecodable_files":
        return spark.read.parquet(f"{root}/undecodable_files").drop("batch")
    if table not in POS_FILE_STEMS:
        raise ValueError(table)
    schema = T.StructType(dbf.landing_schema().fields + [T.StructField("batch", T.LongType())])
    return dbf.table_rows(spark.read.schema(schema).parquet(f"{root}/decoded"), table)


def decoded_columns(df: DataFrame) -> DataFrame:
    return df.drop("_extra").withColumn("_recno", F.col("_recno").cast("bigint"))
