"""Incremental ingest: extract files landing in a folder, typed and appended once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.ingest import require_extract_schema, typed_reports
from blotter.schemas import TYPED_REPORT_SCHEMA
from blotter.session import run_dir
from blotter.sources.tables import EXTRACTS, read_report_files
from blotter.streaming.feed import drain, read_batch_log, stream_path

# Files whose headers one batch looks at, one after another.
FILES_PER_BATCH = 200
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def ingest_landing(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Type every extract file in ``landing`` and append it to the table at ``out``.

    The stream only carries the names of new files; each batch reads its files
    by their own headers, which may be padded or in another case. The
    checkpoint records which files each batch took, and a batch that runs again
    replaces its own rows. A stopped job restarted on the same checkpoint thus
    continues with the files it has not yet taken: none twice, none skipped.
    Repeated rows inside a file stay repeated. A file that lacks a column
    stops the job.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        # Few names at a time, bounded by the files of a batch.
        paths = [r.path for r in batch.select("path").collect()]
        if paths:
            typed_reports(read_report_files(spark, paths)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    drain(files.load(stream_path(landing)).select("path").writeStream.foreachBatch(store), checkpoint)
    return read_batch_log(spark, out, TYPED_REPORT_SCHEMA).select(*TYPED_REPORT_SCHEMA.fieldNames())


def incremental_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both extract files of ``folder`` as landed files."""
    require_extract_schema(spark, folder)
    base = run_dir(spark, "ingest")
    landing = f"{folder.rstrip('/')}/{{{','.join(EXTRACTS)}}}.parquet"
    return ingest_landing(spark, landing, f"{base}/reports", f"{base}/checkpoint")
