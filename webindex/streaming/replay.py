"""Replay an archived log through a streaming job to test the job or preview its output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex.sources.files import Location
from webindex.sources.scratch import temporary_path
from webindex.sources.tables import read_table
from webindex.streaming.job import StreamJob


def replay(job: StreamJob, archive_path: str, num_batches: int = 3) -> DataFrame:
    """Replay an archived log through a new job in ``num_batches`` batches and return its result.

    The job stops after the first batch and restarts from its checkpoint for the remaining batches.
    """
    log = read_table(job.spark, archive_path, job.schema)
    files_per_batch = max(1, log.rdd.getNumPartitions())
    # Spark does not adapt the number of state partitions, so derive it from the batch size.
    state_partitions = max(files_per_batch, job.spark.sparkContext.defaultParallelism)
    with temporary_path(job.spark, "replay") as temp_dir:
        staging_dir, input_dir = (
            Location(job.spark, temp_dir) / name for name in ("waiting", "inbox")
        )
        # Break ties by row index so that duplicate rows can land in different partitions.
        partitioned_log = log.withColumn(
            "place", F.col("_metadata.row_index")
        ).repartitionByRange(num_batches * files_per_batch, job.arrival_time, "place")
        partitioned_log.drop("place").write.parquet(staging_dir.path)
        files = sorted(staging_dir.names("*.parquet"))
        input_dir.make_folder()
        for run_files in (files[:files_per_batch], files[files_per_batch:]):
            for name in run_files:
                (staging_dir / name).move_to(input_dir / name)
            job.start(
                input_dir.path, files_per_batch, partitions=state_partitions
            ).awaitTermination()
    return job.result()
