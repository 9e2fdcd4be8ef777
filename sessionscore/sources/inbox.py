"""Read and write the inbox, the landing directory for producers' JSON Lines event files."""

import posixpath
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sessionscore.functions.parsing import parse_event_time
from sessionscore.operators.events import parse_lines, project_events
from sessionscore.sources import files

LINES_PER_FILE = 1_000


def small_file_settings(spark: SparkSession) -> dict[str, int]:
    """Return Spark settings that list and read a backlog of small files in fewer, larger tasks.

    By default, Spark lists each file in a separate task and assumes a 4 MB open cost per file.
    Each read task then writes a tiny bronze file, which also slows down downstream layers.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.files.openCostInBytes": 2**16,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }


def read_event_stream(
    spark: SparkSession, inbox: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the inbox recursively, parsing each non-blank line into the five event fields.

    A line that is not a single JSON object yields an all-null row so it can still be counted.
    """
    files.make_folder(spark, inbox)
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return project_events(parse_lines(reader.text(inbox), "value"))


def read_inbox_lines(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream each inbox line as ``payload``, with its ``file_name`` and 1-based ``line_no``.

    Each file is read whole to number its lines. Producers are expected to keep inbox files small.
    """
    files.require_path(spark, inbox, "inbox", "Check the path.")
    file_contents = spark.readStream.text(
        inbox, wholetext=True, recursiveFileLookup=True
    )
    lines = F.posexplode(F.split("value", r"\r\n?|\n")).alias("line_no", "payload")
    numbered_lines = file_contents.select(
        F.col("_metadata.file_path").alias("file_name"), lines
    )
    return numbered_lines.withColumn("line_no", F.col("line_no").cast("bigint") + 1)


def write_event_files(
    events: DataFrame, inbox: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Append events to the inbox as small files without a shuffle. Values remain strings."""
    writer = events.write.option("maxRecordsPerFile", lines_per_file)
    writer.json(inbox, mode="append", ignoreNullFields=False)


def _parse_part_file_name(file_name: str) -> tuple[int, ...]:
    """Extract the partition ID and per-task file counter from a part file name."""
    return tuple(
        map(int, re.fullmatch(r"part-(\d+)-.*c(\d+)\.json.*", file_name).groups())
    )


def write_time_ordered_files(
    events: DataFrame, delivery_dir: str, lines_per_file: int = LINES_PER_FILE
) -> int:
    """Write events to a new inbox subdirectory as small files that each cover a time range.

    The file stream source processes files by modification time, so mtimes are set in event-time
    order before the directory is published. Events without a valid timestamp come first. Return
    the number of events written.
    """
    spark = events.sparkSession
    observation = Observation()
    with files.staging_folder(spark, posixpath.dirname(delivery_dir)) as staging:
        # Break ties by input partition ID to avoid skew when many events share a timestamp.
        tagged_events = events.withColumn("_source", F.spark_partition_id())
        sorted_events = tagged_events.orderBy(
            parse_event_time("event_time"), "_source"
        ).drop("_source")
        # Observe after the sort; otherwise range-partition sampling would count rows twice.
        observed_events = sorted_events.observe(
            observation, F.count("*").alias("events")
        )
        write_event_files(observed_events, staging.path, lines_per_file)
        part_files = sorted(files.names(spark, staging.path), key=_parse_part_file_name)
        files.set_increasing_mtimes(spark, staging.path, part_files)
        staging.move_to(delivery_dir)
    return observation.get["events"]
