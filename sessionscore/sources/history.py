"""Read and write event history as CSV with a header row and quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession

from sessionscore.sources import files
from sessionscore.sources.schemas import EVENT_FIELDS

# Keep files small because multiline CSV files are not splittable.
_ROWS_PER_FILE = 200_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_event_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory as string columns resolved by name. Empty fields become null.

    ``multiline`` allows line breaks inside quoted values. Each file is then read by a single
    task, so use it on directories with many files.
    """
    files.require_path(spark, path, "history CSV", "Check the path of the export.")
    history = spark.read.csv(
        path, multiLine=multiline, enforceSchema=False, **_CSV_OPTIONS
    )
    missing_columns = [name for name in EVENT_FIELDS if name not in history.columns]
    if missing_columns:
        raise ValueError(
            f"The header of {path} lacks the columns {', '.join(missing_columns)}"
        )
    return history


def write_event_csv(
    history: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write events to a new directory of CSV files readable by `read_event_csv`."""
    writer = history.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.csv(path, compression=compression, emptyValue="", **_CSV_OPTIONS)
