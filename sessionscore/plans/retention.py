"""Backtests of the data retention jobs: audit archiving and on-request erasure."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.functions.times import utc_date
from sessionscore.jobs.archive import LAYER_TIME_COLUMNS, HistoryTable, checksum
from sessionscore.jobs.erase import get_unsubscribed_sessions, run_erasure
from sessionscore.operators.events import attach_vectors
from sessionscore.plans import sql
from sessionscore.sources.partitions import PartitionedTable
from sessionscore.sources.recorded import read_table, read_tables
from sessionscore.sources.replay import replay_ranges
from sessionscore.sources.schemas import RECORDED_SCHEMAS
from sessionscore.sources.scratch import create_scratch_dir
from sessionscore.sources.tables import TABLE_FORMATS

logger = logging.getLogger(__name__)

_LAYER_TABLES = {"bronze": "stream_events", "gold": "decision_log"}


def _archive_summary_sql(layer: str) -> str:
    return f"""
        SELECT '{layer}' AS layer, stamp::DATE AS archive_date, sum(copies)::BIGINT AS row_count,
               count(*) AS distinct_rows, count(DISTINCT user_session) AS sessions,
               min(stamp) AS first_time, max(stamp) AS last_time
        FROM (SELECT *, make_timestamp(epoch_us({LAYER_TIME_COLUMNS[layer]})) AS stamp, count(*) AS copies
              FROM {_LAYER_TABLES[layer]} GROUP BY ALL)
        GROUP BY archive_date"""


ARCHIVE_LAYERS_SQL = f"""
FROM (SELECT unnest({list(TABLE_FORMATS)}) AS table_format),
     ({" UNION ALL ".join(map(_archive_summary_sql, _LAYER_TABLES))})
"""


def archive_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally archive bronze and gold in each format and return a summary per date."""
    root = create_scratch_dir(spark, "archives")
    summaries = []
    for layer, table in _LAYER_TABLES.items():
        source_df = read_table(spark, data_dir, table)
        time_column = LAYER_TIME_COLUMNS[layer]
        batches = replay_ranges(source_df, F.unix_seconds(time_column))
        batch_ids = batches.deliver_all()
        expected_checksum = checksum(source_df)
        for file_format in TABLE_FORMATS:
            path = f"{root}/{file_format}/{layer}"
            archive = HistoryTable(
                spark, path, RECORDED_SCHEMAS[table], time_column, file_format
            )
            for batch_id in batch_ids:
                archive.add(batches.read(batch_id), f"part-{batch_id}")
            archive.compact()
            stats = archive.tally()
            for mismatch in archive.differences(
                source_df, expected_checksum, stats.checksum
            ).collect():
                logger.error(
                    "The archive %s differs from its source: %s", path, mismatch
                )
            label_columns = F.lit(file_format).alias("table_format"), F.lit(
                layer
            ).alias("layer")
            summaries.append(archive.summary(stats).select(*label_columns, "*"))
    return reduce(DataFrame.union, summaries)


ERASE_SESSIONS_SQL = f"""
SELECT layer, make_timestamp(epoch_us(stamp))::DATE AS stored_date, count(*) AS rows_before,
       count(DISTINCT user_session) AS sessions_before, count(*) FILTER (stays) AS rows_after,
       count(DISTINCT user_session) FILTER (stays) AS sessions_after
FROM (SELECT *, NOT EXISTS (
          FROM {sql.OUTCOMES} o WHERE o.user_session = s.user_session AND outcome = 'unsubscribed'
      ) AS stays
      FROM (SELECT 'bronze' AS layer, user_session, arrived_at AS stamp FROM stream_events
            UNION ALL SELECT 'silver', user_session, arrived_at FROM stream_events
                      WHERE product_id IN (SELECT word FROM product_vectors)
            UNION ALL SELECT 'gold', user_session, batch_time FROM decision_log) s)
GROUP BY layer, stored_date
"""


def erase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase unsubscribed sessions from copies of all three layers and report before/after counts."""
    events, vectors, decision_log, outcomes = read_tables(
        spark,
        data_dir,
        "stream_events",
        "product_vectors",
        "decision_log",
        "action_outcomes",
    )
    bronze = events.withColumn("stored_date", utc_date("arrived_at"))
    dfs_by_layer = {
        "bronze": bronze,
        "silver": attach_vectors(bronze, vectors, by_product=True),
        "gold": decision_log.withColumn("stored_date", utc_date("batch_time")),
    }
    root = create_scratch_dir(spark, "erasure")
    tables_by_layer = {}
    for layer, df in dfs_by_layer.items():
        path = f"{root}/{layer}"
        tables_by_layer[layer] = PartitionedTable(
            spark, path, df.schema.toDDL(), ["stored_date"]
        )
        tables_by_layer[layer].write_to(df, path)
    return run_erasure(
        tables_by_layer, get_unsubscribed_sessions(outcomes), f"{root}/retired"
    )
