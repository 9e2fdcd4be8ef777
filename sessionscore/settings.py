"""Size thresholds for selecting execution strategies. Each is a Spark configuration key."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer config value, read from the Spark session each time a plan is built."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size in bytes of a broadcast lookup table.
BROADCAST_BYTES = Setting("spark.sessionscore.broadcastBytes", 128 * 2**20)

# Skew threshold: keys with at most this many rows are never split across tasks.
HOT_KEY_ROWS = Setting("spark.sessionscore.hotKeyRows", 20_000)

# Number of product links packed at a time during embedding training.
TILE_LINKS = Setting("spark.sessionscore.tileLinks", 2_000_000)

# Approximate maximum number of product vectors per task in an embedding training pass.
TILE_VECTORS = Setting("spark.sessionscore.tileVectors", 1_000_000)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
