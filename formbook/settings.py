"""Job defaults, and tuning options read from the Spark session configuration."""

from pyspark.sql import SparkSession

# Default training seasons, the number of most recent seasons to hold out, the season and week
# to predict, and the seed for all random operations.
FIRST_SEASON = 2010
LAST_SEASON = 2024
TRAINING_SEASONS = range(FIRST_SEASON, LAST_SEASON + 1)
HELD_OUT_SEASONS = 2
CURRENT_SEASON = 2025
CURRENT_WEEK = 4
SEED = 42

# The primary team metadata table and its fallback.
TEAM_TABLES = ("teams", "team_directory")

OUTPUT_DIR_KEY = "spark.formbook.outputDir"
BLOCK_ROWS_KEY = "spark.formbook.blockRows"
MAX_BLOCKS_KEY = "spark.formbook.maxBlocks"
TIME_FORMAT_KEY = "spark.formbook.timeFormat"
TASK_ROWS_KEY = "spark.formbook.taskRows"
TEAM_SOURCES_KEY = "spark.formbook.teamSources"
STORED_FEATURES_KEY = "spark.formbook.storedFeatures"


def season_range(first: int, last: int) -> range:
    """Return the seasons from ``first`` to ``last``, inclusive."""
    if first > last:
        raise ValueError(f"the first season ({first}) is after the last ({last})")
    return range(first, last + 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user is expected to have tuned to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_block_rows(spark: SparkSession) -> int:
    """Return the approximate row count above which an ordered group is split into blocks."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "32768"))


def get_max_blocks(spark: SparkSession) -> int:
    """Return the maximum number of blocks per timeline. Past this limit, blocks grow beyond ``get_block_rows``."""
    return int(spark.conf.get(MAX_BLOCKS_KEY, "8192"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of feature values for which a group's model is fitted in memory in one task."""
    return int(spark.conf.get(TASK_ROWS_KEY, "2000000"))


def team_sources(spark: SparkSession) -> list[str] | None:
    """Return the team metadata tables in priority order, if configured."""
    configured = spark.conf.get(TEAM_SOURCES_KEY, None)
    return [name.strip() for name in configured.split(",")] if configured else None


def time_format(spark: SparkSession) -> str | None:
    """Return the schedule's timestamp format override, if any: ``iso``, ``auto`` or a datetime pattern."""
    return spark.conf.get(TIME_FORMAT_KEY, None)


def get_stored_features_path(spark: SparkSession) -> str | None:
    """Return the path of the stored training features that jobs read instead of recomputing, if configured."""
    return spark.conf.get(STORED_FEATURES_KEY, None)
