"""The results table: creation, publishing, date replacement and schema upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.schemas import RESULT_COLUMNS, RESULT_DDL
from scoreline.sources.store import TableStore

RESULTS = "game_results"
# Results are partitioned by sport and game day, the unit of every load and
# repair: a daily load adds one partition per sport and a date repair rewrites
# or drops exactly the partitions of its dates.
RESULT_PARTITIONS = ("sport", "game_date")


def create_results_table(
    spark: SparkSession, store: TableStore, name: str = RESULTS, partition_by=RESULT_PARTITIONS
) -> DataFrame:
    """Create the empty, date-partitioned results table if absent.

    Returns one row: ``created`` (false when it existed) and the table's
    ``partition_by`` columns.
    """
    empty = spark.createDataFrame([], RESULT_DDL)
    created = store.create(name, empty, partition_by)
    return spark.createDataFrame(
        [(created, ",".join(store.partition_by(name)))], "created boolean, partition_by string"
    )


def publish_table(store: TableStore, name: str, df: DataFrame, check=None) -> DataFrame:
    """Replace a table with ``df`` (stage, check, switch) and return its visible row count."""
    store.publish(name, df, check=check)
    return store.read(name).agg(F.count(F.lit(1)).alias("rows"))


def same_row_count(expected: int):
    """A publish check: the staged version has exactly ``expected`` rows."""
    return lambda staged: staged.count() == expected


def replace_dates(results: DataFrame, sport: str, dates, corrected: DataFrame) -> DataFrame:
    """Results with every row of ``sport`` on the listed dates replaced by ``corrected``.

    Corrected rows for other sports or dates are ignored; a listed date with no
    corrected row ends up empty.  This is the logical result; see
    :func:`replace_dates_in_place` for the partition-level write.
    """
    listed = [F.lit(d).cast("date") for d in dates]
    on_listed = (F.col("sport") == sport) & F.col("game_date").isin(listed)
    kept = results.where(~F.coalesce(on_listed, F.lit(False)))
    fresh = corrected.select(*RESULT_COLUMNS).where(on_listed)
    return kept.select(*RESULT_COLUMNS).unionByName(fresh)


def replace_dates_in_place(store: TableStore, sport: str, dates, corrected: DataFrame, name: str = RESULTS) -> None:
    """Rewrite only the partitions of ``sport`` on ``dates``; drop those left without rows.

    The table is first brought to the sport and date partitioned layout if it
    is still an adopted folder, so the repair itself touches only its dates.
    """
    if store.partition_by(name) != RESULT_PARTITIONS or store.is_adopted(name):
        store.publish(name, store.read(name), partition_by=RESULT_PARTITIONS)
    listed = [F.lit(d).cast("date") for d in dates]
    fresh = corrected.select(*RESULT_COLUMNS).where((F.col("sport") == sport) & F.col("game_date").isin(listed))
    # At most one row per listed date comes back to the driver.
    present = {str(r["game_date"]) for r in fresh.select("game_date").distinct().collect()}
    emptied = [{"sport": sport, "game_date": str(d)} for d in dates if str(d) not in present]
    store.replace_partitions(name, fresh, emptied)


def add_column_if_absent(spark: SparkSession, store: TableStore, name: str = RESULTS) -> DataFrame:
    """Add a nullable ``game_id`` to an older results table; one row saying whether it did."""
    added = store.alter_add_column(name, "game_id", "string")
    return spark.createDataFrame([(added,)], "added boolean")
