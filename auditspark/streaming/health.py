"""Feed-health alarms on run records and backlog samples as they arrive.

A period's figures are kept until it is final, that is until its own input has moved past its end. Then
its alarm is appended. An event-time window would drop rows behind its watermark and hold back the last
period; here a late row opens its period again, and ``close_periods`` ends what no later row will, for
instance when the feed has gone silent or the input is complete.

Every micro-batch writes its alarms and the periods still open under its own number, so a batch that is
repeated after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import epoch_seconds, floor_bin, ts_lit
from ..plans.health import PERIOD

KEY = ("alarm", "deployment", "vendor", "period_start")
FIGURES = "alarm string, deployment string, vendor string, period_start timestamp, value long, newest timestamp"


def health_rows(runs: DataFrame, depths: DataFrame) -> DataFrame:
    """Both inputs in one shape: what counts towards which alarm, and when."""
    return runs.select(
        F.lit("error").alias("alarm"), "deployment", "vendor", F.col("run_time").alias("at"),
        F.coalesce(F.col("status") != "ok", F.lit(False)).cast("long").alias("value"),
    ).unionByName(depths.select(
        F.lit("dead_letter").alias("alarm"), "deployment", "vendor", F.col("sample_time").alias("at"), F.col("depth").cast("long").alias("value")))


def _combined(rows: DataFrame) -> DataFrame:
    """Figures of a period from several parts: failed runs add up, of backlogs the largest counts."""
    value = F.when(F.col("alarm") == "error", F.sum("value")).otherwise(F.max("value"))
    return rows.groupBy(*KEY).agg(value.alias("value"), F.max("newest").alias("newest"))


def _alarms(periods: DataFrame) -> DataFrame:
    return periods.where("value > 0")


class HealthLog:
    """The alarms and open periods under one folder.

    Open periods alternate between two places: a batch reads what the one before left and writes to the
    other place, so the log stays small and a repeated batch finds its input unchanged.
    """

    def __init__(self, root: str, period_seconds: int = PERIOD) -> None:
        self.root, self.period_seconds = root, period_seconds

    def _open(self, spark: SparkSession, number: int) -> DataFrame:
        """What batch ``number`` left open; a row without an alarm marks that the batch is done."""
        schema = f"{FIGURES}, batch long"
        try:
            rows = spark.read.schema(schema).parquet(f"{self.root}/open{number % 2}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = spark.createDataFrame([], schema)
        return rows.where(F.col("batch") == number)

    def _keep_open(self, periods: DataFrame, number: int) -> None:
        mark = periods.sparkSession.range(1).select(F.lit(None).cast("string").alias("alarm"))
        rows = periods.unionByName(mark, allowMissingColumns=True).withColumn("batch", F.lit(number).cast("long"))
        # A rebalance moves the few rows left; a coalesce would make one task compute every part, and hold memory for each.
        rows.hint("rebalance").write.mode("overwrite").parquet(f"{self.root}/open{number % 2}")

    def take(self, batch: DataFrame, number: int) -> None:
        """Add one micro-batch: append the alarms of periods that are final and keep the others open."""
        spark = batch.sparkSession
        new = batch.groupBy("alarm", "deployment", "vendor", floor_bin("at", self.period_seconds).alias("period_start")).agg(
            F.when(F.col("alarm") == "error", F.sum("value")).otherwise(F.max("value")).alias("value"), F.max("at").alias("newest"))
        periods = _combined(new.unionByName(self._open(spark, number - 1).where("alarm is not null").drop("batch"))).persist()
        try:
            clock = periods.groupBy("alarm").agg(F.max("newest").alias("clock"))  # one row per kind of alarm
            ends = F.timestamp_seconds(F.unix_seconds("period_start") + self.period_seconds)
            dated = periods.join(F.broadcast(clock), "alarm").withColumn("final", F.col("clock") >= ends).drop("clock")
            _alarms(dated.where("final")).drop("final").write.mode("overwrite").parquet(f"{self.root}/alarms/batch={number}")
            self._keep_open(dated.where("not final").drop("final"), number)
        finally:
            periods.unpersist()

    def close_periods(self, spark: SparkSession, last_batch: int, as_of=None) -> None:
        """Append the alarms of periods that ``last_batch`` left open and that ended by ``as_of``, or of all.

        Run it while no batch is running. Running it again changes nothing.
        """
        ends = F.timestamp_seconds(F.unix_seconds("period_start") + self.period_seconds)
        closing = F.lit(True) if as_of is None else ends <= ts_lit(as_of)
        still = self._open(spark, last_batch).where("alarm is not null").drop("batch").withColumn("closing", closing)
        rows = still.collect()  # at most the last few periods of each feed
        now = [row[:-1] for row in rows if row.closing]
        if now:
            name = "all" if as_of is None else epoch_seconds(as_of)
            _alarms(spark.createDataFrame(now, FIGURES)).write.mode("overwrite").parquet(f"{self.root}/alarms/closed={last_batch}-{name}")
            self._keep_open(spark.createDataFrame([row[:-1] for row in rows if not row.closing], FIGURES), last_batch)

    def alarms(self, spark: SparkSession) -> DataFrame:
        """Every alarm once. A row that came after its period's alarm corrects the value."""
        return _combined(spark.read.schema(FIGURES).option("recursiveFileLookup", "true").parquet(f"{self.root}/alarms")).drop("newest")


def start_feed_health(runs: DataFrame, depths: DataFrame, log: HealthLog, checkpoint: str,
                      available_now: bool = True, interval: str = "5 minutes") -> StreamingQuery:
    """Watch both streams: once over what is there, or every ``interval``."""
    writer = health_rows(runs, depths).writeStream.foreachBatch(log.take).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
