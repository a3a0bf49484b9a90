"""Streaming route cleaning with a quarantine side output and running airport traffic.

One Structured Streaming query reads route feed files as they arrive, under the feed's
fixed text schema.  Each micro-batch, handled in ``foreachBatch``:

1. parses the rows exactly as the batch cleaning does and checks the three references
   against fixed clean airline and airport tables;
2. appends rejected rows to the quarantine table, in a partition named by the batch id;
3. writes the smallest feed row of each route identity of the batch.

Every batch has partitions of its own, named by its id, and touches no other.  A batch that is
repeated after a stop replaces just what it wrote before, so nothing is lost or counted
twice, whatever the batch sizes and arrival order.  The batches together are the state of the
deduplication.  ``publish_routes`` combines them, a route's first feed row being the smallest of all,
and replaces the published route table as a whole.  It runs when a bounded run ends; a query that
never ends calls it as often as readers need.  Traffic is counted over the published routes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routenet.plans import cleaning as C
from routenet.plans.cleaning import REJECTED_COLUMNS, ROUTE_IDENTITY
from routenet.schema import FEED_COLUMNS, feed_schema
from routenet.session import materialize
from routenet.sources.feeds import apply_null_tokens
from routenet.sources.publish import publish_tables, read_published

ROUTE_COLUMNS = ["first_feed_row", *ROUTE_IDENTITY]
QUARANTINE_COLUMNS = ["feed_row", *REJECTED_COLUMNS]

_ROUTE_SCHEMA = T.StructType([
    T.StructField("airline_id", T.LongType()), T.StructField("source_airport_id", T.LongType()),
    T.StructField("destination_airport_id", T.LongType()), T.StructField("stops", T.IntegerType()),
    T.StructField("equipment", T.StringType()), T.StructField("first_feed_row", T.LongType()),
    T.StructField("batch", T.LongType()),
])
_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed_row", T.LongType()), T.StructField("airline_code", T.StringType()),
    T.StructField("airline_id", T.LongType()), T.StructField("source_airport_code", T.StringType()),
    T.StructField("source_airport_id", T.LongType()), T.StructField("destination_airport_code", T.StringType()),
    T.StructField("destination_airport_id", T.LongType()), T.StructField("codeshare", T.StringType()),
    T.StructField("stops", T.IntegerType()), T.StructField("equipment", T.StringType()),
    T.StructField("batch", T.LongType()),
])


@dataclass(frozen=True)
class StreamTables:
    """Folders of the two outputs and of the query checkpoint."""

    root: str

    @property
    def routes(self) -> str:
        return f"{self.root}/routes"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one before the first batch has written it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write or replace the batch's partition."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)
    )


class RouteStreamCleaner:
    """Holds the fixed reference tables and writes each micro-batch into the outputs."""

    def __init__(self, airline: DataFrame, airport: DataFrame, tables: StreamTables,
                 null_tokens=("\\N", "")):
        self.airline_ids = C.known_ids(airline, "airline_id")
        self.airport_ids = C.known_ids(airport, "airport_id")
        self.tables = tables
        self.null_tokens = tuple(null_tokens)

    # -------------------------------------------------------------- per batch

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raw = apply_null_tokens(batch, FEED_COLUMNS["route_feed"], self.null_tokens)
        flagged = materialize(C.flag_routes(C.parse_routes(raw), self.airline_ids, self.airport_ids))
        _write_batch(flagged.where(~F.col("valid")).select(*QUARANTINE_COLUMNS), self.tables.quarantine, batch_id)
        first = flagged.where("valid").groupBy(*ROUTE_IDENTITY).agg(F.min("feed_row").alias("first_feed_row"))
        _write_batch(first, self.tables.routes, batch_id)

    # -------------------------------------------------------------- query

    def start(self, spark: SparkSession, source_dir: str, glob: str = "*.parquet",
              max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Start the query over files in ``source_dir`` matching ``glob``."""
        reader = spark.readStream.schema(feed_schema("route_feed")).option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source_dir)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.tables.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()


# ---------------------------------------------------------------- readers

def publish_routes(spark: SparkSession, tables: StreamTables) -> None:
    """Combine all batches so far into the published table, one row per route."""
    batches = _read_or_empty(spark, tables.routes, _ROUTE_SCHEMA)
    first = batches.groupBy(*ROUTE_IDENTITY).agg(F.min("first_feed_row").alias("first_feed_row")).select(*ROUTE_COLUMNS)
    publish_tables(spark, {"routes": first}, tables.published)


def read_clean_routes(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The route table as last published."""
    return read_published(spark, tables.published, "routes")


def read_quarantine(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return _read_or_empty(spark, tables.quarantine, _QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def read_traffic(spark: SparkSession, tables: StreamTables) -> DataFrame:
    ends = read_clean_routes(spark, tables).select(F.explode(F.array(
        F.struct(F.col("source_airport_id").alias("airport_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("destination_airport_id").alias("airport_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("e")).select("e.*")
    return ends.groupBy("airport_id").agg(F.sum("o").alias("outgoing_routes"), F.sum("i").alias("incoming_routes"))


def run_to_completion(cleaner: RouteStreamCleaner, spark: SparkSession, source_dir: str,
                      glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> StreamTables:
    """Process every file available now, then stop."""
    query = cleaner.start(spark, source_dir, glob, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    publish_routes(spark, cleaner.tables)
    return cleaner.tables
