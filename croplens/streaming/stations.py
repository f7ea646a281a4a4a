"""Structured Streaming over station archive lines.

Station lines arrive as new Parquet files in a folder. Both jobs parse lines
with the same expressions as the batch jobs and write to file sinks, whose
commit log together with the query checkpoint gives exactly-once output: a
restart replays only uncommitted batches, and the sink ignores files of
batches it never committed. Each run uses ``Trigger.AvailableNow``, so it
processes everything present (in bounded batches) and stops; schedule it to
keep the outputs current.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from croplens.operators.projection import filter_recent_years
from croplens.plans.precipitation import AS_OF_YEAR, RECENT_YEARS, STATION_PREFIXES, split_station_lines
from croplens.sources.lines import STATION_FIELDS, parse_station_lines, station_member_lines

LINE_SCHEMA = StructType([
    StructField("archive", StringType()),
    StructField("member", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])


@dataclass(frozen=True)
class StreamPaths:
    """Output folder and checkpoint folder of one streaming job."""
    output: str
    checkpoint: str


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``(archive, member, line_no, line)`` rows from Parquet files under ``source``.

    ``source`` is a folder (or a glob) that receives new files over time.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(df: DataFrame, paths: StreamPaths) -> None:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True))
    query = writer.start(paths.output)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def station_stream_ingest(spark: SparkSession, source: str, accepted: StreamPaths,
                          quarantine: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """Land station lines into a typed table and a quarantine, exactly once.

    Two queries read the same source, each with its own checkpoint and sink,
    so each output is exactly-once on its own. Returns both outputs as read
    back through the sinks' commit logs.
    """
    lines = read_line_stream(spark, source)
    ok, bad = split_station_lines(lines)
    _run(ok, accepted)
    _run(bad, quarantine)
    cols = ["archive", "member", "line_no", *STATION_FIELDS, "year"]
    return (spark.read.schema(ok.schema).parquet(accepted.output).select(*cols),
            spark.read.schema(bad.schema).parquet(quarantine.output).select("archive", "member", "line_no", "line"))


def _new_station_years(spark: SparkSession, source: str, prefixes: Sequence[str], as_of_year: int, n_years: int) -> DataFrame:
    """Stream of the recent (station, year) pairs, each when it first appears."""
    lines = read_line_stream(spark, source)
    parsed = parse_station_lines(station_member_lines(lines, prefixes), station_name="nospace")
    recent = filter_recent_years(parsed.where("__ok"), "year", as_of_year, n_years)
    return recent.select("gcn_identifier", "year").dropDuplicates(["gcn_identifier", "year"])


def station_stream_coverage(spark: SparkSession, source: str, pairs: StreamPaths,
                            prefixes: Sequence[str] = STATION_PREFIXES, as_of_year: int = AS_OF_YEAR,
                            n_years: int = RECENT_YEARS) -> DataFrame:
    """Distinct-year counts per station of the given prefixes, kept current as lines arrive.

    The stream keeps one state entry per (station, year) seen and appends a
    pair to the sink the first time it appears, so the result does not depend
    on arrival order or batching, and replays after a restart add nothing.
    The counts are a small aggregation over the pair table.
    """
    new_pairs = _new_station_years(spark, source, prefixes, as_of_year, n_years)
    _run(new_pairs, pairs)
    seen = spark.read.schema(new_pairs.schema).parquet(pairs.output)
    return seen.groupBy("gcn_identifier").agg(F.count_distinct("year").cast("bigint").alias("counts"))


COVERAGE_CHANGES = StructType([
    StructField("gcn_identifier", StringType()), StructField("counts", LongType()), StructField("batch", LongType())])


def station_stream_coverage_updates(spark: SparkSession, source: str, changes: StreamPaths,
                                    prefixes: Sequence[str] = STATION_PREFIXES, as_of_year: int = AS_OF_YEAR,
                                    n_years: int = RECENT_YEARS) -> DataFrame:
    """Append each station's new distinct-year count to ``changes.output`` whenever lines change it.

    Only (station, year) pairs never seen before reach the counts, so repeated
    lines and further months emit nothing. Returns the latest count of every
    station. A batch that is replayed after a stop writes the same rows under
    the same number again, which leaves the latest counts as they are.
    """
    counts = _new_station_years(spark, source, prefixes, as_of_year, n_years).groupBy("gcn_identifier").agg(
        F.count(F.lit(1)).alias("counts"))

    def append(batch: DataFrame, number: int) -> None:
        batch.select("gcn_identifier", "counts", F.lit(number).cast("bigint").alias("batch")).write.mode("append").parquet(changes.output)

    # The folder must exist even if the source has no line yet.
    spark.createDataFrame([], COVERAGE_CHANGES).write.mode("ignore").parquet(changes.output)
    query = (counts.writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", changes.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    written = spark.read.schema(COVERAGE_CHANGES).parquet(changes.output)
    return written.groupBy("gcn_identifier").agg(F.max_by("counts", "batch").alias("counts"))
