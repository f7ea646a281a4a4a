"""New crop statistics appended to a built warehouse, instead of building it again.

A delivery changes the crop staging table, the dimensions it has new members for and
the two facts with crops. Each table gets the rows that the delivery asks for and that
it does not hold yet, copies counted, so a delivery that was stopped midway or comes
twice adds nothing twice. What is there already is read for the delivered years only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplens.plans import cleaning, warehouse
from croplens.sources.sinks import write_table


def _append_missing(table: str, rows: DataFrame, within: str | None = None) -> None:
    """Append the rows that the table lacks; ``within`` names a column that tells which part of it may hold them."""
    spark, schema = rows.sparkSession, warehouse.table_schema(table)
    present = spark.table(f"{schema}.{table}")
    if within:
        delivered = rows.select(F.col(within).alias("delivered")).distinct()
        present = present.join(delivered, F.col(within).eqNullSafe(F.col("delivered")), "left_semi")
    write_table(rows.exceptAll(present), schema, table, mode="append")


def append_crops(spark: SparkSession, crops: DataFrame) -> warehouse.Warehouse:
    """Bring the warehouse up to date with raw crop statistics of further years; returns the whole of it.

    The result equals a new build over all crop statistics if no year is
    delivered in parts, as rows that both parts hold would be taken for repeats.
    """
    before = warehouse.read_warehouse(spark)
    cereal = cleaning.clean_cereal(crops)
    _append_missing("cereal_data", cereal, "year")
    _append_missing("dim_element", warehouse.dim_element(cereal))
    _append_missing("dim_cereals", warehouse.dim_cereals(cereal))
    _append_missing("dim_time", warehouse.dim_time(cereal, cereal, cereal))
    _append_missing("dim_country", warehouse.dim_country(cereal, cereal, cereal, before.world_cities))
    facts = warehouse.int_fact_cereal_agg(cereal)
    _append_missing("int_fact_cereal_agg", facts, "time_id")
    _append_missing("fact_cereal_and_climate", warehouse.fact_cereal_and_climate(facts, before.int_fact_climate_agg), "time_id")
    return warehouse.read_warehouse(spark)
