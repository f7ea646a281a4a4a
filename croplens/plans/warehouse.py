"""Star-schema warehouse: dimensions, partial facts, the combined fact and key checks.

Tables, in dependency order:

* ``clean_data``: ``cereal_data``, ``greenhouse_gas``, ``climate_indicator``, ``world_cities``
* ``prod_wh`` dimensions: ``dim_element``, ``dim_country``, ``dim_cereals``, ``dim_time``,
  ``int_climate_indicator``, ``int_greenhouse_gas``, ``dim_climate_gas``
* ``prod_wh`` facts: ``int_fact_cereal_agg``, ``int_fact_climate_agg``, ``fact_cereal_and_climate``

Keys are MD5 hashes of the natural name, and every name of the staging tables is
in its dimension, so facts compute their keys instead of looking them up. Rows are
de-duplicated before they are shuffled, which keeps repeats of a frequent country
and year off the network; the join that builds the combined fact lets Spark split
skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplens.functions.keys import md5_key, md5_text
from croplens.functions.numbers import round_to_long
from croplens.functions.text import decode
from croplens.operators.joins import join_fact_to_fact, join_left_enrich
from croplens.operators.aggregates import distinct_rows
from croplens.operators.projection import filter_columns_equal, filter_equals
from croplens.operators.sets import union_all, union_by_name, union_distinct
from croplens.plans import cleaning
from croplens.sources.sinks import create_schemas, write_table

STAGING_SCHEMA = "clean_data"
WAREHOUSE_SCHEMA = "prod_wh"

# Unit descriptions of the element dimension, spelled as the warehouse has them.
ELEMENT_UNIT_DESCRIPTIONS = {"hg/ha": "hectogram per hectar", "tonnes": "tonnes", "ha": "hectar"}
# Abbreviations of the climate indicators.
CLIMATE_ABBREVIATIONS = {"Precipitation": "PRECIP", "Mean Temperature": "TEMP"}
# Short units of the climate indicators, keyed by the staging unit label.
CLIMATE_UNITS = {"Celcius": "C", "Tonnes": "tons"}
# Full names of the greenhouse gases; other gases keep a NULL name.
GAS_NAMES = {"CH4": "Methane", "CO2": "Carbon Dioxide", "N2O": "Nitrous Oxide"}
# Unit descriptions of the greenhouse gases.
GAS_UNIT_DESCRIPTIONS = {"MtCO₂e": "Metric tons of carbon dioxide equivalent"}


@dataclass
class Staging:
    """The four staging tables."""
    cereal_data: DataFrame
    greenhouse_gas: DataFrame
    climate_indicator: DataFrame
    world_cities: DataFrame


@dataclass
class Warehouse:
    """Staging tables, dimensions and facts of the star schema."""
    cereal_data: DataFrame
    greenhouse_gas: DataFrame
    climate_indicator: DataFrame
    world_cities: DataFrame
    dim_element: DataFrame
    dim_country: DataFrame
    dim_cereals: DataFrame
    dim_time: DataFrame
    int_climate_indicator: DataFrame
    int_greenhouse_gas: DataFrame
    dim_climate_gas: DataFrame
    int_fact_cereal_agg: DataFrame
    int_fact_climate_agg: DataFrame
    fact_cereal_and_climate: DataFrame


def table_schema(name: str) -> str:
    """Catalog schema of a warehouse table name."""
    return STAGING_SCHEMA if name in {f.name for f in fields(Staging)} else WAREHOUSE_SCHEMA


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------

def stage(cities: DataFrame, crops: DataFrame, gas_wide: DataFrame, climate_lines: DataFrame) -> Staging:
    """Clean the four raw inputs into staging tables (lazily)."""
    return Staging(
        cereal_data=cleaning.clean_cereal(crops),
        greenhouse_gas=cleaning.clean_greenhouse_gas(gas_wide),
        climate_indicator=cleaning.clean_climate_indicator(climate_lines),
        world_cities=cleaning.clean_country_info(cities),
    )


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

def dim_element(cereal: DataFrame) -> DataFrame:
    """One row per distinct (element, unit), keyed by the hash of the element alone.

    An element reported in two units gives two rows sharing one key; the key
    check reports it.
    """
    pairs = cereal.where(F.col("element").isNotNull()).select("element", "unit").distinct()
    return pairs.select(
        md5_key("element").alias("element_id"),
        F.col("element").alias("element_name"),
        "unit",
        decode("unit", ELEMENT_UNIT_DESCRIPTIONS).alias("unit_descr"),
    )


def dim_country(climate: DataFrame, gas: DataFrame, cereal: DataFrame, cities: DataFrame) -> DataFrame:
    """Every country named in the three measure tables, with city totals when known.

    Names are exact texts; a country found only in the city list is absent.
    """
    names = union_distinct([climate.select("country"), gas.select("country"), cereal.select("country")])
    names = names.where(F.col("country").isNotNull())
    city = cities.select("country", "number_of_cities", F.col("total_population").alias("current_total_pop"))
    joined = join_left_enrich(names, city, ["country"])
    return joined.select(
        md5_key("country").alias("country_id"),
        F.col("country").alias("country_name"),
        F.col("number_of_cities").cast("bigint").alias("number_of_cities"),
        F.col("current_total_pop").cast("bigint").alias("current_total_pop"),
    )


def dim_cereals(cereal: DataFrame) -> DataFrame:
    """One row per distinct crop item, keyed by the hash of its name."""
    items = cereal.where(F.col("item").isNotNull()).select("item").distinct()
    return items.select(md5_key("item").alias("cereal_id"), F.col("item").alias("cereal_name"))


def dim_time(climate: DataFrame, gas: DataFrame, cereal: DataFrame) -> DataFrame:
    """Every year text seen in the three measure tables; gaps are not filled."""
    years = union_distinct([climate.select("year"), gas.select("year"), cereal.select("year")])
    years = years.where(F.col("year").isNotNull())
    return years.select(md5_key("year").alias("time_id"), F.col("year").alias("data_year"))


def int_climate_indicator(climate: DataFrame) -> DataFrame:
    """Climate rows of the indicator dimension, one per (measure, unit)."""
    pairs = climate.select("measure_name", "unit").distinct()
    return pairs.select(
        md5_key("measure_name").alias("indicator_id"),
        F.col("measure_name").alias("indicator_name"),
        decode("measure_name", CLIMATE_ABBREVIATIONS).alias("indicator_abbrev"),
        decode("unit", CLIMATE_UNITS).alias("unit"),
        F.col("unit").alias("unit_descr"),
    )


def int_greenhouse_gas(gas: DataFrame) -> DataFrame:
    """Gas rows of the indicator dimension, one per (gas, unit); values are never rescaled."""
    pairs = gas.select("gas", "unit").distinct()
    return pairs.select(
        md5_key("gas").alias("indicator_id"),
        decode("gas", GAS_NAMES).alias("indicator_name"),
        F.col("gas").alias("indicator_abbrev"),
        F.col("unit"),
        decode("unit", GAS_UNIT_DESCRIPTIONS).alias("unit_descr"),
    )


def dim_climate_gas(climate_dim: DataFrame, gas_dim: DataFrame) -> DataFrame:
    """Climate indicator rows followed by gas rows, matched by name, duplicates kept."""
    return union_by_name([climate_dim, gas_dim], allow_missing=False)


# ---------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------

def int_fact_cereal_agg(cereal: DataFrame) -> DataFrame:
    """Crop rows with names swapped for keys, de-duplicated, value as a whole number.

    Distinct (keys, value) tuples are taken before rounding, so two values that
    round alike stay as two equal rows.
    """
    # Staging country_id is the FAO area code, unrelated to the warehouse key.
    tuples = distinct_rows(cereal.select("country", "year", "element", "item", "value"))
    return tuples.select(
        md5_key("country").alias("country_id"), md5_key("year").alias("time_id"),
        md5_key("element").alias("element_id"), md5_key("item").alias("cereal_id"),
        round_to_long("value").alias("cereal_measure_value"))


def int_fact_climate_agg(gas: DataFrame, climate: DataFrame) -> DataFrame:
    """Distinct gas values plus distinct national climate values, keyed by country, year, indicator.

    Gas rows are keyed by the gas's abbreviation, climate rows by the measure's
    name, and only national rows (country = location) are kept. The sector is
    dropped without aggregation: sectors with equal values merge, others stay as
    separate rows.
    """
    national = filter_columns_equal(climate, "country", "location")
    parts = [distinct_rows(df.select("country", "year", F.col(name).alias("indicator"), "measure_value"))
             for df, name in ((gas, "gas"), (national, "measure_name"))]
    return union_all(parts).select(
        md5_key("country").alias("country_id"), md5_key("year").alias("time_id"),
        md5_key("indicator").alias("indicator_id"), F.col("measure_value").alias("climate_gas_indicator_value"))


def fact_cereal_and_climate(cereal_fact: DataFrame, climate_fact: DataFrame) -> DataFrame:
    """Each crop fact row paired with every indicator value of its country and year.

    The distinct set of pairs equals the pairs of the distinct inputs, so both
    sides are de-duplicated first and the join output needs no further
    de-duplication. Crop rows without a partner stay once with NULL indicator
    columns; indicator-only country-years vanish.
    """
    pairs = join_fact_to_fact(distinct_rows(cereal_fact), distinct_rows(climate_fact), ["country_id", "time_id"])
    return pairs.select("country_id", "time_id", "indicator_id", "element_id", "cereal_id",
                        "cereal_measure_value", "climate_gas_indicator_value")


# ---------------------------------------------------------------------------
# Assembly
# ---------------------------------------------------------------------------

def assemble(st: Staging) -> Warehouse:
    """Derive dimensions and facts from staging tables (lazily; nothing is kept between jobs)."""
    i_climate = int_climate_indicator(st.climate_indicator)
    i_gas = int_greenhouse_gas(st.greenhouse_gas)
    f_cereal = int_fact_cereal_agg(st.cereal_data)
    f_climate = int_fact_climate_agg(st.greenhouse_gas, st.climate_indicator)
    return Warehouse(
        cereal_data=st.cereal_data, greenhouse_gas=st.greenhouse_gas,
        climate_indicator=st.climate_indicator, world_cities=st.world_cities,
        dim_element=dim_element(st.cereal_data),
        dim_country=dim_country(st.climate_indicator, st.greenhouse_gas, st.cereal_data, st.world_cities),
        dim_cereals=dim_cereals(st.cereal_data),
        dim_time=dim_time(st.climate_indicator, st.greenhouse_gas, st.cereal_data),
        int_climate_indicator=i_climate, int_greenhouse_gas=i_gas, dim_climate_gas=dim_climate_gas(i_climate, i_gas),
        int_fact_cereal_agg=f_cereal, int_fact_climate_agg=f_climate,
        fact_cereal_and_climate=fact_cereal_and_climate(f_cereal, f_climate))


BUILD_REPORT_SCHEMA = "table_name string, rows bigint"


def build_star_warehouse(spark: SparkSession, cities: DataFrame, crops: DataFrame, gas_wide: DataFrame,
                         climate_lines: DataFrame, root: str | None = None) -> tuple[Warehouse, DataFrame]:
    """Write all 14 tables in dependency order, replacing earlier contents.

    Each table is written, registered as ``schema.table`` and read back before
    the next one is derived from it, so every step starts from files rather
    than a growing plan, and a rerun (also after a stop midway) rewrites the
    same rows. Tables that do not depend on each other (the four staging
    tables; the dimensions and partial facts) are written concurrently. Returns the
    warehouse over this run's files and a report of ``(table_name, rows)`` counted from them.
    """
    create_schemas(spark, [STAGING_SCHEMA, WAREHOUSE_SCHEMA])
    st0 = stage(cities, crops, gas_wide, climate_lines)
    written: dict[str, DataFrame] = {}

    def put_level(level: dict[str, Callable[[], DataFrame]]) -> None:
        # Tables of one level depend only on earlier levels, so their write
        # jobs are submitted together and share the executors.
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            futures = {name: pool.submit(lambda n=name, f=fn: write_table(f(), table_schema(n), n, root=root))
                       for name, fn in level.items()}
            for name, fut in futures.items():
                written[name] = fut.result()

    put_level({"cereal_data": lambda: st0.cereal_data, "greenhouse_gas": lambda: st0.greenhouse_gas,
               "climate_indicator": lambda: st0.climate_indicator, "world_cities": lambda: st0.world_cities})
    st = Staging(*[written[n] for n in ("cereal_data", "greenhouse_gas", "climate_indicator", "world_cities")])
    put_level({
        "dim_element": lambda: dim_element(st.cereal_data),
        "dim_country": lambda: dim_country(st.climate_indicator, st.greenhouse_gas, st.cereal_data,
                                           st.world_cities),
        "dim_cereals": lambda: dim_cereals(st.cereal_data),
        "dim_time": lambda: dim_time(st.climate_indicator, st.greenhouse_gas, st.cereal_data),
        "int_climate_indicator": lambda: int_climate_indicator(st.climate_indicator),
        "int_greenhouse_gas": lambda: int_greenhouse_gas(st.greenhouse_gas),
        "int_fact_cereal_agg": lambda: int_fact_cereal_agg(st.cereal_data),
        "int_fact_climate_agg": lambda: int_fact_climate_agg(st.greenhouse_gas, st.climate_indicator),
    })
    put_level({
        "dim_climate_gas": lambda: dim_climate_gas(written["int_climate_indicator"], written["int_greenhouse_gas"]),
        "fact_cereal_and_climate": lambda: fact_cereal_and_climate(written["int_fact_cereal_agg"],
                                                                   written["int_fact_climate_agg"]),
    })
    names = [f.name for f in fields(Warehouse)]
    wh = Warehouse(**{n: written[n] for n in names})
    counts = [written[n].agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(f"{table_schema(n)}.{n}").alias("table_name"), "rows")
              for n in names]
    return wh, union_all(counts)


def read_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse as registered in the catalog by :func:`build_star_warehouse`."""
    return Warehouse(**{f.name: spark.table(f"{table_schema(f.name)}.{f.name}") for f in fields(Warehouse)})


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------

SPOT_CHECK_DEFAULTS = {"year": "2018", "element": "Production", "cereal": "Buckwheat", "country": "Brazil"}


def fact_spot_check(wh: Warehouse, year: str = "2018", element: str = "Production",
                    cereal: str = "Buckwheat", country: str = "Brazil") -> DataFrame:
    """All indicator values of one crop cell, with element, indicator and year attributes.

    The cell is selected by the hashes of its four names, so the filter reaches
    the fact scan as plain equalities.
    """
    f = filter_equals(wh.fact_cereal_and_climate, {
        "time_id": md5_text(year), "element_id": md5_text(element),
        "cereal_id": md5_text(cereal), "country_id": md5_text(country)})
    de = wh.dim_element.select("element_id", "element_name", F.col("unit").alias("element_unit"))
    dg = wh.dim_climate_gas.select("indicator_id", "indicator_name", "indicator_abbrev",
                                   F.col("unit").alias("indicator_unit"))
    dt = wh.dim_time.select("time_id", "data_year")
    out = f.join(de, "element_id", "left").join(dg, "indicator_id", "left").join(dt, "time_id", "left")
    return out.select("data_year", "element_name", "element_unit", "indicator_name", "indicator_abbrev",
                      "indicator_unit", "cereal_measure_value", "climate_gas_indicator_value")


PRIMARY_KEYS = [
    ("dim_element", "element_id"), ("dim_country", "country_id"), ("dim_cereals", "cereal_id"),
    ("dim_time", "time_id"), ("int_climate_indicator", "indicator_id"),
    ("int_greenhouse_gas", "indicator_id"), ("dim_climate_gas", "indicator_id"),
]
_REFERENCES = {"country_id": "dim_country", "time_id": "dim_time", "element_id": "dim_element",
               "cereal_id": "dim_cereals", "indicator_id": "dim_climate_gas"}
FOREIGN_KEYS = (
    [("int_fact_cereal_agg", c) for c in ("country_id", "time_id", "element_id", "cereal_id")]
    + [("int_fact_climate_agg", c) for c in ("country_id", "time_id", "indicator_id")]
    + [("fact_cereal_and_climate", c) for c in ("country_id", "time_id", "indicator_id", "element_id", "cereal_id")]
)


def key_integrity(wh: Warehouse) -> DataFrame:
    """Violations of the 7 primary keys and 12 foreign keys the storage does not enforce.

    Primary key: rows with a NULL key plus every row of a key held more than
    once. Foreign key: rows whose non-NULL key is absent from the referenced
    dimension. Each fact table is scanned once: its key columns are
    left-joined to the distinct key sets of
    their dimensions and all orphans are counted in one aggregation. One row
    per constraint.
    """
    parts: list[DataFrame] = []
    for table, col in PRIMARY_KEYS:
        per_key = getattr(wh, table).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
        bad = per_key.where(F.col(col).isNull() | (F.col("__n") > 1))
        parts.append(bad.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit("primary").alias("kind"), F.lit(table).alias("table_name"),
                             F.lit(col).alias("column_name"), "violations"))
    for table in dict.fromkeys(t for t, _ in FOREIGN_KEYS):
        cols = [c for t, c in FOREIGN_KEYS if t == table]
        df = getattr(wh, table).select(*cols)
        for c in cols:
            ref = getattr(wh, _REFERENCES[c]).select(F.col(c).alias(f"__ref_{c}")).distinct()
            df = df.join(ref, df[c] == ref[f"__ref_{c}"], "left")
        counts = df.agg(*[F.count(F.when(F.col(c).isNotNull() & F.col(f"__ref_{c}").isNull(), F.lit(1)))
                          .alias(c) for c in cols])
        stacked = counts.selectExpr(
            f"stack({len(cols)}, " + ", ".join(f"'{c}', `{c}`" for c in cols) + ") AS (column_name, violations)")
        parts.append(stacked.select(F.lit("foreign").alias("kind"), F.lit(table).alias("table_name"),
                                    "column_name", F.col("violations").cast("bigint").alias("violations")))
    return union_all(parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

WAREHOUSE_CTES_SQL = f"""
cereal_data AS ({cleaning.CLEAN_CEREAL_SQL}),
greenhouse_gas AS ({cleaning.CLEAN_GREENHOUSE_GAS_SQL}),
climate_indicator AS ({cleaning.CLEAN_CLIMATE_INDICATOR_SQL}),
world_cities AS ({cleaning.CLEAN_COUNTRY_INFO_SQL}),
dim_element AS (
  SELECT md5(element) AS element_id, element AS element_name, unit,
         CASE unit WHEN 'hg/ha' THEN 'hectogram per hectar' WHEN 'tonnes' THEN 'tonnes'
                   WHEN 'ha' THEN 'hectar' END AS unit_descr
  FROM (SELECT DISTINCT element, unit FROM cereal_data WHERE element IS NOT NULL)
),
dim_country AS (
  SELECT md5(n.country) AS country_id, n.country AS country_name,
         CAST(w.number_of_cities AS BIGINT) AS number_of_cities,
         CAST(w.total_population AS BIGINT) AS current_total_pop
  FROM (SELECT country FROM climate_indicator UNION SELECT country FROM greenhouse_gas
        UNION SELECT country FROM cereal_data) n
  LEFT JOIN world_cities w ON n.country = w.country
  WHERE n.country IS NOT NULL
),
dim_cereals AS (
  SELECT md5(item) AS cereal_id, item AS cereal_name
  FROM (SELECT DISTINCT item FROM cereal_data WHERE item IS NOT NULL)
),
dim_time AS (
  SELECT md5("year") AS time_id, "year" AS data_year
  FROM (SELECT "year" FROM climate_indicator UNION SELECT "year" FROM greenhouse_gas
        UNION SELECT "year" FROM cereal_data)
  WHERE "year" IS NOT NULL
),
int_climate_indicator AS (
  SELECT md5(measure_name) AS indicator_id, measure_name AS indicator_name,
         CASE measure_name WHEN 'Precipitation' THEN 'PRECIP' WHEN 'Mean Temperature' THEN 'TEMP' END
           AS indicator_abbrev,
         CASE unit WHEN 'Celcius' THEN 'C' WHEN 'Tonnes' THEN 'tons' END AS unit,
         unit AS unit_descr
  FROM (SELECT DISTINCT measure_name, unit FROM climate_indicator)
),
int_greenhouse_gas AS (
  SELECT md5(gas) AS indicator_id,
         CASE gas WHEN 'CH4' THEN 'Methane' WHEN 'CO2' THEN 'Carbon Dioxide'
                  WHEN 'N2O' THEN 'Nitrous Oxide' END AS indicator_name,
         gas AS indicator_abbrev, unit,
         CASE unit WHEN 'MtCO₂e' THEN 'Metric tons of carbon dioxide equivalent' END AS unit_descr
  FROM (SELECT DISTINCT gas, unit FROM greenhouse_gas)
),
dim_climate_gas AS (
  SELECT * FROM int_climate_indicator UNION ALL SELECT * FROM int_greenhouse_gas
),
int_fact_cereal_agg AS (
  SELECT country_id, time_id, element_id, cereal_id,
         CAST(round(value, 0) AS BIGINT) AS cereal_measure_value
  FROM (SELECT DISTINCT dc.country_id, dt.time_id, de.element_id, dce.cereal_id, c.value
        FROM cereal_data c
        LEFT JOIN dim_country dc ON c.country = dc.country_name
        LEFT JOIN dim_time dt ON c."year" = dt.data_year
        LEFT JOIN (SELECT DISTINCT element_id, element_name FROM dim_element) de ON c.element = de.element_name
        LEFT JOIN dim_cereals dce ON c.item = dce.cereal_name)
),
int_fact_climate_agg AS (
  SELECT * FROM (
    SELECT DISTINCT dc.country_id, dt.time_id, dg.indicator_id,
           g.measure_value AS climate_gas_indicator_value
    FROM greenhouse_gas g
    LEFT JOIN dim_country dc ON g.country = dc.country_name
    LEFT JOIN dim_time dt ON g."year" = dt.data_year
    LEFT JOIN dim_climate_gas dg ON g.gas = dg.indicator_abbrev)
  UNION ALL
  SELECT * FROM (
    SELECT DISTINCT dc.country_id, dt.time_id, dg.indicator_id,
           c.measure_value AS climate_gas_indicator_value
    FROM climate_indicator c
    LEFT JOIN dim_country dc ON c.country = dc.country_name
    LEFT JOIN dim_time dt ON c."year" = dt.data_year
    LEFT JOIN dim_climate_gas dg ON c.measure_name = dg.indicator_name
    WHERE c.country = c.location)
),
fact_cereal_and_climate AS (
  SELECT DISTINCT f.country_id, f.time_id, c.indicator_id, f.element_id, f.cereal_id,
         f.cereal_measure_value, c.climate_gas_indicator_value
  FROM int_fact_cereal_agg f
  LEFT JOIN int_fact_climate_agg c ON f.country_id = c.country_id AND f.time_id = c.time_id
)
"""


def warehouse_table_sql(name: str) -> str:
    """DuckDB SQL returning warehouse table ``name`` built from the raw tables."""
    return f"WITH {WAREHOUSE_CTES_SQL} SELECT * FROM {name}"


DIM_ELEMENT_SQL = warehouse_table_sql("dim_element")
DIM_COUNTRY_SQL = warehouse_table_sql("dim_country")
DIM_CEREALS_SQL = warehouse_table_sql("dim_cereals")
DIM_TIME_SQL = warehouse_table_sql("dim_time")
INT_CLIMATE_INDICATOR_SQL = warehouse_table_sql("int_climate_indicator")
INT_GREENHOUSE_GAS_SQL = warehouse_table_sql("int_greenhouse_gas")
DIM_CLIMATE_GAS_SQL = warehouse_table_sql("dim_climate_gas")
INT_FACT_CEREAL_AGG_SQL = warehouse_table_sql("int_fact_cereal_agg")
INT_FACT_CLIMATE_AGG_SQL = warehouse_table_sql("int_fact_climate_agg")
FACT_CEREAL_AND_CLIMATE_SQL = warehouse_table_sql("fact_cereal_and_climate")

FACT_SPOT_CHECK_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT dt.data_year, de.element_name, de.unit AS element_unit, dg.indicator_name, dg.indicator_abbrev,
       dg.unit AS indicator_unit, f.cereal_measure_value, f.climate_gas_indicator_value
FROM fact_cereal_and_climate f
LEFT JOIN dim_element de ON f.element_id = de.element_id
LEFT JOIN dim_climate_gas dg ON f.indicator_id = dg.indicator_id
LEFT JOIN dim_time dt ON f.time_id = dt.time_id
WHERE f.time_id = md5('2018') AND f.element_id = md5('Production')
  AND f.cereal_id = md5('Buckwheat') AND f.country_id = md5('Brazil')
"""


def _key_integrity_sql() -> str:
    parts = []
    for table, col in PRIMARY_KEYS:
        parts.append(f"""SELECT 'primary' AS kind, '{table}' AS table_name, '{col}' AS column_name,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
FROM (SELECT {col}, count(*) AS n FROM {table} GROUP BY {col}) WHERE {col} IS NULL OR n > 1""")
    for table, col in FOREIGN_KEYS:
        ref = _REFERENCES[col]
        parts.append(f"""SELECT 'foreign' AS kind, '{table}' AS table_name, '{col}' AS column_name,
  CAST(count(*) AS BIGINT) AS violations
FROM {table} t WHERE t.{col} IS NOT NULL AND t.{col} NOT IN (SELECT {col} FROM {ref} WHERE {col} IS NOT NULL)""")
    return f"WITH {WAREHOUSE_CTES_SQL} " + "\nUNION ALL\n".join(parts)


KEY_INTEGRITY_SQL = _key_integrity_sql()


WAREHOUSE_TABLES = ("cereal_data", "greenhouse_gas", "climate_indicator", "world_cities", "dim_element",
                    "dim_country", "dim_cereals", "dim_time", "int_climate_indicator", "int_greenhouse_gas",
                    "dim_climate_gas", "int_fact_cereal_agg", "int_fact_climate_agg", "fact_cereal_and_climate")

BUILD_STAR_WAREHOUSE_SQL = f"WITH {WAREHOUSE_CTES_SQL} " + " UNION ALL ".join(
    f"SELECT '{table_schema(n)}.{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {n}"
    for n in WAREHOUSE_TABLES)
