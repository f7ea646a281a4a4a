"""Compares a job's rows with those of its reference SQL."""

import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["city_roster", "crop_records", "emission_history", "climate_file_lines", "wb_series_wide",
              "co2_annual", "grid_lines", "station_lines", "indicator_meta", "cell_countries"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def duck_rows(source_dir, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql, source_dir, ordered=False):
    """The DataFrame holds the same rows as the DuckDB query (as a multiset unless ``ordered``)."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rows(source_dir, sql)]
    if ordered:
        assert got == want
    else:
        extra, missing = Counter(got) - Counter(want), Counter(want) - Counter(got)
        assert not extra and not missing, f"extra {list(extra)[:5]} missing {list(missing)[:5]}"
