"""Wide-to-long and long-to-wide reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None,
            var_name: str, value_name: str, value_type: str | None = None) -> DataFrame:
    """Wide to long over ``values`` (default: every non-id column), keeping NULL cells.

    ``DataFrame.unpivot`` needs one common value type, so the value columns are
    cast to ``value_type`` (default ``string``) first. Unpivot only the columns
    you need: a filter on the variable above the unpivot is not pushed below
    Spark's ``Expand``.
    """
    if values is None:
        values = [c for c in df.columns if c not in ids]
    vt = value_type or "string"
    casted = df.select(*[F.col(f"`{c}`") for c in ids],
                       *[F.col(f"`{c}`").cast(vt).alias(c) for c in values])
    return casted.unpivot(list(ids), list(values), var_name, value_name)


def pivot_strict(df: DataFrame, index: Sequence[str], key: str, value: str,
                 keys: Sequence[str], names: Mapping[str, str] | None = None) -> DataFrame:
    """Long to wide with no aggregation: a duplicate cell fails the job, an absent one is NULL.

    ``keys`` lists the pivot values up front so Spark needs no extra job to
    discover them. The duplicate check is part of the same aggregation: a cell
    holding two rows evaluates ``raise_error`` on the executor, so no data is
    brought to the driver.
    """
    names = dict(names or {})
    aggs: list[Column] = []
    for k in keys:
        hit = F.col(key) == F.lit(k)
        n = F.count(F.when(hit, F.lit(1)))
        cell = F.max(F.when(hit, F.col(value)))
        aggs.append(
            F.when(n > 1, F.raise_error(F.concat(F.lit(f"duplicate pivot cell for {key}={k} at "),
                                                 F.to_json(F.struct(*[F.col(i) for i in index])))))
            .otherwise(cell).alias(names.get(k, k))
        )
    return df.groupBy(*index).agg(*aggs)


def pivot_conditional_max(df: DataFrame, index: Sequence[str],
                          specs: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Pivot several key/value pairs at once: ``max(if(key = x, value, NULL))`` per spec.

    ``specs`` holds ``(output_name, key_column, key_value, value_column)``.
    One hash aggregation with map-side partial maxima, so skewed groups are
    combined before the shuffle.
    """
    aggs = [F.max(F.when(F.col(kc) == F.lit(kv), F.col(vc))).alias(out) for out, kc, kv, vc in specs]
    return df.groupBy(*index).agg(*aggs)
