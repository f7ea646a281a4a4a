"""Column expressions used across the cleaning, warehouse and report jobs.

Every helper returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation and never calls
back into Python.
"""

from croplens.functions.keys import md5_key, md5_text
from croplens.functions.numbers import (
    DECIMAL_MEASURE,
    guarded_corr,
    round_to_long,
    to_measure_decimal,
)
from croplens.functions.text import (
    csv_cells,
    decode,
    regex_strip,
    remove_spaces,
    replace_values,
    slice_text,
    unquote_csv_cell,
)

__all__ = [
    "DECIMAL_MEASURE",
    "csv_cells",
    "decode",
    "guarded_corr",
    "md5_key",
    "md5_text",
    "regex_strip",
    "remove_spaces",
    "replace_values",
    "round_to_long",
    "slice_text",
    "to_measure_decimal",
    "unquote_csv_cell",
]
