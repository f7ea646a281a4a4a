"""Sources and sinks: raw tables, line parsers, archives, CSV, warehouse tables, JDBC."""

from croplens.sources.archives import read_tar_members, read_text_lines
from croplens.sources.csv import parse_lines_by_position, read_csv_header
from croplens.sources.lines import (
    label_climate_measures,
    parse_annual_series,
    parse_grid_lines,
    parse_station_lines,
)
from croplens.sources.sinks import (
    append_to_jdbc,
    create_schemas,
    create_view,
    publish_datasets,
    register_table,
    write_csv,
    write_table,
)
from croplens.sources.tables import read_raw, table_path

__all__ = [
    "append_to_jdbc", "create_schemas", "create_view", "label_climate_measures",
    "parse_annual_series", "parse_grid_lines", "parse_lines_by_position", "parse_station_lines",
    "publish_datasets", "read_csv_header", "read_raw", "read_tar_members", "read_text_lines",
    "register_table", "table_path", "write_csv", "write_table",
]
