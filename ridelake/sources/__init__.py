"""Sources and sinks: CSV export folders, landed export tables, Parquet
tables with atomic replacement, views and JSON Lines."""
from ridelake.sources.exports import order_attributes, read_export, ride_orders, shifts
from ridelake.sources.tables import (
    create_table_view,
    create_view,
    materialize_table,
    read_json_lines,
    read_table,
    register_table,
    table_exists,
    table_path,
    write_json_lines,
    write_table,
)

__all__ = [
    "create_table_view",
    "create_view",
    "materialize_table",
    "order_attributes",
    "read_export",
    "read_json_lines",
    "read_table",
    "register_table",
    "ride_orders",
    "shifts",
    "table_exists",
    "table_path",
    "write_json_lines",
    "write_table",
]
