"""Fixed table specs of the export tables.

Each export file carries a header line with human-readable names. A spec maps
those names to column names and fixes the column order and kind of the typed
raw table: ``text`` columns are cleaned strings that are never NULL, ``money``
columns are ``decimal(38,9)`` amounts where junk reads as 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)


@dataclass(frozen=True)
class TableSpec:
    """Name, export headers and typed schema of one raw table."""

    name: str
    # export header -> column name, in table order
    headers: tuple[tuple[str, str], ...]
    money_columns: frozenset[str]
    key_header: str = "Order ID"

    @property
    def columns(self) -> list[str]:
        return [c for _, c in self.headers]

    @property
    def rename(self) -> dict[str, str]:
        return dict(self.headers)

    @property
    def key_column(self) -> str:
        return self.rename[self.key_header]

    def kind(self, column: str) -> str:
        return "money" if column in self.money_columns else "text"

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(c, MONEY if self.kind(c) == "money" else T.StringType(), True)
                for c in self.columns
            ]
        )

    def validate(self) -> None:
        """Fail early on a malformed spec, before anything is written."""
        cols = self.columns
        if not cols:
            raise ValueError(f"table spec {self.name!r} has no columns")
        if len(set(cols)) != len(cols):
            raise ValueError(f"table spec {self.name!r} repeats a column name")
        if len({h for h, _ in self.headers}) != len(self.headers):
            raise ValueError(f"table spec {self.name!r} repeats an export header")
        unknown = set(self.money_columns) - set(cols)
        if unknown:
            raise ValueError(f"table spec {self.name!r}: unknown money columns {sorted(unknown)}")


# Export header names of the orders files and their column names, in table order.
ORDERS = TableSpec(
    name="raw_orders",
    headers=(
        ("Order ID", "order_id"),
        ("Sap Contract Type", "sap_contract_type"),
        ("Sap Profile Id", "sap_id"),
        ("Status", "status"),
        ("Service Type", "service_type"),
        ("Service Name", "service_name"),
        ("Create Time", "create_time"),
        ("Order Time", "order_time"),
        ("Completed Time", "completed_time"),
        ("Pickup City", "pickup_city"),
        ("Pick Up Address", "pickup_address"),
        ("Drop Off Address", "dropoff_address"),
        ("Payment Method", "payment_method"),
        ("Total Fee Display", "total_fee_display"),
        ("Total Pay Display", "total_pay_display"),
        ("Store Name", "store_name"),
    ),
    money_columns=frozenset({"total_fee_display", "total_pay_display"}),
)

# Export header names of the order-attribute files and their column names, in table order.
ATTRIBUTES = TableSpec(
    name="raw_attributes",
    headers=(
        ("Order ID", "order_id"),
        ("Platform", "platform"),
        ("Customer Phone Number", "customer_phone_number"),
        ("Discount", "discount"),
        ("Tip Amount", "tip_amount"),
        ("Cancel Reason", "cancel_reason"),
        ("Cancel Key", "cancel_key"),
        ("Cancel By", "cancel_by"),
    ),
    money_columns=frozenset({"discount", "tip_amount"}),
)

# Export header names of the shift sign-up files and their column names, in table order.
REGISTRATIONS = TableSpec(
    name="raw_registrations",
    headers=(("Sap Profile Id", "sap_id"), ("Work Date", "work_date"), ("Shift Code", "shift_code")),
    money_columns=frozenset(),
    key_header="Sap Profile Id",
)

SPECS = {"orders": ORDERS, "attributes": ATTRIBUTES, "registrations": REGISTRATIONS}


def spec_for(name: str) -> TableSpec:
    """Look up a spec by short name; unknown names fail before any work."""
    try:
        spec = SPECS[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(SPECS)}") from None
    spec.validate()
    return spec
