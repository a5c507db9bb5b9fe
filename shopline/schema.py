"""Declared schema of the retail tables.

Every table, its columns, keys, value checks and references between tables is
declared here once, as data.  The loader, the audits and the cascading jobs
all read these declarations instead of repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(*cols: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in cols])


OFFER = _fields(("barcode_number", StringType(), True), ("supply_price", LongType(), True))
ORDER_LINE = _fields(("barcode_number", StringType(), True), ("order_quantity", LongType(), True))
RECEIPT_LINE = _fields(("barcode_number", StringType(), True), ("supplied_quantity", LongType(), True))
CART_LINE = _fields(
    ("line_no", LongType(), True),
    ("barcode_number", StringType(), True),
    ("quantity", LongType(), True),
)

SCHEMAS: dict[str, StructType] = {
    "brand": _fields(("brand_id", LongType(), True), ("brand_name", StringType(), True)),
    "product": _fields(
        ("barcode_number", StringType(), True),
        ("product_name", StringType(), True),
        ("specification", StringType(), True),
        ("packaging", StringType(), True),
        ("brand_id", LongType(), True),
    ),
    "wholesaler": _fields(
        ("supplier_id", LongType(), True),
        ("supplier_name", StringType(), True),
        ("phone_number", StringType(), True),
        ("offers", ArrayType(OFFER, True), True),
    ),
    "store": _fields(
        ("store_id", LongType(), True),
        ("state", StringType(), True),
        ("city", StringType(), True),
        ("street_name", StringType(), True),
        ("street_number", StringType(), True),
        ("open_time", StringType(), True),
        ("close_time", StringType(), True),
    ),
    "store_inventory": _fields(
        ("store_id", LongType(), True),
        ("barcode_number", StringType(), True),
        ("stock_quantity", LongType(), True),
        ("selling_price", LongType(), True),
    ),
    "shopper": _fields(("customer_id", LongType(), True), ("phone_number", StringType(), True)),
    "loyalty_member": _fields(
        ("customer_id", LongType(), True),
        ("member_name", StringType(), True),
        ("point", LongType(), True),
    ),
    "sale": _fields(
        ("sale_id", LongType(), True),
        ("store_id", LongType(), True),
        ("customer_id", LongType(), True),
        ("sale_date", TimestampNTZType(), True),
        ("total_amount", LongType(), True),
    ),
    "sale_detail": _fields(
        ("sale_id", LongType(), True),
        ("barcode_number", StringType(), True),
        ("quantity", LongType(), True),
        ("unit_price", LongType(), True),
    ),
    "purchase_order": _fields(
        ("order_id", LongType(), True),
        ("store_id", LongType(), True),
        ("supplier_id", LongType(), True),
        ("order_date", TimestampNTZType(), True),
        ("lines", ArrayType(ORDER_LINE, True), True),
    ),
    "supply_record": _fields(
        ("receipt_id", LongType(), True),
        ("order_id", LongType(), True),
        ("supplier_id", LongType(), True),
        ("supplied_at", TimestampNTZType(), True),
        ("lines", ArrayType(RECEIPT_LINE, True), True),
    ),
    "checkout_request": _fields(
        ("cart_id", LongType(), True),
        ("store_id", LongType(), True),
        ("phone", StringType(), True),
        ("enroll", BooleanType(), True),
        ("member_name", StringType(), True),
        ("ts", TimestampNTZType(), True),
        ("lines", ArrayType(CART_LINE, True), True),
    ),
}

# Load order and names of the twelve tables.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables every job needs; the two feeds below may be absent and load empty.
REQUIRED: tuple[str, ...] = (
    "brand",
    "product",
    "wholesaler",
    "store",
    "store_inventory",
    "shopper",
    "loyalty_member",
    "sale",
    "sale_detail",
    "purchase_order",
)
OPTIONAL: tuple[str, ...] = ("supply_record", "checkout_request")

# The stored tables the audits cover (the checkout feed is a request stream, not state).
AUDITED: tuple[str, ...] = REQUIRED + ("supply_record",)

# Columns that may hold null; every other column, and every field of a nested
# list element, is required.
NULLABLE: dict[str, tuple[str, ...]] = {
    "product": ("specification", "packaging"),
    "wholesaler": ("phone_number",),
    "sale": ("customer_id",),
}

# Nested list columns of the audited tables.
NESTED: dict[str, str] = {"wholesaler": "offers", "purchase_order": "lines", "supply_record": "lines"}


@dataclass(frozen=True)
class Check:
    """A value rule: `column op bound`, where `column` may be `list.field`."""

    table: str
    column: str
    op: str
    bound: int

    def sql(self, ref: str) -> str:
        return f"{ref} {self.op} {self.bound}"


CHECKS: tuple[Check, ...] = (
    Check("store_inventory", "stock_quantity", ">=", 0),
    Check("store_inventory", "selling_price", ">=", 0),
    Check("loyalty_member", "point", ">=", 0),
    Check("sale", "total_amount", ">=", 0),
    Check("sale_detail", "quantity", ">", 0),
    Check("sale_detail", "unit_price", ">=", 0),
    Check("wholesaler", "offers.supply_price", ">=", 0),
    Check("purchase_order", "lines.order_quantity", ">", 0),
    Check("supply_record", "lines.supplied_quantity", ">", 0),
)


@dataclass(frozen=True)
class Key:
    """A primary or unique key; `nested` names the list whose elements carry the key."""

    table: str
    columns: tuple[str, ...]
    nested: str | None = None

    @property
    def label(self) -> str:
        return ",".join(self.columns)


KEYS: tuple[Key, ...] = (
    Key("brand", ("brand_id",)),
    Key("brand", ("brand_name",)),
    Key("product", ("barcode_number",)),
    Key("store", ("store_id",)),
    Key("store_inventory", ("store_id", "barcode_number")),
    Key("shopper", ("customer_id",)),
    Key("shopper", ("phone_number",)),
    Key("loyalty_member", ("customer_id",)),
    Key("sale", ("sale_id",)),
    Key("sale_detail", ("sale_id", "barcode_number")),
    Key("wholesaler", ("supplier_id",)),
    Key("wholesaler", ("supplier_id", "barcode_number"), nested="offers"),
    Key("purchase_order", ("order_id",)),
    Key("purchase_order", ("order_id", "barcode_number"), nested="lines"),
    Key("supply_record", ("receipt_id",)),
    Key("supply_record", ("receipt_id", "barcode_number"), nested="lines"),
)

CASCADE, SET_NULL, RESTRICT = "cascade", "set_null", "restrict"


@dataclass(frozen=True)
class Reference:
    """A foreign key from `child.column` (or `child.nested.column`) to `parent.parent_column`.

    `on_delete` is the action taken on the child when its parent row is deleted:
    remove the child row or list element, set the reference to null, or refuse
    the delete.  `declared` is False for soft references that the audits skip
    but renumbering still follows (the checkout feed names stores too).
    """

    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str
    nested: str | None = None
    declared: bool = True

    @property
    def child_label(self) -> str:
        if self.nested is None:
            return f"{self.child}.{self.column}"
        return f"{self.child}.{self.nested}.{self.column}"

    @property
    def parent_label(self) -> str:
        return f"{self.parent}.{self.parent_column}"


REFERENCES: tuple[Reference, ...] = (
    Reference("product", "brand_id", "brand", "brand_id", RESTRICT),
    Reference("store_inventory", "store_id", "store", "store_id", CASCADE),
    Reference("store_inventory", "barcode_number", "product", "barcode_number", RESTRICT),
    Reference("loyalty_member", "customer_id", "shopper", "customer_id", CASCADE),
    Reference("sale", "store_id", "store", "store_id", RESTRICT),
    Reference("sale", "customer_id", "shopper", "customer_id", SET_NULL),
    Reference("sale_detail", "sale_id", "sale", "sale_id", CASCADE),
    Reference("sale_detail", "barcode_number", "product", "barcode_number", RESTRICT),
    Reference("wholesaler", "barcode_number", "product", "barcode_number", CASCADE, nested="offers"),
    Reference("purchase_order", "store_id", "store", "store_id", RESTRICT),
    Reference("purchase_order", "supplier_id", "wholesaler", "supplier_id", RESTRICT),
    Reference("purchase_order", "barcode_number", "product", "barcode_number", RESTRICT, nested="lines"),
    Reference("supply_record", "order_id", "purchase_order", "order_id", CASCADE),
    Reference("supply_record", "supplier_id", "wholesaler", "supplier_id", RESTRICT),
    Reference("supply_record", "barcode_number", "product", "barcode_number", RESTRICT, nested="lines"),
    Reference("checkout_request", "store_id", "store", "store_id", RESTRICT, declared=False),
)


@dataclass(frozen=True)
class Default:
    """Value given to a column that an incoming row omits; `now` means the as-of time."""

    table: str
    column: str
    value: object = field(default=None)
    now: bool = False


DEFAULTS: tuple[Default, ...] = (
    Default("loyalty_member", "point", 0),
    Default("sale", "total_amount", 0),
    Default("sale", "sale_date", now=True),
    Default("purchase_order", "order_date", now=True),
)
