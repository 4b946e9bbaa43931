"""Dataset specifications and the CSV dialect used across the lake zones."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The nine marketplace datasets, in load order.
DATASETS: tuple[str, ...] = (
    "customers",
    "purchase_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "sellers",
    "products",
    "geolocation",
    "category_translation",
)

# Declared schemas of the raw exports.  Zip prefixes and ids are strings so
# that leading zeros survive; timestamps carry no zone.
SCHEMAS: dict[str, str] = {
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "purchase_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz, updated_at timestamp_ntz, ingested_at timestamp_ntz"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "products": (
        "product_id string, product_category_name string, product_name_length int, "
        "product_description_length int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
    "category_translation": "product_category_name string, product_category_name_english string",
    "review_followups": "review_id string, order_id string, followup_message string, followup_at timestamp_ntz",
}

# Datasets whose values hold free text with quotes and line breaks; their CSV
# records may span lines, so they are read with multiLine (one task per file).
FREE_TEXT_DATASETS: frozenset[str] = frozenset({"order_reviews", "review_followups"})

# Reading marker for NULL.  Writers emit NULL as an unquoted empty field and the
# empty string as "" ; the reader maps only the unquoted empty field to NULL by
# giving univocity this marker, which no real field equals.
_NULL_MARKER = "\u0000"


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def parse_schema(ddl: str) -> T.StructType:
    """``"name type, ..."`` with flat column types into a ``StructType``."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def schema_of(dataset: str) -> T.StructType:
    return parse_schema(SCHEMAS[dataset])


@dataclass(frozen=True)
class CsvDialect:
    """CSV options that keep every value intact through a write and a read.

    Quotes are doubled inside quoted fields, blanks are kept, NULL and the
    empty string stay apart, and timestamps keep microseconds.  A file can be
    read by several tasks unless ``multi_line`` is on, which values with line
    breaks need.
    """

    sep: str = ","
    quote: str = '"'
    escape: str = '"'
    multi_line: bool = False
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    extra: dict = field(default_factory=dict)

    def write_options(self) -> dict[str, str]:
        opts = {
            "header": "true",
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": self.timestamp_format,
            "timestampNTZFormat": self.timestamp_format,
            "encoding": "UTF-8",
        }
        opts.update(self.extra)
        return opts

    def read_options(self, multi_line: bool | None = None) -> dict[str, str]:
        opts = {
            "header": "true",
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "multiLine": str(self.multi_line if multi_line is None else multi_line).lower(),
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "nullValue": _NULL_MARKER,
            "timestampFormat": self.timestamp_format,
            "timestampNTZFormat": self.timestamp_format,
            "encoding": "UTF-8",
        }
        opts.update(self.extra)
        return opts


DIALECT = CsvDialect()


@dataclass(frozen=True)
class Zones:
    """Root URIs of the three lake zones."""

    landing: str
    processing: str
    curated: str

    @classmethod
    def under(cls, root: str) -> "Zones":
        root = root.rstrip("/")
        return cls(f"{root}/landing", f"{root}/processing", f"{root}/curated")
