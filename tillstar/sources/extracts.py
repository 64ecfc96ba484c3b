"""Read the four source extracts with their declared schemas.

The shop's export lands each extract as a table with text business fields,
``bigint`` ids and two extract columns (``extracted_at``, ``row_no``). Rows
whose ``row_no`` repeats are one source row delivered twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar import schemas


def conform(df: DataFrame, schema: T.StructType, name: str = "extract",
            defaults: dict[str, str] | None = None) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Extra columns are dropped and order does not matter. A missing column
    with a declared default takes that value; any other missing column
    raises ``ValueError`` naming it.
    """
    defaults = defaults or {}
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in defaults]
    if missing:
        raise ValueError(f"{name} lacks declared column(s): {', '.join(missing)}")
    return df.select([(F.col(f.name) if f.name in present else F.lit(defaults[f.name]))
                      .cast(f.dataType).alias(f.name) for f in schema.fields])


CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV as text columns; quoted line breaks stay inside a record."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)


def defaulted_columns(df: DataFrame, name: str) -> tuple[str, ...]:
    """``extract.column`` for each declared default the table needs."""
    stem = schemas.SOURCES[name][0]
    return tuple(f"{name}.{c}" for c in schemas.COLUMN_DEFAULTS.get(stem, {}) if c not in df.columns)


def read_extract(spark: SparkSession, path: str, schema: T.StructType, name: str = "extract",
                 fmt: str = "parquet") -> DataFrame:
    """Read one extract from ``path`` and conform it to ``schema``."""
    return conform(spark.read.format(fmt).load(path), schema, name)


@dataclass(frozen=True)
class Extracts:
    """The four raw extracts, conformed to their declared schemas."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    #: ``extract.column`` names filled from a declared default (the column was absent).
    defaulted: tuple[str, ...] = ()

    def by_name(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products,
                "orders": self.orders, "order_items": self.order_items}


def load_extracts(spark: SparkSession, folder: str, fmt: str = "parquet") -> Extracts:
    """Read ``shop_customers``, ``shop_products``, ``shop_orders`` and
    ``shop_order_lines``, each with its format as suffix, from ``folder``.

    CSV extracts (``fmt="csv"``) have a header and any order of columns. CSV
    cannot tell null from empty: a blank text field is empty text, a blank id
    null."""
    frames, defaulted = {}, ()
    for name, (stem, schema, _key) in schemas.SOURCES.items():
        path = f"{folder.rstrip('/')}/{stem}.{fmt}"
        if fmt == "csv":
            raw = read_csv(spark, path)
            text = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
            raw = raw.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) if c in text else F.col(f"`{c}`")
                              for c in raw.columns])
        else:
            raw = spark.read.format(fmt).load(path)
        defaulted += defaulted_columns(raw, name)
        frames[name] = conform(raw, schema, stem, schemas.COLUMN_DEFAULTS.get(stem))
    return Extracts(**frames, defaulted=defaulted)


def extracts_from_frames(customers: DataFrame, products: DataFrame, orders: DataFrame,
                         order_items: DataFrame) -> Extracts:
    """Conform already-loaded DataFrames (for example a stream batch)."""
    raw = {"customers": customers, "products": products, "orders": orders, "order_items": order_items}
    frames, defaulted = {}, ()
    for name, (stem, schema, _key) in schemas.SOURCES.items():
        defaulted += defaulted_columns(raw[name], name)
        frames[name] = conform(raw[name], schema, name, schemas.COLUMN_DEFAULTS.get(stem))
    return Extracts(**frames, defaulted=defaulted)
