"""Declared schemas of the shop's operational extracts and a reader for them.

Tables are read with these schemas rather than inferred ones, so a drifting
extract fails loudly at the scan instead of deep inside a join, and the
parquet reader can prune columns and push filters down.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    """Build a nullable StructType from ``"name type, name type"`` text."""
    types = {"bigint": LongType(), "string": StringType(), "rate": DecimalType(6, 4)}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "trade_orders": _schema(
        "id bigint, pay_id bigint, user_id bigint, merchant_id bigint, status bigint,"
        " order_type bigint, source_type bigint, created_at bigint, updated_at bigint,"
        " confirm_time bigint, delivery_time bigint, delivery_price bigint,"
        " consignee string, consignee_phone string, delivery_province string,"
        " delivery_city string, delivery_detail_address string, guid string,"
        " device_type bigint, tsmcid string, channel string"
    ),
    "sub_orders": _schema(
        "id bigint, order_id bigint, sku_id bigint, sku_name string, amount bigint,"
        " unit_price bigint, total_price bigint, discount_price bigint,"
        " platform_discount bigint, merchant_discount bigint, settlement_price bigint,"
        " status bigint, created_at bigint"
    ),
    "shop_users": _schema(
        "id bigint, username string, mobile string, created_at bigint,"
        " register_channel string, invite_user_id bigint, last_login_ip string,"
        " open_id string"
    ),
    "merchants": _schema(
        "id bigint, name string, contacter string, contacter_phone string,"
        " service_rate rate, bd_name string"
    ),
    "skus": _schema(
        "id bigint, product_id bigint, merchant_id bigint, sku_name string, price bigint,"
        " cate_ids string, promotion_id bigint, settlement_price bigint"
    ),
    "categories": _schema("id bigint, name string, parent_id bigint"),
    "coupons": _schema(
        "id bigint, title string, type bigint, created_at bigint, reward_id bigint,"
        " reward_title string, channel string"
    ),
    "order_coupons": _schema(
        "id bigint, order_id bigint, coupon_id bigint, user_id bigint, created_at bigint"
    ),
    "group_orders": _schema(
        "order_id bigint, user_id bigint, pin_activities_id bigint, type bigint,"
        " pin_event_id bigint, pin_event_status bigint, is_winner bigint, created_at bigint"
    ),
    "refunds": _schema(
        "id bigint, order_id bigint, sub_order_id bigint, refund_status bigint,"
        " apply_time bigint, refunded_time bigint"
    ),
    "delivery_messages": _schema(
        "order_id bigint, status bigint, delivery_com_name string, delivery_no string,"
        " updated_at bigint, msg string"
    ),
    "delivery_updates": _schema(
        "id bigint, order_id bigint, status bigint, delivery_com_name string, delivery_no string,"
        " updated_at bigint, msg string"
    ),
    "reward_rules": _schema(
        "rule_id bigint, reward_id bigint, reward_title string, coupon_id bigint,"
        " coupon_title string, is_multi_coupons bigint, coupons_info string"
    ),
    "traffic": _schema(
        "doc_id string, date string, terminal string, total_cnt bigint, valid_cnt bigint"
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class ShopTables:
    """Lazily opened extracts under one folder; each attribute is a DataFrame.

    Opening is free: nothing is scanned until a plan that uses the table runs.
    ``facts_path`` (or the session setting ``spark.tradelens.factsPath``) names
    a stored fact store that fact-based jobs read instead of the extracts.
    """

    def __init__(self, spark: SparkSession, root: str, facts_path: str | None = None):
        from tradelens.settings import FACTS_CONF

        self.spark = spark
        self.root = root
        self.facts_path = facts_path or spark.conf.get(FACTS_CONF, None) or None

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def trade_orders(self) -> DataFrame:
        return self.read("trade_orders")

    @cached_property
    def sub_orders(self) -> DataFrame:
        return self.read("sub_orders")

    @cached_property
    def shop_users(self) -> DataFrame:
        return self.read("shop_users")

    @cached_property
    def merchants(self) -> DataFrame:
        return self.read("merchants")

    @cached_property
    def skus(self) -> DataFrame:
        return self.read("skus")

    @cached_property
    def categories(self) -> DataFrame:
        return self.read("categories")

    @cached_property
    def coupons(self) -> DataFrame:
        return self.read("coupons")

    @cached_property
    def order_coupons(self) -> DataFrame:
        return self.read("order_coupons")

    @cached_property
    def group_orders(self) -> DataFrame:
        return self.read("group_orders")

    @cached_property
    def refunds(self) -> DataFrame:
        return self.read("refunds")

    @cached_property
    def delivery_messages(self) -> DataFrame:
        return self.read("delivery_messages")

    @cached_property
    def delivery_updates(self) -> DataFrame:
        return self.read("delivery_updates")

    @cached_property
    def reward_rules(self) -> DataFrame:
        return self.read("reward_rules")

    @cached_property
    def traffic(self) -> DataFrame:
        return self.read("traffic")


def scan_table(spark: SparkSession, sources: dict[str, dict], source: str, table_or_sql: str) -> DataFrame:
    """Rows of a table, or of a SQL query, from a named source.

    ``sources`` maps a name to its settings: ``{"format": "jdbc", "options":
    {...}}`` for a relational database (the query runs in the database),
    ``{"format": "parquet", "path": root}`` for a folder of ``<table>.parquet``
    extracts, or ``{"format": "catalog"}`` for tables of the session catalog.
    Text starting with ``SELECT`` or ``WITH`` is a query. An unknown name is an
    error.
    """
    if source not in sources:
        raise KeyError(f"unknown source {source!r}; known: {sorted(sources)}")
    cfg = sources[source]
    kind = cfg.get("format", "parquet")
    is_query = table_or_sql.lstrip().split(None, 1)[0].upper() in ("SELECT", "WITH")
    if kind == "jdbc":
        reader = spark.read.format("jdbc").options(**cfg.get("options", {}))
        key = "query" if is_query else "dbtable"
        return reader.option(key, table_or_sql).load()
    if kind == "catalog":
        return spark.sql(table_or_sql) if is_query else spark.table(table_or_sql)
    root = cfg["path"]
    if is_query:
        raise ValueError("queries over file sources go through spark.sql with the tables as arguments")
    schema = SCHEMAS.get(table_or_sql)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.format(kind).load(f"{root.rstrip('/')}/{table_or_sql}.{kind}")
