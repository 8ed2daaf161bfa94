"""Rings of accounts tied together by shared phones or invitations.

A single odd order rarely shows a reseller or a fraud; the accounts around it do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.graphs import components, join_hot
from tradelens.plans.warehouse import paid_orders
from tradelens.sources.tables import ShopTables


def plain_phone(phone) -> Column:
    """A phone without white space of any kind and without a leading +86; NULL if nothing is left."""
    text = F.regexp_replace(F.regexp_replace(phone, r"(?U)\s", ""), r"^\+86", "")
    return F.when(text != "", text)


def account_rings_of(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Every account in a ring of two or more, with the ring's lowest account, its size and its paid orders.

    Accounts are linked if they share a phone (their own or one that a paid order
    was sent to) or if one invited the other. Everyone with a phone is linked to
    the lowest account that has it, which ties them together without forming pairs.
    """
    accounts = users.select(F.col("id").alias("user_id"))
    bought = paid_orders(orders).select("user_id", plain_phone("consignee_phone").alias("phone"))
    phones = users.select(F.col("id").alias("user_id"), plain_phone("mobile").alias("phone")).unionByName(
        bought.distinct().join(accounts, "user_id", "left_semi")
    ).where(F.col("phone").isNotNull()).select("user_id", F.xxhash64("phone").alias("hash"), "phone").distinct()
    lowest = phones.groupBy("hash", "phone").agg(F.min("user_id").alias("b"))
    same_phone = join_hot(phones, lowest.withColumnRenamed("phone", "of_phone"), "hash") \
        .where("phone = of_phone").select(F.col("user_id").alias("a"), "b")
    invited = users.select(F.col("id").alias("a"), F.col("invite_user_id").alias("user_id")) \
        .join(accounts, "user_id", "left_semi").select("a", F.col("user_id").alias("b"))
    members = components(same_phone.unionByName(invited)).select(
        F.col("node").alias("user_id"), F.col("component").alias("ring_id"))
    counts = bought.groupBy("user_id").agg(F.count("*").alias("orders"))
    rings = members.join(counts, "user_id", "left").groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.coalesce(F.sum("orders"), F.lit(0)).alias("ring_orders"))
    return join_hot(members, rings, "ring_id").select("user_id", "ring_id", "ring_size", "ring_orders")


def account_rings(spark: SparkSession, root: str) -> DataFrame:
    """The rings among all accounts."""
    t = ShopTables(spark, root)
    return account_rings_of(t.shop_users, t.trade_orders)
