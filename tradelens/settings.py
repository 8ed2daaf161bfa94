"""Business codes and defaults shared by every job.

Every value here is a default argument of some job, never a hidden constant:
callers running against another shop pass their own.
"""

from __future__ import annotations

# The shop's business clock. Epoch seconds are read as wall-clock time in this
# zone; a business day is a calendar day in it.
BUSINESS_TZ = "+08:00"

# Report clock used when a job is given no ``as_of`` and the session sets no
# ``spark.tradelens.asOf``: the close of the sample extracts shipped with the
# shop's data (2018-07-01 00:00 business time).
DEFAULT_AS_OF = "2018-07-01 00:00:00"

# Session setting that overrides the report clock for every job.
AS_OF_CONF = "spark.tradelens.asOf"

# Session setting naming a stored fact store (see ``plans.warehouse.build_fact_store``);
# when set, jobs read fact lines from it instead of joining the extracts again.
FACTS_CONF = "spark.tradelens.factsPath"

# Order statuses that count as paid: 2 awaiting shipment, 3 shipped,
# 5 received, 6 completed, 7 refunded, 8 and 9.
PAID_STATUSES = (2, 3, 5, 6, 7, 8, 9)

# Order-line statuses that mean a refund is under way or done.
REFUND_LINE_STATUSES = (4, 5, 6, 7)

# Sales source codes of a fact line.
SOURCE_LOTTERY = -1
SOURCE_GROUP_BUY = 0
SOURCE_DIRECT = 1
SOURCE_AFFILIATE = 2
SOURCE_SPECIAL = 100

# Order types and group-buy row types.
ORDER_TYPE_GROUP_BUY = 3
ORDER_TYPE_SPECIAL = 6
GROUP_TYPE_LOTTERY = 2

# Group status codes: 1 open, 2 succeeded, 3 failed.
GROUP_OPEN = 1
GROUP_SUCCEEDED = 2
GROUP_FAILED = 3

# Coupon types.
COUPON_PLATFORM = 1
COUPON_MERCHANT = 2

# Rewards whose coupons count as organic (newcomer) acquisition.
ORGANIC_REWARDS = (0, 1, 441)

# Marketing channel label that marks the reseller channel.
RESELLER_CHANNEL = "微商"

# Carrier statuses of parcel tracking.
CARRIER_COLLECTED = 1
CARRIER_SIGNED = 3
CARRIER_PROBLEM = (2, 4, 6)

# First business day of the shop's KPI history; day-by-day tables start here.
DEFAULT_FIRST_DAY = "2017-01-01"


def resolve_as_of(spark, as_of=None) -> str:
    """The report clock as ``YYYY-MM-DD HH:MM:SS`` business time.

    An explicit ``as_of`` wins, then the session setting ``spark.tradelens.asOf``,
    then :data:`DEFAULT_AS_OF`.
    """
    import datetime as dt

    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(as_of, dt.date):
        return as_of.strftime("%Y-%m-%d 00:00:00")
    text = str(as_of)
    return text if len(text) > 10 else text + " 00:00:00"


# Session settings the jobs are designed for on a large cluster. Most are
# Spark's defaults, listed so a deployment does not switch them off:
# adaptive execution (join choice from runtime sizes, coalescing of small
# shuffle partitions, splitting of a skewed join key such as a heavy account,
# sizing of rebalanced partitioned writes) and RocksDB state for the windowed
# streams, whose per-day payment state grows with the payments of a day.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Also split a heavy account where the result is then shuffled once more.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(builder):
    """A ``SparkSession.Builder`` with :data:`RECOMMENDED_CONF` set (explicit settings win)."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
