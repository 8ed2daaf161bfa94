"""tradelens: commerce analytics for an online shop, written as Spark DataFrame jobs.

The library turns raw operational extracts (orders, order lines, users,
merchants, SKUs, coupons, group buys, refunds, parcel tracking and visitor
documents) into an order-line fact table and the reports built on it: daily
and per-platform KPIs, new-customer attribution, campaign repurchase,
purchase frequency, fulfilment timelines, marketing audiences, cohort
funnels, parameterised table reports and alerts.

Layout:

* ``sources``   - declared schemas and readers/writers (parquet, JSON, text, CSV, JDBC).
* ``functions`` - column expressions: business time, money, text, JSON, arrays.
* ``operators`` - reusable DataFrame operators: merges, filters, paging, funnels,
  periods, incremental cursors.
* ``plans``     - the business jobs, each a DataFrame plan over the source tables.
* ``streaming`` - Structured Streaming forms of the incremental jobs.
"""

__version__ = "0.1.0"
