"""Secrets in texts, told apart by who else has them.

Candidates are found by pattern. Each candidate's value is then counted over the
whole corpus: a value that several owners publish is an example copied from
documentation, a value that only one owner has looks like a live credential.

Everything runs as SQL expressions. Defined results for odd rows: a null text has
no candidates; repeated rows are scanned each, and copies within one owner don't
make a value an example; a null owner or repository counts as one like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators.graphs import join_hot
from tradelens.sources.storage import stored

#: Per kind of secret, in reporting order: its pattern, the group that holds the value, and the value's least length.
KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # A run of hexadecimal digits is matched whole, so short runs can be left out by the pattern itself.
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
MASK = "[secret]"


def find(text: Column) -> Column:
    """The candidates in a text, as an array of (start, kind, end, value) ordered by start, then kind.

    Positions count code points, the end is exclusive, and ``kind`` is the place in :data:`KINDS`.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_find(text, k, *rule) for k, rule in enumerate(KINDS.values())]))


def _find(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """One kind's candidates. The text between matches gives the matches their places."""
    spans = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + F.length(piece["gap"])
        end = start + F.length(F.coalesce(piece["match"], F.lit("")))
        value = F.regexp_extract(piece["match"], pattern, group) if group else piece["match"]
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value")))
        kept = F.when(F.length(value) >= least, F.concat(found["spans"], span.cast(spans))).otherwise(found["spans"])
        return F.struct(end.cast("bigint").alias("at"), kept.alias("spans"))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    none = F.array().cast(spans)
    first = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, first, add, lambda found: found["spans"])).otherwise(none)


def classify(
    scanned: DataFrame,
    repository_column: str,
    owner_column: str,
    row_column: str,
    secrets_column: str,
    example_owners: int = 2,
) -> DataFrame:
    """One row for each candidate of ``scanned``: its row, its span, and whether it is a widely copied example.

    ``secrets_column`` holds what :func:`find` gives; ``scanned`` should be stored. ``repositories`` and ``owners`` count who has the value in the whole
    corpus; from ``example_owners`` owners on it is an example. A frequent value is
    first counted where it lies, and joined back in as many tasks as it needs.
    """
    found = (
        scanned.where(F.size(secrets_column) > 0)
        .select(
            F.col(row_column),
            F.col(repository_column).alias("repository"),
            F.col(owner_column).alias("owner"),
            F.explode(secrets_column).alias("secret"),
        )
        .withColumn("value_hash", F.xxhash64("secret.value"))
    )
    places = found.select("value_hash", "repository", "owner").distinct()
    spread = places.groupBy("value_hash").agg(
        F.count(F.lit(1)).alias("repositories"),
        F.count_distinct(F.struct("owner")).alias("owners"),
    )
    return join_hot(found, spread, "value_hash").select(
        row_column, "secret", "repositories", "owners", (F.col("owners") >= example_owners).alias("example")
    )


def scan(docs: DataFrame, id_column: str, text_column: str, repository_column: str, owner_column: str) -> DataFrame:
    """One row for each row of ``docs``: ``id``, its ``secrets``, and how many are ``examples`` and how many ``live``."""
    rows = stored(
        docs.select(
            F.col(id_column).alias("id"), F.col(repository_column).alias("repository"), F.col(owner_column).alias("owner"),
            F.monotonically_increasing_id().alias("row"), find(F.col(text_column)).alias("secrets"),
        ),
        "secrets",
    )
    counts = classify(rows, "repository", "owner", "row", "secrets").groupBy("row").agg(
        F.count_if("example").alias("examples"), F.count_if(~F.col("example")).alias("live")
    )
    return rows.join(counts, "row", "left").select(
        "id", "secrets", F.coalesce("examples", F.lit(0)).alias("examples"), F.coalesce("live", F.lit(0)).alias("live")
    )


def mask_live(docs: DataFrame, text_column: str, repository_column: str, owner_column: str) -> DataFrame:
    """``docs`` with every live-looking credential replaced by :data:`MASK`; examples and all other text stay.

    Only rows that hold a candidate are shuffled.
    """
    scanned = stored(
        docs.withColumns({"__row": F.monotonically_increasing_id(), "__secrets": find(F.col(text_column))}), "secrets"
    )
    rows = scanned.where(F.size("__secrets") > 0)
    live = (
        classify(rows, repository_column, owner_column, "__row", "__secrets")
        .where(~F.col("example"))
        .groupBy("__row")
        .agg(F.array_sort(F.collect_list(F.struct("secret.start", "secret.end"))).alias("__live"))
    )

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(F.col(text_column), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        longer = F.struct(F.concat(done["text"], gap, F.lit(MASK)).alias("text"), span["end"].alias("at"))
        inside = F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= done["at"], longer).otherwise(inside)

    def end(done: Column) -> Column:
        return F.concat(done["text"], F.substring(F.col(text_column), (done["at"] + 1).cast("int"), F.lit(2**31 - 1)))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))
    masked = rows.join(live, "__row", "left").withColumn(
        text_column, F.when(F.col("__live").isNull(), F.col(text_column)).otherwise(F.aggregate("__live", start, cut, end))
    )
    return masked.select(*docs.columns).unionByName(scanned.where(F.size("__secrets") == 0).select(*docs.columns))
