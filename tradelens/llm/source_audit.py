"""How the word use of a language's sources differs, to find sources that are unlike the rest.

Words are counted once for each task, source and language, and stored. From then on
only 64-bit digests of the words travel: the first and last word of each digest show
whether two words share it, and only then are they told apart by their text. The
text joins again for the words that are reported.

Shares are whole billionths, and two shares p and q of a word differ by
``(p - q)^2 / (p + q)``, rounded down; sources differ by the sum over all words.

Defined results for odd rows: a null text, language or source is empty; repeated
rows count each; a source without words still has its distances; an empty table
has no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.common import let_workers_import
from tradelens.sources.storage import stored

#: Bytes of words as they are, capitals A-Z lowered; all other ASCII characters separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Distinct words, by source, that a task holds before it passes their counts on (about 100 MB).
HELD_WORDS = 600_000


def count_words(docs: DataFrame, lang_column: str, source_column: str, text_column: str) -> DataFrame:
    """Partial counts: ``lang, term`` with its ``docs`` and ``occurrences``, and those of each source; several rows for a word at times."""
    schema = "lang string, term binary, docs bigint, occurrences bigint, sources array<struct<source:string,count:bigint>>"
    let_workers_import(docs.sparkSession)
    texts = docs.select(
        _filled(lang_column).alias("lang"), _filled(source_column).alias("source"), _filled(text_column).cast("binary").alias("text")
    )

    def rows(lang: str, documents: Counter, sources: dict[str, Counter]) -> pa.RecordBatch:
        place = dict(zip(documents, range(len(documents))))
        terms = np.concatenate([np.fromiter(map(place.__getitem__, counts), np.int64, len(counts)) for counts in sources.values()])
        counts = np.concatenate([np.fromiter(counts.values(), np.int64, len(counts)) for counts in sources.values()])
        source = np.repeat(np.arange(len(sources)), [len(counts) for counts in sources.values()])
        order = np.argsort(terms, kind="stable")
        names = pa.array(list(sources), pa.string()).take(pa.array(source[order]))
        pairs = pa.StructArray.from_arrays([names, pa.array(counts[order])], names=["source", "count"])
        ends = np.cumsum(np.bincount(terms, minlength=len(place)))
        total = np.bincount(terms, counts, len(place)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]).take(pa.array(np.zeros(len(place), np.int64))), pa.array(list(place), pa.binary()),
             pa.array(list(documents.values()), pa.int64()), pa.array(total),
             pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pairs)],
            names=["lang", "term", "docs", "occurrences", "sources"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies, held = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.translate(WORD_BYTES).split()
                documents, sources = tallies.setdefault(lang, (Counter(), {}))
                counts = sources.setdefault(source, Counter())
                held -= len(counts)
                documents.update(set(words))
                counts.update(words)
                held += len(counts)
                if held > HELD_WORDS:
                    yield from (rows(lang, *tally) for lang, tally in tallies.items())
                    tallies, held = {}, 0
        yield from (rows(lang, *tally) for lang, tally in tallies.items())

    return texts.mapInArrow(run, schema)


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A word's smoothed share of all words, in billionths plus one. Decimals keep large counts exact."""
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", above, (total + 2 * terms).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    """How far two shares are apart."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _frequent(counts: DataFrame, word: list[str], least_docs: int) -> DataFrame:
    """The words, by the columns ``word``, in at least so many documents, with their occurrences in the language."""
    totals = counts.groupBy(*word).agg(F.sum("docs").alias("docs"), F.sum("occurrences").alias("in_lang"))
    return stored(totals.where(F.col("docs") >= least_docs).drop("docs"), "frequent-words")


def _told_apart(counts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``counts`` with a ``slot`` that tells words of one digest apart, the frequent words, and the ``term`` of each digest and slot.

    Only digests that may hold a frequent word are looked at.
    """
    frequent = _frequent(counts, ["lang", "digest"], least_docs)
    spelled = stored(
        counts.select("digest", "term").join(frequent, "digest", "left_semi")
        .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "terms",
    )
    shared = spelled.where("term != last").select("digest")
    alone = spelled.where("term = last").select("digest", F.lit(0).alias("slot"), "term")
    if shared.isEmpty():
        return counts.withColumn("slot", F.lit(0)), frequent.withColumn("slot", F.lit(0)), alone
    slots = counts.select("digest", "term").join(shared, "digest", "left_semi").distinct().select(
        "digest", F.row_number().over(Window.partitionBy("digest").orderBy("term")).alias("slot"), "term")
    slots = stored(slots, "shared-digests")
    split = counts.join(slots, ["digest", "term"], "left").withColumn("slot", F.coalesce("slot", F.lit(0)))
    return split, _frequent(split, ["lang", "digest", "slot"], least_docs), alone.unionByName(slots)


def audit(
    docs: DataFrame,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
    least_docs: int = 10,
    top: int = 10,
    digest: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """For each language and source: its distance to every other source, and the words it overuses most.

    Returns ``lang, source, part, item, value, rank``: part ``pair`` has the other
    sources, part ``term`` the ``top`` words whose share exceeds the language's. Words
    count if at least ``least_docs`` documents of the language have them.
    """
    counts = stored(count_words(docs, lang_column, source_column, text_column).withColumn("digest", digest("term")), "word-counts")
    counts, kept, terms = _told_apart(counts, least_docs)
    word = ["lang", "digest", "slot"]
    used = counts.select(*word, "sources").join(kept, word).select(*word, "in_lang", F.explode("sources").alias("of"))
    used = stored(used.groupBy(*word, "in_lang", "of.source").agg(F.sum("of.count").alias("count")), "term-counts")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("own_terms"))
    groups = docs.select(_filled(lang_column).alias("lang"), _filled(source_column).alias("source")).distinct()
    zero = F.lit(0).cast("bigint")
    groups = groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").select(
        "lang", "source", *(F.coalesce(c, zero).alias(c) for c in ("terms", "lang_total", "total", "own_terms")))
    groups = stored(
        groups.withColumn("unused", F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms"))).otherwise(zero)), "groups"
    )
    used = used.join(groups, ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("total"), F.col("terms")))
    return _distances(used, groups).unionByName(_overused(used, terms, top))


def _distances(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Part ``pair``. Words that one of two sources lacks need no join: they are counted by share.

    Every word is first taken as used by one of the two only; words that both use then correct the sum.
    """
    p, z = F.col("p"), F.col("unused")
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"), F.col("own_terms").alias("other_terms"))
    oz = F.col("other_unused")
    neither = groups.join(other, "lang").where("source != item").select(
        "lang", "source", "item",
        F.when(F.col("terms") > 0, (F.col("terms") - F.col("own_terms") - F.col("other_terms")) * difference(z, oz))
        .otherwise(0).alias("value"),
    )
    one = used.groupBy("lang", "source", "p").agg(F.count("*").alias("words")).join(other, "lang").where("source != item") \
        .groupBy("lang", "source", "item").agg(F.sum(F.col("words") * difference(p, oz)).alias("value"))
    mine = used.select("lang", "digest", "slot", "source", "p", "unused")
    theirs = used.select("lang", "digest", "slot", F.col("source").alias("item"), F.col("p").alias("q"), F.col("unused").alias("other_unused"))
    q = F.col("q")
    both = mine.join(theirs, ["lang", "digest", "slot"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.sum(difference(p, q) - difference(p, oz) - difference(z, q) + difference(z, oz)).alias("value"))
    one_sided = one.unionByName(both)
    mirrored = one_sided.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    sums = neither.unionByName(one_sided).unionByName(mirrored).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(sums.withColumn("part", F.lit("pair")))


def _overused(used: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """Part ``term``. The value of the last word that can be reported is found first, so few words need their text."""
    q = share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    over = used.withColumn("q", q).where("p > q").select(
        "lang", "source", "digest", "slot", difference(F.col("p"), F.col("q")).alias("value"))
    group = Window.partitionBy("lang", "source")
    highest = over.select("lang", "source", "value", F.row_number().over(group.orderBy(F.desc("value"))).alias("rank"))
    least = highest.where(F.col("rank") <= top).groupBy("lang", "source").agg(F.min("value").alias("least"))
    shown = over.join(least, ["lang", "source"]).where("value >= least").join(terms, ["digest", "slot"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    return _ranked(shown).where(F.col("rank") <= top)


def _ranked(items: DataFrame) -> DataFrame:
    """Items of each source and part by value, the highest first, then by name."""
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return items.select("lang", "source", "part", "item", F.col("value").cast("bigint").alias("value"), F.row_number().over(order).alias("rank"))
