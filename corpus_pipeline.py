"""From raw documents to training sequences, in five stages.

Each stage is a function of the session, the documents kept so far and the data
folder. Its result is written as Parquet and read again by the next stage. All
but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import language_id, packing, secret_scan, simhash, toxicity
from tradelens.llm.common import read_table
from tradelens.llm.queries import fit_languages, fit_toxicity, word_tokenizer_path
from tradelens.sources.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is in a language that the corpus is labelled with; texts without letters go."""
    found = language_id.identify(docs, fit_languages(docs), docs.columns, names=("__language", "__score"))
    return found.where(F.col("__language") != language_id.UNDETERMINED).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = fit_toxicity(docs, read_table(spark, root, "labels"))
    return toxicity.score(docs, model, docs.columns, name="__toxicity").where("__toxicity < 0.5").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near-duplicates, also if rows or ids are repeated."""
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    marked = stored(simhash.fingerprints(numbered, numbered.columns, name="__fingerprint"), "fingerprints")
    rows = marked.select("__row", F.col("__fingerprint").alias("fingerprint"))
    first = simhash.near_duplicates(rows, "__row").where("__row = component_id")
    return marked.join(first, "__row", "left_semi").select(*docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials that only one source has masked."""
    masked = secret_scan.mask_live(docs, "text", "source", "source")
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' places in sequences of 4096 tokens."""
    return packing.pack(docs, "doc_id", "text", word_tokenizer_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
