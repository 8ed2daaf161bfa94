"""The text operators applied to the tables of a data folder.

Every job has the signature ``job(spark, root)`` and covers its whole table. The
operators return real spans, texts and ids; the jobs reduce them to counts and
digests that are cheap to keep and compare.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import (
    chat_format,
    code_search,
    html_text,
    language_id,
    merkle,
    packing,
    personal_data,
    piece_tokens,
    secret_scan,
    simhash,
    source_audit,
    toxicity,
    vector_links,
)
from tradelens.llm.common import held_out, read_table
from tradelens.sources.storage import stored


def word_tokenizer_path() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fit_languages(documents: DataFrame) -> language_id.LanguageFilters:
    """Language filters learnt from three quarters of the documents, by id."""
    return language_id.fit(documents.where(~held_out("doc_id", 4, 2)))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model learnt from four fifths of the labelled documents, by id."""
    labels = labels.select("doc_id", "toxic").where(~held_out("doc_id", 5, 0))
    return toxicity.fit(documents.select("doc_id", "text").join(labels, "doc_id"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language by its text: ``doc_id, held_out, lang_pred, score``."""
    documents = read_table(spark, root, "documents")
    found = language_id.identify(documents, fit_languages(documents), ["doc_id"])
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity by its text: ``doc_id, held_out, score, predicted``."""
    documents = read_table(spark, root, "documents")
    scored = toxicity.score(documents, fit_toxicity(documents, read_table(spark, root, "labels")), ["doc_id"])
    return scored.select(
        "doc_id",
        held_out("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, fingerprint, component_id``."""
    marked = stored(simhash.fingerprints(read_table(spark, root, "documents"), ["doc_id"]), "fingerprints")
    return simhash.near_duplicates(marked, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def span_list(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def span_count(spans: Column, kind: int | str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document, with how many are widely copied examples and how many look live.

    A document's source stands for both its repository and the repository's owner.
    """
    found = secret_scan.scan(read_table(spark, root, "documents"), "doc_id", "text", "source", "source")
    kinds = list(secret_scan.KINDS)
    spans = span_list(F.col("secrets"), kinds)
    counts = [span_count(F.col("secrets"), k).alias(f"n_{name}") for k, name in enumerate(kinds)]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"),
        F.col("examples").alias("n_examples"), F.col("live").alias("n_live"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, one row for each piece."""
    packed = packing.pack(read_table(spark, root, "documents"), "doc_id", "text", word_tokenizer_path())
    return packed.withColumnRenamed("id", "doc_id")


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more: ``vec_id, n_links, component_id, kept``."""
    linked = vector_links.link(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def nearest_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors by the signs of their components, for every 50th vector: ``vec_id, rank, neighbor_id, distance``."""
    codes = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), code_search.sign_code("embedding").alias("code"))
    codes = stored(codes, "codes")
    found = code_search.nearest(codes.where("id % 50 = 0"), codes)
    return found.select(F.col("query_id").alias("vec_id"), "rank", F.col("id").alias("neighbor_id"), "distance")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's main text: ``page_id, url, text, n_chars``."""
    return html_text.extract(read_table(spark, root, "pages"), ["page_id", "url"]).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def document_piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each document encoded with a SentencePiece model: ``doc_id, n_ids, ids_crc32, round_trip``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokens.measure(read_table(spark, root, "documents"), ["doc_id"], path)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts and a digest of what is well-formed, and all spans."""
    documents = read_table(spark, root, "documents")
    found = personal_data.scan(documents, personal_data.fit(documents), ["doc_id"], name="found")
    well_formed = F.filter("found", lambda s: s["well_formed"])
    counts = [span_count(well_formed, k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    base = span_list(well_formed, personal_data.KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), span_list(F.col("found"), personal_data.KINDS).alias("spans")
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words each overuses."""
    return source_audit.audit(read_table(spark, root, "documents"))


def document_leaves(documents: DataFrame) -> DataFrame:
    """``documents`` with the digest of all their columns as ``leaf``."""
    return documents.withColumn("leaf", merkle.record_digest(*map(F.col, ["doc_id", "source", "lang", "n_chars", "text"])))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back from it: one row of counts and digests for each."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return chat_format.digest_conversations(chat_format.read_back(chat_format.format_turns(conversations, path), path))
