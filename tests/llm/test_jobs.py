"""The operators as Spark jobs on small tables with nulls, repeated rows, ties and clashing column names.

Credentials and texts are made up for the tests.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

import corpus_pipeline
from tradelens.llm import code_search, language_id, packing, personal_data, queries, secret_scan, simhash, toxicity, vector_links
from tradelens.llm.common import sample, with_text_columns

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(-(2**63), 2**63, 30)]
    for v in values[:20]:
        for _ in range(6):
            for bit in rng.integers(0, 64, rng.integers(0, 4)):
                v ^= (1 << int(bit)) if bit < 63 else -(2**63)
            values.append(v)
    rows = [(i, v) for i, v in enumerate(values)]
    near = {(i, j) for i, a in rows for j, b in rows if ((a ^ b) % 2**64).bit_count() <= 2}
    expected = {i: i for i, _ in rows}
    while True:
        after = {i: min(expected[j] for j in range(len(rows)) if (i, j) in near) for i in expected}
        if after == expected:
            break
        expected = after
    docs = spark.createDataFrame(rows, "id bigint, fingerprint bigint")
    found = {r["id"]: r["component_id"] for r in simhash.near_duplicates(docs, "id").collect()}
    assert found == expected


def test_secrets_by_owner(spark):
    example, live = "AKIA" + "EXAMPLE0" * 2, "0123456789abcdef" * 2
    rows = [(1, f"é key {example}", "a", "x"), (2, f"key {example}", "b", "y"), (3, f'token = "{live}" end', "a", "x"),
            (3, f'token = "{live}" end', "a", "x"), (None, None, None, None), (4, "password: token = abcdefg", "a", "z")]
    docs = spark.createDataFrame(rows, "id bigint, text string, source string, secrets string")
    found = secret_scan.scan(docs, "id", "text", "source", "source").collect()
    by_id = {r["id"]: ([(s["kind"], s["start"], s["end"]) for s in r["secrets"]], r["examples"], r["live"]) for r in found}
    assert len(found) == 6
    assert by_id == {1: ([(1, 6, 26)], 1, 0), 2: ([(1, 4, 24)], 1, 0), 3: ([(0, 0, 41), (2, 9, 41)], 0, 2), None: ([], 0, 0), 4: ([], 0, 0)}
    masked = secret_scan.mask_live(docs, "text", "source", "source")
    assert masked.columns == docs.columns
    texts = sorted((r["id"] or 0, r["text"] or "") for r in masked.collect())
    assert texts == [(0, ""), (1, rows[0][1]), (2, rows[1][1]), (3, '[secret]" end'), (3, '[secret]" end'), (4, rows[5][1])]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:60] + rng.normal(0, 0.05, (60, 16)), base[:5]]).astype("float32")
    scaled = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = scaled.astype(float) @ scaled.T >= 0.9
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = {r["id"]: r for r in vector_links.link(table, "vec_id", "embedding", leaf_size=50, recall=0.9999).collect()}
    assert len(found) == len(rows)
    assert [found[i]["n_links"] for i in range(len(vectors))] == (near.sum(1) - 1).tolist()
    assert found[360]["component_id"] == 0 and all(found[1000 + i]["component_id"] == 1000 + i for i in range(5))
    assert vector_links.link(table.where("vec_id < 0"), "vec_id", "embedding").count() == 0


def test_vector_links_in_a_dense_group_and_beside_it(spark):
    rng = np.random.default_rng(8)
    draw = lambda count: vector_links.unit(rng.normal(size=(count, 64)))
    dense = 0.92**0.5 * draw(1) + 0.08**0.5 * draw(600)
    even = draw(600)
    vectors = vector_links.unit(np.concatenate([dense, even, 0.91 * even + 0.41 * draw(600)]))
    near = (vectors @ vectors.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {r["id"]: r["n_links"] for r in vector_links.link(table, "vec_id", "embedding", leaf_size=20).collect()}
    links = np.array([found[i] for i in range(len(vectors))])
    assert (links <= near).all()
    assert links[:600].sum() >= 0.99 * near[:600].sum() > 0
    assert links[600:].sum() >= 0.99 * near[600:].sum() > 0


def test_models_learn_from_tables_of_long_texts(spark):
    words = {"en": "the house that was there with its garden ", "de": "der garten nicht dort wurde dieses haus "}
    rows = [(i, lang, int(i % 4 < 2), (words[lang] + "nincompoop " * (i % 4 < 2)) * 30 + "call +49 30 1234567 " + words[lang] * 20)
            for i in range(200) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, toxic int, text string")
    filters = language_id.fit(docs, sample_rows=40, sample_chars=500)
    assert language_id.classify(list(words.values()), filters)[0] == ["en", "de"]
    model = toxicity.fit(docs, sample_rows=40, sample_chars=500)
    found = toxicity.scores([words["en"], words["en"] + "nincompoop " * 3], model)
    assert found[0] < 0.5 <= found[1]
    untrained = personal_data.fit_texts([])
    tagger = personal_data.fit(docs, sample_rows=40, sample_chars=500)
    assert any((a != b).any() for a, b in zip(tagger.weights, untrained.weights))


def test_samples_are_full_if_few_rows_are_suitable(spark):
    rows = spark.range(20_000)
    assert sample(rows, F.col("id") % 100 == 0, "id", 100).count() == 100


def test_sign_codes_use_every_component(spark):
    rng = np.random.default_rng(9)
    vectors = [rng.normal(size=n).tolist() for n in (3, 64, 65, 200)] + [[], None, [1.0, None], [float("nan")]]
    found = spark.createDataFrame(list(enumerate(vectors)), "id int, v array<double>").select("id", code_search.sign_code("v").alias("c"))
    codes = {r["id"]: r["c"] for r in found.collect()}
    for n, v in enumerate(vectors[:5]):
        assert codes[n] % 2**64 == sum(1 << i for i in range(min(64, len(v))) if sum(v[i::64]) > 0)
    assert [codes[n] for n in (5, 6, 7)] == [None] * 3


def test_code_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    codes = [int(v) for v in rng.integers(-(2**63), 2**63, 60)] + [5] * 15 + [None]
    table = spark.createDataFrame(list(enumerate(codes)), "id bigint, code bigint")
    table = table.union(table.where("id < 65"))  # repeated rows count once
    found = {}
    for r in code_search.nearest(table.where("id in (0, 61, 70, 75)"), table, 4).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["distance"], r["id"])
    for query in (0, 61, 70):
        others = sorted((((codes[query] ^ c) % 2**64).bit_count(), i) for i, c in enumerate(codes) if c is not None and i != query)
        assert [found[query][k] for k in range(1, 5)] == others[:4]
    assert 75 not in found


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR names no tokenizers")


def test_packing_gives_every_token_a_place(spark, tokenizers):
    rows = [(i % 7 or None, "word " * (i * 3)) for i in range(60)] + [(9, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    packed = packing.pack(docs, "doc_id", "text", queries.word_tokenizer_path(), 64).toPandas()
    assert packed["length"].sum() == sum(len((t or "").split()) + 1 for _, t in rows)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    assert packing.pack(docs.where("false"), "doc_id", "text", queries.word_tokenizer_path()).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (1, None, None, None, None), (None, "The house " * 9, "en", "a", 1)]])
def test_stages_take_odd_rows(spark, tokenizers, tmp_path, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", score string")
    spark.createDataFrame([(None, 1)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert name == "packing" or found.columns == docs.columns
        assert found.count() <= len(rows)


def test_pipeline_keeps_one_of_each_group(spark, tokenizers, odd_root):
    packed = corpus_pipeline.run(spark, odd_root).select("doc_id").distinct().count()
    total = spark.read.parquet(f"{odd_root}/documents.parquet").count()
    assert 0.6 * total < packed < total


def test_workers_take_few_texts_at_a_time(spark):
    """A large Arrow batch is not turned into Python strings and arrays as a whole."""
    docs = spark.range(5000).coalesce(1).selectExpr("id", "cast(id AS string) AS text")
    rows = with_text_columns(docs, "text", ["id", "text"], lambda texts: [[len(texts)] * len(texts)], [StructField("n", LongType())])
    assert rows.where("text = cast(id AS string)").count() == 5000
    assert rows.agg({"n": "max"}).first()[0] <= 1000
