"""Each stage of the corpus pipeline on small made-up tables, with nulls and empty texts among the documents."""

import random

import pytest

import corpus_pipeline
from assortment.llm import decontamination, toxicity
from test_corpus import docs, prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE, ITEM = prose(1, 90), prose(2, 40)


def insults(seed):
    """Made-up words that stand for insults."""
    r = random.Random(seed)
    return " ".join(f"{prose(seed * 10 + i, 4)} grobiff vexnar" for i in range(r.randint(3, 5)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    toxic = {i: i % 3 == 0 for i in range(300)}
    texts = {i: f"{prose(1000 + i, 60)} {insults(i) if bad else ''}" for i, bad in toxic.items()}
    texts |= {
        1000: prose(50, 200), 1001: prose(50, 200), 1002: prose(50, 200) + " more",  # copies
        1010: f"{prose(60, 80)} {PASSAGE} {prose(61, 80)}", 1011: f"{prose(62, 80)} {PASSAGE} {prose(63, 80)}",
        1020: f"{prose(70, 300)} {ITEM} {prose(71, 300)}", 1030: None, 1031: "", 1032: " \n", 1040: prose(80, 40_000),
    }
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "web", len(t) if t is not None else None) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, None, int(bad)) for i, bad in toxic.items()], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, prose(3, 30))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_drops_what_it_is_for_and_nothing_else(spark, folder):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {r.doc_id: r.text for r in table.collect()}
    gone = {
        "toxicity": {i for i in range(0, 300, 3)},
        "near duplicates": {1001, 1002},
        "repeated passages": {1001},  # nothing of a whole copy is left
        "benchmark leaks": {1020},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, folder)
        assert kept.columns == table.columns
        found = {r.doc_id: r.text for r in kept.collect()}
        assert everything.keys() - found.keys() == gone[name], name
        changed = {i for i, t in found.items() if t != everything[i]}
        assert changed == ({1002, 1011} if name == "repeated passages" else set()), name


def test_the_stages_in_turn_encode_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    found = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert {1000, 1010, 1011, 1040} <= found and not found & {0, 3, 1001, 1002, 1020}


def test_an_empty_table_stays_empty(spark, folder):
    nothing = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0


def test_items_in_several_blocks_are_found_alike(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(100 + i, 5 + 7 * i)) for i in range(9)] + [(90, None)], "item_id long, text string")
    texts = docs(spark, [(i, f"{prose(i, 400)} {prose(100 + i, 5 + 7 * i)} {prose(50 + i, 90)}") for i in range(9)] + [(99, None)])
    whole = sorted(map(tuple, decontamination.contained_items(texts, items).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    assert sorted(map(tuple, decontamination.contained_items(texts, items).collect())) == whole
    assert [r[:2] for r in whole] == [(i, i) for i in range(9)]


def test_long_labelled_texts_are_learnt_in_more_shards(spark, folder):
    table, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.fit(table, labels, "toxic", how=toxicity.Training(shard_bytes=30_000))
    right = toxicity.score(table.join(labels, "doc_id"), model, keep=[labels.toxic]).where("(score >= 0.5) = (toxic = 1)").count()
    assert right >= 290
