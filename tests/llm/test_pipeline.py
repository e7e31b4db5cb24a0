"""The chain of corpus stages on small made-up documents with odd rows and columns."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, kept string, path string, n_hit string, findings string, item_ids string"
PASSAGE = " ".join(f"item{i}" for i in range(40))


def prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(3, 9))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {1: prose(1), 2: prose(2), 3: prose(2) + " end", 4: prose(4) + " " + PASSAGE, 5: "too short", 6: None, 7: "",
             8: prose(8) + " token=abcdefghijklmnop1234", None: prose(9)}
    rows = [(doc_id, text, *["mine"] * 5) for doc_id, text in [*texts.items(), (1, texts[1])]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept_after(spark, data_dir, number, docs=None):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet") if docs is None else docs
    result = corpus_pipeline.STAGES[number][1](spark, docs, data_dir)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(row[name] == "mine" for row in rows for name in docs.columns[2:])
    return rows


@pytest.mark.parametrize("number,ids", [(0, [None, 1, 1, 2, 3, 4, 8]), (2, [None, 1, 1, 2, 3, 5, 6, 7, 8]), (3, [None, 1, 1, 2, 3, 4, 5, 6, 7, 8])])
def test_stage_keeps_rows_and_their_columns(spark, data_dir, number, ids):
    assert sorted((r.doc_id for r in kept_after(spark, data_dir, number)), key=lambda i: i or 0) == ids


def test_one_of_each_group_of_near_copies_stays(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("doc_id is not null")
    ids = sorted(r.doc_id for r in kept_after(spark, data_dir, 1, docs))
    assert [i for i in ids if i in (1, 2, 3, 4, 8)] == [1, 1, 2, 4, 8]  # both rows of document 1


def test_secrets_are_masked(spark, data_dir):
    texts = [r.text for r in kept_after(spark, data_dir, 3) if r.doc_id == 8]
    assert texts and "abcdefghijklmnop1234" not in texts[0]


@pytest.mark.parametrize("number", range(4))
def test_stage_on_no_documents(spark, data_dir, number):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    assert kept_after(spark, data_dir, number, docs) == []


def test_whole_chain(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {r.doc_id for r in rows if r.doc_id} == {1, 2, 8} and all(r.exact for r in rows)
