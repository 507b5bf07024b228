import os

import pytest

import corpus_pipeline


def test_repeated_rows_and_rows_without_id(spark):
    a, b, c = ("first words of a text about rivers", "another one that tells of high mountains", "a third text on the sea and its ships")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (5, c), (4, c), (4, c), (4, c), (6, None), (6, None)]
    frame = spark.createDataFrame([(i, t, "site") for i, t in rows], "doc_id bigint, text string, source string")
    found = corpus_pipeline.one_of_each_group(spark, frame, "")
    assert found.columns == frame.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted([(1, a), (None, b), (4, c), (6, None)], key=str)


def test_text_ids(spark):
    # made-up ids and texts
    rows = [("d2", "a text on rivers"), ("d1", "a text on rivers"), ("d3", "another one about the high mountains"), (None, None)]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id string, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {"d1", "d3", None}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_all_stages(spark, docs, workdir):
    texts = [f"On day {i} the keeper of the lighthouse number {i * 7} wrote {i * 13} lines about the {i % 9} ships that he saw" for i in range(60)]
    leaked = "the quick answer to question nine is that nobody has ever counted all of the sheep in the valley"
    docs([*texts, texts[0], f"{texts[5]} and then {leaked}", None]).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, workdir).collect()
    found = {r.doc_id for r in rows}
    assert found <= set(range(1, 61)) and len(found) == len(rows) > 50
    assert all(r.n_tokens > 0 for r in rows)
