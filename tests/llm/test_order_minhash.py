from pyspark.sql import functions as F

from obsroll.llm.order_minhash import as_text, likeness, with_fingerprint


def compare(spark, pairs):
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    both = with_fingerprint(with_fingerprint(frame, "a", "fa"), "b", "fb")
    rows = both.select("i", likeness("fa", "fb").alias("near"), as_text("fa").alias("ta"), as_text("fb").alias("tb"), F.size("fa").alias("n"))
    return rows.orderBy("i").collect()


def test_follows_edits_and_order(spark):
    words = [f"w{i}" for i in range(2000)]
    blocks = [words[i : i + 4] for i in range(0, 2000, 4)]
    text = " ".join(words)
    half = " ".join(words[:1000] + [f"v{i}" for i in range(1000)])
    small = " ".join(words[:1000] + ["new"] + words[1000:])
    turned = " ".join(w for b in reversed(blocks) for w in b)
    same, edited, one, order, other = compare(spark, [(text, text), (text, half), (text, small), (text, turned), (text, half[::-1])])
    assert same.near == 1 and same.ta == same.tb and len(same.ta) == 8 * same.n
    assert 0.1 < edited.near < 0.7 < one.near < 1 or one.near == 1
    assert order.near < one.near and other.near == 0


def test_odd_texts(spark):
    rows = compare(spark, [(None, ""), ("a", "a"), ("a b", "b a"), ("t " * 5000, "t " * 5000), (None, "a b c"), (" \n", None), ("x y z " * 3, "x y z " * 4)])
    assert [r.near for r in rows[:2]] == [1, 1]
    assert rows[0].ta == "" and rows[2].near == 0 and rows[3].near == 1 and rows[4].near == 0 and rows[5].near == 1
    assert 0 < rows[6].near < 1  # occurrences are numbered, so repeats count


def test_empty_table_and_other_columns(spark):
    frame = spark.createDataFrame([], "text string, n int")
    assert with_fingerprint(frame, "text", "f").columns == ["text", "n", "f"]
    assert with_fingerprint(frame, "text", "f").count() == 0
