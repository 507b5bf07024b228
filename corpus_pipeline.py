"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables. ``run`` writes every stage's result as a table and reads it
again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsroll.llm import bpe, decontaminate, language, line_dedup, simhash
from obsroll.llm.saved import saved
from obsroll.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; the rest goes."""
    found = language.identify(docs, language.fit(docs))
    return found.where("NOT lang_rejected").select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on its pages."""
    return line_dedup.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id, once.

    A document without an id stays only if none of its group has one.
    """
    # Rows that repeat both id and text have the same place; those without an id come last.
    no_id = F.lit(0).cast(docs.schema["doc_id"].dataType)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", no_id).alias("id"), F.xxhash64("text").alias("text"))
    placed = docs.withColumn("__place", place)
    groups = simhash.group_near_duplicates(placed, "__place", words=4, max_bits=4)
    first = saved(groups.where("doc_id = component_id").select(F.col("doc_id").alias("__place")).distinct(), "first-of-groups")
    # Most documents stay, so the texts are shuffled once, whatever the size: the sort by place also finds rows that repeat.
    kept = placed.join(first.hint("merge"), "__place")
    nth = F.row_number().over(Window.partitionBy("__place").orderBy("__place"))
    return kept.withColumn("__nth", nth).where("__nth = 1").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encode_texts(docs)


STAGES = [
    ("language", known_languages),
    ("boilerplate", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


# A task that writes texts holds one row group of them.
ROW_GROUP_BYTES = 16 << 20


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"), **{"parquet.block.size": ROW_GROUP_BYTES})
    return docs
