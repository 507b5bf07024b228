"""Jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsroll.llm import bpe, collocations, decontaminate, language, line_dedup, lm_score, ranked_search, simhash, site_style, toxic_spans, url_filter
from obsroll.sources.tables import table_path

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text decoded from them."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(docs, decoded="text")
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that are boilerplate on their source."""
    return line_dedup.drop_boilerplate(_read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id of its group of near duplicates."""
    found = simhash.group_near_duplicates(_read(spark, folder, "documents"), "doc_id", words=4, max_bits=4)
    return found.select("doc_id", simhash.hex_fingerprint().alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its probability under a model of six sevenths of the documents."""
    return lm_score.score_texts(_read(spark, folder, "documents"), held_out=language.fold("doc_id", 7) == 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language by a model fitted on three quarters of the documents."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language.fold("doc_id", 4) == 2
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the rule that fits its address, and whether to take it."""
    pages = _read(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, decision string")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), rules, url_filter.html_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they have."""
    found = decontaminate.contained_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "shared", "size", "containment")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text."""
    pages = _read(spark, folder, "pages").select("page_id", "url", "html")
    found = site_style.main_text(pages, url_filter.host_of(F.col("url")))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark item: the ten documents that match its words best."""
    return ranked_search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=10)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the phrases whose words keep company far more often than chance would have it."""
    return collocations.collocations(_read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, by a model of two thirds of the labelled documents."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = language.fold("doc_id", 3) == 1
    model = toxic_spans.fit(docs, _read(spark, folder, "labels").where(~held_out))
    scored = toxic_spans.tag(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_spans")
