"""Queries over a folder of corpus tables, each taking (spark, data_folder).

``documents`` has doc_id, text, lang and source; ``pages`` has page_id, url and
html; ``embeddings`` has vec_id and embedding; ``labels`` has doc_id, quality and toxic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.embedding_join import near_vectors
from kiln.llm.exact_dedup import exact_duplicates
from kiln.llm.html_text import extract_text
from kiln.llm.languages import identify_languages, learn_languages
from kiln.llm.line_dedup import remove_repeated_lines
from kiln.llm.mixing import mix_sources
from kiln.llm.ngram_join import near_duplicates
from kiln.llm.packing import pack_documents
from kiln.llm.quality import resample
from kiln.llm.toxicity import learn_toxicity, score_toxicity
from kiln.llm.url_filters import UNWANTED_HOST_WORDS, filter_urls, host_word_rule, site_rule
from kiln.sources.tables import read_table

URL_RULES = (
    site_rule("block", "net/"), site_rule("allow", "example.net/en/"), site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/"),
    *(host_word_rule("block", w) for w in UNWANTED_HOST_WORDS),
)


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def learned_from() -> str:
    """Documents that the language model may learn from: three quarters, by a checksum of their ids."""
    return "crc32(cast(cast(doc_id AS string) AS binary)) % 4 != 2"


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled: host, path, the site rule that fits and the verdict of each."""
    judged = filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    first = ["page_id", "host", "path", "rule", "verdict"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that repeat earlier ones."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("row_key")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(learned_from()))
    return identify_languages(docs, model).select("doc_id", F.coalesce(~F.expr(learned_from()), F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicate texts."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("row_key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of a document in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file()).drop("row_key")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much they resemble those labelled good; as many as there are good ones among the labelled."""
    labels = read_table(spark, folder, "labels")
    share = labels.agg(F.avg("quality")).first()[0]
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0")
    return resample(read_table(spark, folder, "documents"), good, 1.0 if share is None else share).drop("row_key")


def near_copies_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near copies and the smallest id that they lead to."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model learned from two thirds of the labels."""
    held_out = F.coalesce(F.expr("crc32(cast(cast(doc_id AS string) AS binary)) % 3 = 1"), F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = read_table(spark, folder, "labels").where(~held_out)
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    unlabelled = docs.where(~held_out)
    model = learn_toxicity(unlabelled.join(known.where("toxic = 1").select("doc_id"), "doc_id", "left_semi"), unlabelled, prior)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
