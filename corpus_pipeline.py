"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last
return documents with the same columns.  ``run`` writes every stage's result as
Parquet to the session's shared work folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.exact_dedup import exact_duplicates
from kiln.llm.frames import keep_one_row_each, row_key
from kiln.llm.languages import UNDETERMINED, identify_languages, learn_languages
from kiln.llm.mixing import mixed_documents
from kiln.llm.ngram_join import near_duplicates
from kiln.llm.packing import pack_documents
from kiln.llm.queries import tokenizer_file
from kiln.runtime import run_dir
from kiln.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without readable text: those in which no language can be told.

    Where no document names its language there is nothing to learn from, and all
    texts with a letter stay.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    rejected = found.where(found["lang_pred"] == UNDETERMINED).select(found["row_key"].alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(rejected, "_key", "left_anti").drop("_key")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of texts that are equal but for white space."""
    return keep_one_row_each(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicate texts."""
    return keep_one_row_each(docs, near_duplicates(docs).where("kept"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixed_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file()).drop("row_key")


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    out, docs = run_dir(spark, "corpus"), read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
