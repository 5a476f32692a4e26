"""Word counting jobs over the text files of ``corpus_lines``.

Every line of every file counts, repeats included.  Words are the
lowercased runs of ASCII letters and digits (``don't`` gives ``don`` and
``t``).  The plans need one shuffle for the count; sharding and ranking
work on the counts, which are far smaller than the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.words import (
    inverted_index as build_inverted_index,
    keywords,
    line_byte_offsets as compute_line_byte_offsets,
    ranked_counts,
    tokenize_words,
    with_letter_shard,
    with_size_class,
    word_count,
)
from kiln.runtime import run_dir
from kiln.sinks.text import read_letter_shards, write_letter_shards, write_tuple_lines
from kiln.sources.tables import read_table


def corpus_word_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    lines = read_table(spark, data_folder, "corpus_lines").select("line")
    return word_count(tokenize_words(lines, "line"))


def count_words_in_files(spark: SparkSession, input_path: str, output_path: str, ranked: bool = False) -> DataFrame:
    """Count the words of the text files at ``input_path`` and publish the counts in the new folder ``output_path``.

    The layout is that of ``word_count_job``, or of ``word_count_ranked_job`` with
    ``ranked``; so is the result.  An existing output is never replaced.
    """
    counts = word_count(tokenize_words(spark.read.text(input_path), "value"))
    if ranked:
        return publish_ranked_counts(counts, output_path)
    write_letter_shards(with_letter_shard(counts), output_path)
    return read_letter_shards(spark, output_path)


def word_count_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count words and publish them as 26 first-letter shards of sorted ``word<TAB>count`` lines.

    Returns (shard, word, count) as read back from the published folder.
    """
    out = run_dir(spark, "word_counts")
    write_letter_shards(with_letter_shard(corpus_word_counts(spark, data_folder)), out)
    return read_letter_shards(spark, out)


WORD_COUNT_SQL = """
WITH words AS (
  SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9]+'))) AS word FROM corpus_lines
)
SELECT CAST(CASE WHEN ascii(word) BETWEEN 97 AND 122 THEN ascii(word) - 97 ELSE 25 END AS INTEGER) AS shard,
       word, count(*) AS count
FROM words GROUP BY word
"""


def publish_ranked_counts(counts: DataFrame, out: str) -> DataFrame:
    """Rank counts and write them as ``('word', n)`` lines whose part files, in name order, follow the ranks."""
    ranked = ranked_counts(counts)
    write_tuple_lines(ranked, out)
    return ranked


def word_count_ranked_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count words and publish them globally ranked as ``('word', n)`` lines.

    Returns (rank, word, count); rank orders by count descending, then word.
    """
    return publish_ranked_counts(corpus_word_counts(spark, data_folder), run_dir(spark, "ranked_word_counts"))


WORD_COUNT_PLAIN_SQL = """
SELECT word, count(*) AS count
FROM (SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9]+'))) AS word FROM corpus_lines) GROUP BY word
"""

WORD_COUNT_RANKED_SQL = """
WITH words AS (
  SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9]+'))) AS word FROM corpus_lines
), counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM counts
"""


def word_count_by_length(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count words and publish short (< 5 characters) and long words to separate folders.

    Returns (size_class, word, count) read back from the two folders.
    """
    out = run_dir(spark, "word_counts_by_length")
    classed = with_size_class(corpus_word_counts(spark, data_folder))
    classed.select("size_class", F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")).write.mode(
        "overwrite"
    ).partitionBy("size_class").text(out)
    raw = spark.read.schema("value STRING, size_class STRING").text(out)
    parts = F.split("value", "\t", 2)
    return raw.select("size_class", F.get(parts, 0).alias("word"), F.get(parts, 1).cast("long").alias("count"))


WORD_COUNT_BY_LENGTH_SQL = """
WITH words AS (
  SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9]+'))) AS word FROM corpus_lines
)
SELECT CASE WHEN length(word) < 5 THEN 'short' ELSE 'long' END AS size_class, word, count(*) AS count
FROM words GROUP BY word
"""


def inverted_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Per word, the sorted files containing it, their number and the total occurrences."""
    lines = read_table(spark, data_folder, "corpus_lines").select("path", "line")
    return build_inverted_index(lines, "path", "line")


INVERTED_INDEX_SQL = """
WITH words AS (
  SELECT path, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9]+'))) AS word FROM corpus_lines
), per_file AS (SELECT word, path, count(*) AS n FROM words GROUP BY word, path)
SELECT word, list_sort(list(path)) AS paths, count(*) AS n_files, sum(n)::BIGINT AS count
FROM per_file GROUP BY word
"""


def line_byte_offsets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Byte offset at which each line starts in its file, and the line's byte length."""
    lines = read_table(spark, data_folder, "corpus_lines").select("path", "line_no", "line")
    return compute_line_byte_offsets(lines)


LINE_BYTE_OFFSETS_SQL = """
SELECT path, line_no,
       coalesce(sum(octet_length(encode(line)) + 1) OVER (
         PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS offset,
       octet_length(encode(line))::BIGINT AS line_bytes
FROM corpus_lines
"""


def file_keywords_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """The ten words of each text file that are frequent in it and rare in the other files."""
    return keywords(read_table(spark, data_folder, "corpus_lines").select("path", "line"), "path", "line")


FILE_KEYWORDS_SQL = """
WITH words AS (SELECT path, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9]+'))) AS word FROM corpus_lines),
counts AS (SELECT path, word, count(*) AS count FROM words GROUP BY ALL),
scored AS (
  SELECT path, word, count, round(count * ln((SELECT count(DISTINCT path) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
