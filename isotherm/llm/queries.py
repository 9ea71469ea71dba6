"""Predefined queries that run the corpus operators on a directory of tables.

The directory contains `documents`, `labels` and `pages` as `<name>.parquet`. Queries return digests
instead of large texts and token lists, so that two runs can be compared cheaply. Where a query can
be expressed in DuckDB, the equivalent SQL follows it.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import bpe, quality
from isotherm.llm.attention import GatedAttention
from isotherm.llm.exact_dedup import find_exact_duplicates
from isotherm.llm.html_text import extract_main_text
from isotherm.llm.line_dedup import drop_frequent_lines
from isotherm.llm.packing import pack_pieces
from isotherm.llm.pieces import tokenize_into_pieces
from isotherm.llm.repeats import remove_repeated_passages
from isotherm.llm.simhash import near_duplicate_groups
from isotherm.session import repartition_small_input

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning single-file input for parallelism."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return repartition_small_input(df, df.columns[0], rows_per_task=300)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(read_texts(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and report per-document statistics."""
    cleaned_df = remove_repeated_passages(
        read_texts(spark, data_dir).select("doc_id", "text"), 50
    )
    removed_bytes = F.aggregate(
        "removed_spans.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and digests."""
    vocabulary = bpe.Vocabulary.load(
        _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode(read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    duplicates_df = find_exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return duplicates_df.withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM normalized
WINDOW best AS (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST)
"""


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out to evaluate the quality model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, data_dir: str) -> GatedAttention:
    """Fit a quality model on the labels in `data_dir`, excluding the holdout set."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return quality.fit_quality_model(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_texts(spark, data_dir)
    return quality.with_quality(docs, quality_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by the SimHash of three-word shingles, within a Hamming distance of 3."""
    groups_df = near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words=3, max_bits=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and report per-document statistics."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cleaned_df = drop_frequent_lines(docs, min_documents=10, min_chars=1)
    return cleaned_df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


FREQUENT_LINES_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS document, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT document, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM numbered
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT document) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY document, doc_id
"""


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 4,096-token sequences and return each piece's slot and token checksum."""
    tokenizer_path = _tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_layout` of all documents."""
    return packing_layout(read_texts(spark, data_dir), tokenizer_dir)


def _tokenizer_file(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
