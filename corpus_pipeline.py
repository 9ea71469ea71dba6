"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and
`labels.parquet`. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.line_dedup import drop_frequent_lines
from isotherm.llm.quality import filter_by_quality
from isotherm.llm.queries import packing_layout, quality_model, read_texts
from isotherm.llm.repeats import remove_repeated_passages
from isotherm.llm.simhash import drop_near_duplicates
from isotherm.workspace import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset."""
    return filter_by_quality(docs, quality_model(docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents."""
    return _restore_rows_with_edits(
        drop_frequent_lines(_stash_extra_columns(docs), min_documents=10, min_chars=1)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by SimHash Hamming distances of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 bytes or more, keeping each in the first document that has it."""
    return _restore_rows_with_edits(
        remove_repeated_passages(_stash_extra_columns(docs), min_bytes=50)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a packed sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeats),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each stage's output for the next stage to read."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _stash_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that an operator's new columns can't overwrite them."""
    original = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", original.alias("original"))


def _restore_rows_with_edits(edited_df: DataFrame) -> DataFrame:
    """Restore the original columns with the edited text. Documents left empty are retained."""
    row = F.col("original").withField("text", F.col("text"))
    original_schema = edited_df.schema["original"].dataType
    if "n_chars" in original_schema.names:
        row = row.withField(
            "n_chars", F.length("text").cast(original_schema["n_chars"].dataType)
        )
    return edited_df.select(row.alias("row")).select("row.*")
