"""Exact deduplication of a growing directory of documents using stateful streaming.

State is keyed by the digest of the normalized text, stored in RocksDB and never expires, so
duplicates are detected no matter how late they arrive. It stores no text, only ids and locators
(file path and row index). When a document matches a known digest, both texts are fetched by locator
and compared in full, so a hash collision cannot drop a distinct text. Uses only built-in functions.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.llm.columns import text_or_empty
from isotherm.operators.joins import salted_join
from isotherm.sources import filesystem
from isotherm.sources.batch_tables import AppendTable, UpsertTable
from isotherm.streaming.job import StreamJob
from isotherm.workspace import materialize, make_temp_path

_LOCATOR_SCHEMA = "struct<file: string, position: bigint>"
# Field order sets the priority: among duplicates, the entry that sorts first is kept.
_ENTRY_SCHEMA = f"struct<shortness: int, is_unnamed: boolean, doc_id: bigint, locator: {_LOCATOR_SCHEMA}>"

# Maximum number of 64-bit words in the locator bitmap, regardless of batch size.
_BITMAP_WORDS = 2**19


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def without_white_space(text: Column) -> Column:
    for character in string.whitespace:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Run a new `ExactDeduplication` on the Parquet files at `location` and return `decisions`."""
    return (
        ExactDeduplication(spark, make_temp_path(spark, "exact-dedup"))
        .run(location)
        .decisions()
    )


@dataclass(frozen=True, kw_only=True)
class ExactDeduplication(StreamJob):
    """Deduplicate a stream of Parquet files with `doc_id` and `text`. Files must stay in place."""

    normalize: Callable[[Column], Column] = without_white_space
    digest: Callable[[Column], Column] = sha256
    bytes_per_batch: int = 2**40

    def start(self, location: str) -> StreamingQuery:
        reader = self.spark.readStream.schema("doc_id bigint, text string")
        documents = reader.option("maxBytesPerTrigger", self.bytes_per_batch).parquet(
            filesystem.stream_pattern(self.spark, location), recursiveFileLookup=True
        )
        entry = F.struct(
            (-F.length(text_or_empty())).alias("shortness"),
            F.isnull("doc_id").alias("is_unnamed"),
            "doc_id",
            _locator(),
        )
        digest = self.digest(self.normalize(text_or_empty()))
        arrivals = documents.select(digest.alias("digest"), entry.alias("entry"))
        # `witness` comes from a digest's first batch, so all matches share one reference text.
        groups = (
            arrivals.withColumn("batch_time", F.current_timestamp())
            .groupBy("digest")
            .agg(
                F.min("entry").alias("keeper"),
                F.count("*").alias("group_size"),
                F.min(F.struct("batch_time", "entry.locator"))["locator"].alias(
                    "witness"
                ),
            )
        )
        return self._start(
            arrivals.unionByName(groups, allowMissingColumns=True), self._on_batch
        )

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each document so far.

        Among texts that are equal after normalization, keep the one with the most code points,
        breaking ties by lowest id (nulls last). Among identical rows, only the first by file and
        position is `kept`. Null text is treated as empty. Other source columns are not read.
        """
        arrivals = self._arrivals.read()
        collisions = self._collisions.read()
        colliding_digests = collisions.select("digest").distinct()
        groups = (
            self._groups.read()
            .drop("witness")
            .join(colliding_digests, "digest", "left_anti")
        )
        resolved = salted_join(arrivals, groups, ["digest"], ["entry"])
        if not collisions.isEmpty():
            unresolved = salted_join(
                arrivals, colliding_digests, ["digest"], ["entry"], "left_semi"
            )
            resolved = resolved.unionByName(
                _resolve_hash_collisions(unresolved, collisions)
            )
        return resolved.select(
            F.col("entry.doc_id").alias("doc_id"),
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("entry.locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
        )

    @property
    def _arrivals(self) -> AppendTable:
        return self._append_table("arrivals", f"digest string, entry {_ENTRY_SCHEMA}")

    @property
    def _groups(self) -> UpsertTable:
        schema = f"digest string, keeper {_ENTRY_SCHEMA}, group_size bigint, witness {_LOCATOR_SCHEMA}"
        return self._upsert_table("groups", schema, key=("digest",))

    @property
    def _collisions(self) -> AppendTable:
        """Documents that differ from their digest's reference text, with their normalized text."""
        schema = f"digest string, locator {_LOCATOR_SCHEMA}, content string"
        return self._append_table("collisions", schema)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        self._arrivals.write(batch_df.filter(F.isnotnull("entry")), batch_id)
        self._groups.write(batch_df.filter(F.isnull("entry")), batch_id)
        arrivals = self._arrivals.read_batch(batch_id).select("digest", "entry.locator")
        duplicate_groups = self._groups.read_batch(batch_id).filter("group_size > 1")
        matches = salted_join(
            arrivals,
            duplicate_groups.select("digest", "witness"),
            ["digest"],
            ["locator"],
        )
        matches = materialize(matches.filter(F.col("locator") != F.col("witness")))
        if not matches.isEmpty():
            self._collisions.write(self._differing(matches), batch_id)

    def _differing(self, matches: DataFrame) -> DataFrame:
        """Return digest matches whose normalized text differs from the reference (`witness`)."""
        locators = matches.select(
            F.explode(F.array("locator", "witness")).alias("locator")
        ).distinct()
        # Safe to collect: this is no larger than the file list Spark already keeps for the source.
        files = locators.select("locator.file").distinct().collect()
        paths = [filesystem.to_literal_path(row.file) for row in files]
        texts = (
            self.spark.read.schema("text string")
            .parquet(*paths)
            .select(_locator(), "text")
        )
        content = self.normalize(text_or_empty()).alias("content")
        contents = materialize(
            filter_by_locators(texts, locators).select("locator", content)
        )
        reference_contents = contents.toDF("witness", "witness_content")
        joined = salted_join(matches, reference_contents, ["witness"], ["locator"])
        return joined.join(contents.hint("merge"), "locator").filter(
            "content != witness_content"
        )


def filter_by_locators(texts: DataFrame, locators: DataFrame) -> DataFrame:
    """Filter texts to the distinct `locators`, using a bitmap prefilter to reduce the shuffle."""
    locator_hash = F.xxhash64("locator")
    word = F.pmod(locator_hash, _BITMAP_WORDS)
    bit = F.shiftrightunsigned(locator_hash, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = locators.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    texts_with_bits = texts.withColumn("word", word).join(F.broadcast(bitmap), "word")
    candidates = texts_with_bits.filter(F.getbit("bits", bit) == 1).select(
        *texts.columns
    )
    # Use an inner join because the optimizer would push a semi-join below the bitmap filter.
    return candidates.join(locators.hint("merge"), "locator")


def _resolve_hash_collisions(arrivals: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup documents with colliding digests by content and pick one to keep per group."""
    variants = (
        arrivals.withColumn("locator", F.col("entry.locator"))
        .join(collisions.drop("digest"), "locator", "left")
        .select("digest", "entry", F.struct("digest", "content").alias("variant"))
    )
    groups = variants.groupBy("variant").agg(
        F.min("entry").alias("keeper"), F.count("*").alias("group_size")
    )
    return salted_join(variants, groups, ["variant"], ["entry"]).drop("variant")


def _locator() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("position"),
    ).alias("locator")
