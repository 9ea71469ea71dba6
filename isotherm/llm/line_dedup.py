"""Remove boilerplate lines using an incremental, LSM-style index of line hashes.

The index is a set of immutable sorted runs, each storing document counts per line hash. A new batch
is filtered with a sort-merge anti-join against hashes already known to be frequent, which need no
further counting, and the remainder is written as a level 0 run. When a level is full, its runs are
compacted into one run at the next level. A batch therefore never rewrites the whole index, and each
hash is rewritten only once per level. Uses only built-in Spark functions.
"""

import string
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.columns import text_or_empty
from isotherm.operators.joins import salted_join
from isotherm.sources import filesystem
from isotherm.sources.tables import literal_table
from isotherm.workspace import make_temp_path, stored

_RUN_SCHEMA = "line_hash binary, documents bigint"
_HASH_BYTES = 16


class IndexRun(NamedTuple):
    """A sorted run of document counts covering batches `first` through `last`."""

    level: int
    first: int
    last: int
    location: str


@dataclass(frozen=True)
class LineIndex:
    """A line hash index stored in `folder`. Requires a single writer and a fixed `min_documents`.

    Runs become visible only once committed, so a failed write has no effect. Compacted runs are
    ignored but not deleted, since concurrent readers may still be using them.
    """

    spark: SparkSession
    folder: str
    min_documents: int = 10
    runs_per_level: int = 4

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index a batch of `hashed_lines`. Batch ids must increase; replays are ignored."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            hashes = lines.select(
                F.explode(F.array_distinct("hashes")).alias("line_hash")
            ).dropna()
            counts = hashes.groupBy("line_hash").agg(F.count("*").alias("documents"))
            frequent_hashes = self._read(runs).filter(
                F.col("documents") >= self.min_documents
            )
            new_counts = counts.join(
                frequent_hashes.hint("merge"), "line_hash", "left_anti"
            )
            self._write(new_counts, 0, batch_id, batch_id)
        self._compact()

    def frequent(self) -> DataFrame:
        """Return each `line_hash` found in at least `min_documents` documents across batches."""
        counts = self._merged(self.runs())
        return counts.filter(F.col("documents") >= self.min_documents).select(
            "line_hash"
        )

    def runs(self) -> list[IndexRun]:
        """Return the committed runs not superseded by compaction, oldest first."""
        all_runs = [
            IndexRun(*map(int, name.split("_")[:3]), f"{self.folder}/run={name}")
            for name in filesystem.list_partition_values(self.spark, self.folder, "run")
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            is_superseded = active_runs and run.last <= active_runs[-1].last
            if not is_superseded and filesystem.is_committed(self.spark, run.location):
                active_runs.append(run)
        return active_runs

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < max(self.runs_per_level, 2):
                return
            input_runs = runs[runs.index(level_runs[0]) :]
            self._write(
                self._merged(input_runs),
                runs[-1].level + 1,
                input_runs[0].first,
                runs[-1].last,
            )

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        return (
            self._read(runs)
            .groupBy("line_hash")
            .agg(F.sum("documents").alias("documents"))
        )

    def _read(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return literal_table(self.spark, [], _RUN_SCHEMA)
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            *(run.location for run in runs)
        )

    def _write(
        self, counts: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        location = (
            f"{self.folder}/run={level}_{first_batch}_{last_batch}_{uuid.uuid4().hex}"
        )
        counts.sortWithinPartitions("line_hash").write.parquet(location)


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Remove lines whose normalized form appears in at least `min_documents` documents.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. Those shorter than
    `min_chars` after normalization are always kept. `text` is replaced with the remaining lines,
    and `n_lines` (the original count) and `n_dropped` are added. Null or empty text counts as one
    empty line. Each row counts as a document, even with a duplicate or null id. The corpus is
    loaded into a new index in `batches` batches, which does not affect the result.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, make_temp_path(spark, "line-index"), min_documents)
    lines = hashed_lines(docs, min_chars).withColumn(
        "batch", F.pmod(F.crc32("document"), batches)
    )
    lines = stored(lines, "hashed-lines", partition_by="batch")
    for batch_id in range(batches):
        index.add(lines.filter(F.col("batch") == batch_id), batch_id)
    return drop_lines_by_hash(docs, lines, index.frequent())


def hashed_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return each row's `document` key and normalized line `hashes` (null below `min_chars`)."""

    def hash_line(line: Column) -> Column:
        # `lower` is much faster than `translate`, but also changes non-ASCII letters.
        lowercased = F.when(
            F.octet_length(line) == F.length(line), F.lower(line)
        ).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
        return F.when(F.length(line) >= min_chars, _hash(lowercased))

    trimmed = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(string.whitespace))
    )
    return docs.select(_document_key(), F.transform(trimmed, hash_line).alias("hashes"))


def drop_lines_by_hash(
    docs: DataFrame, lines: DataFrame, hashes_to_drop: DataFrame
) -> DataFrame:
    """Remove lines matching `hashes_to_drop`. `lines` is the `hashed_lines` output for `docs`.

    The join on `line_hash` carries only hashes and line numbers, so each text is shuffled once.
    """
    occurrences = lines.select(
        "document", F.posexplode("hashes").alias("number", "line_hash")
    )
    dropped_lines = (
        salted_join(
            occurrences.dropna(),
            hashes_to_drop,
            ["line_hash"],
            ["document"],
            "left_semi",
        )
        .groupBy("document")
        .agg(F.collect_set("number").alias("dropped"))
    )
    keyed_docs = docs.select(
        _document_key(),
        _split_lines().alias("lines"),
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    dropped_indices = F.coalesce("dropped", F.array().cast("array<int>"))
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_indices
    )
    output_row = (
        F.col("row")
        .withField(
            "text",
            F.array_join(F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"),
        )
        .withField("n_lines", F.size("lines").cast("bigint"))
        .withField("n_dropped", F.size(dropped_indices).cast("bigint"))
    )
    joined = keyed_docs.join(dropped_lines.hint("merge"), "document", "left")
    return joined.select(output_row.alias("row")).select("row.*")


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _document_key() -> Column:
    """Build a join key from `doc_id` and `text`. Rows sharing a key have the same lines removed."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return _hash(F.concat_ws(" ", doc_id, text_or_empty())).alias("document")


def _hash(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * _HASH_BYTES))
