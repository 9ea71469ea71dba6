"""Suffix-array deduplication: remove every passage that an earlier document already contains.

A corpus-wide suffix array is too large for one task, so it is built in shards that keep equal
windows together (see `fragments`). Documents are stored in blocks, and each block sends two rounds
of requests to the shards. Requests are deduplicated within the block before any shuffle:

1. Find the anchors that also occur elsewhere. Only their fragments can contain a repeated window.
2. Find the windows of those fragments that occur in an earlier document. Each shard builds the
   Burrows-Wheeler transform and LCP array of its fragments column by column (see `bwt`). Suffixes
   in a run of LCP values of at least the window length begin with the same window.

Hashes are used only to route fragments. Duplicates are detected by comparing the actual bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.llm import bwt
from isotherm.llm.columns import (
    binary_array,
    flatten_bytes,
    with_small_arrow_batches,
    list_array,
    run_starts,
    slice_bounds,
    text_bytes,
)
from isotherm.llm.fragments import Fragmenter, Fragments
from isotherm.session import task_count
from isotherm.sources.task_files import TaskFolder
from isotherm.workspace import materialize, make_temp_path

BLOCK_BYTES = 2 * 2**20
SHARD_BYTES = 8 * 2**20

# An anchor with more distinct fragments than this is skewed, so its windows go across all shards.
FRAGMENT_SKEW_THRESHOLD = 4096

# A collection of about this many fragments can be built within the CPU cache.
_FRAGMENTS_PER_COLLECTION = 2048
_MIN_SHARD_BYTES = 2**16

# Compress text with zstd, because the fast shuffle codec leaves it almost twice as large.
_ZSTD_LEVEL = 4

_ALONE, _SHARED, _CROWDED = range(3)
_MAX_DOC_ID = 2**63 - 1
_ANCHOR_DTYPE = np.dtype([("anchor", "<u4"), ("variant", "<u2")])
_PAYLOAD_SCHEMA = "block bigint, shard int, records binary"
_RESULT_SCHEMA = (
    "text string, kept_bytes binary, n_bytes bigint,"
    " removed_spans array<struct<start: bigint, length: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    work_dir: str | None = None,
    skew_threshold: int = FRAGMENT_SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a row with a lower `doc_id`.

    Substrings are matched against the original input and never span documents. Adds `n_bytes`
    (before removal), `removed_spans` (maximal runs, with zero-based byte offsets) and `kept_bytes`.
    `text` is replaced by the retained bytes, dropping any partial UTF-8 characters.

    A null text is treated as empty, and a text shorter than `min_bytes` is unchanged. Rows with
    equal ids are not deduplicated against each other, and null ids sort last. Task memory scales
    with the longest text. `work_dir`, by default in the shared directory, holds each task's
    temporary files and must be writable by pyarrow.
    """
    if not 1 <= min_bytes <= 500:
        raise ValueError("min_bytes must be between 1 and 500")
    spark = docs.sparkSession
    input_df = with_small_arrow_batches(docs).select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias("id"),
        text_bytes().alias("data"),
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    blocks_df = materialize(
        input_df.mapInArrow(_pack_blocks, "n_bytes bigint, rows binary").withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    total_bytes = blocks_df.agg(F.sum("n_bytes")).first()[0] or 0
    num_shards = 1 + max(
        total_bytes // SHARD_BYTES,
        min(task_count(spark), total_bytes // _MIN_SHARD_BYTES),
    )
    task_folder = TaskFolder.at(
        spark, work_dir or make_temp_path(spark, "suffix-order")
    )
    search = _RepeatSearch(
        Fragmenter(min_bytes), num_shards, skew_threshold, task_folder
    )

    def apply_per_block(
        responses_df: DataFrame, func: Callable, schema: str | StructType
    ) -> DataFrame:
        serialized_df = blocks_df.select(
            F.col("block").alias("block"), F.col("rows").alias("rows")
        )
        cogrouped = serialized_df.groupBy("block").cogroup(
            responses_df.groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, payloads: func(block, payloads), schema
        )

    def apply_per_shard(requests_df: DataFrame, func: Callable) -> DataFrame:
        grouped = requests_df.repartitionById(num_shards, F.col("shard")).groupBy(
            "shard"
        )
        return grouped.applyInArrow(lambda payloads: func(payloads), _PAYLOAD_SCHEMA)

    anchors_df = blocks_df.mapInArrow(search.ask_about_anchors, _PAYLOAD_SCHEMA)
    anchor_statuses_df = materialize(apply_per_shard(anchors_df, search.judge_anchors))
    fragments_df = apply_per_block(
        anchor_statuses_df, search.ask_about_fragments, _PAYLOAD_SCHEMA
    )
    repeats_df = apply_per_shard(fragments_df, search.find_repeats)
    responses_df = anchor_statuses_df.withColumn("question", F.lit(1)).unionByName(
        repeats_df.withColumn("question", F.lit(2))
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    cleaned_df = apply_per_block(
        responses_df, search.clean, StructType([input_df.schema["row"], *result_schema])
    )
    row = F.col("row")
    for name in result_schema.names:
        row = row.withField(name, F.col(name))
    return cleaned_df.select(row.alias("row")).select("row.*")


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", _ZSTD_LEVEL), use_threads=False
    )
    for batch in batches:
        for start, end in slice_bounds(batch["data"], BLOCK_BYTES):
            rows = batch[start:end]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows)
            yield pa.record_batch(
                {
                    "n_bytes": [rows["data"].nbytes],
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )


class _Block:
    """A deserialized block of documents and its fragments.

    Every stage derives the same requests in the same order from a block, so responses do not need
    to include positions.
    """

    def __init__(self, serialized: pa.Table | pa.RecordBatch, fragmenter: Fragmenter):
        self.number = serialized["block"][0].as_py()
        self.cutter = fragmenter
        options = pa.ipc.IpcReadOptions(use_threads=False)
        self.rows = next(
            pa.ipc.open_stream(serialized["rows"][0].as_buffer(), options=options)
        )
        self.ids = self.rows["id"].to_numpy()
        self.data, self.offsets = flatten_bytes(self.rows["data"])
        fragments, content_hashes = fragmenter.cut(self.data, self.offsets)
        # Label layout: 48 anchor bits, 15 content hash bits to distinguish fragments, 1 flag bit.
        labels = fragments.anchors >> 16 << 16 | content_hashes >> 49 << 1
        order = labels.argsort()
        self.fragments = fragments[order]
        self.labels = labels[order]
        self.label_starts = run_starts(self.labels)

    def distinct_labels(self) -> np.ndarray:
        """Return sorted distinct labels, setting the flag bit on those in multiple documents."""
        doc_ids = self.ids[self.fragments.texts]
        min_ids, max_ids = (
            ufunc.reduceat(doc_ids, self.label_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        return self.labels[self.label_starts] | (min_ids < max_ids)

    def candidates(
        self, anchor_statuses: pa.Table
    ) -> tuple[Fragments, np.ndarray, np.ndarray]:
        """Return the fragments that may repeat, their distinct strings, and the inverse indices."""
        label_statuses, _ = _unpack_payloads(anchor_statuses.sort_by("shard"), np.uint8)
        statuses = np.repeat(
            label_statuses, np.diff(self.label_starts, append=len(self.labels))
        )
        skewed_windows = self.cutter.single_windows(
            self.data, self.fragments[statuses == _CROWDED]
        )
        fragments = self.fragments[statuses == _SHARED] + skewed_windows
        fragments = fragments[fragments.anchors.argsort(kind="stable")]
        strings = np.empty(len(fragments.starts), _fragment_dtype(self.cutter))
        strings["anchor"], strings["id"] = (
            fragments.anchors >> 16,
            self.ids[fragments.texts],
        )
        strings["windows"] = fragments.windows
        strings["bytes"] = self.cutter.strings(self.data, fragments)
        return fragments, *_fold(strings)


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side stages of the duplicate search, in execution order."""

    cutter: Fragmenter
    shards: int
    crowded_fragments: int
    folder: TaskFolder

    def ask_about_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                block = _Block(batch[index : index + 1], self.cutter)
                labels = block.distinct_labels()
                records = np.empty(len(labels), _ANCHOR_DTYPE)
                records["anchor"], records["variant"] = labels >> 16, labels
                yield from self._parcels(block, labels >> 16, records).to_batches()

    def judge_anchors(self, payloads: pa.Table) -> pa.Table:
        records, offsets = _unpack_payloads(payloads, _ANCHOR_DTYPE)
        labels = records["anchor"].astype(np.uint64) << 16 | records["variant"]
        order = labels.argsort()
        labels = labels[order]
        starts = run_starts(labels >> 16)
        record_counts = np.diff(starts, append=len(labels))
        variant_counts = np.diff(
            np.searchsorted(run_starts(labels >> 1), np.append(starts, len(labels)))
        )
        anchor_statuses = np.where(
            (record_counts > 1) | (labels[starts] & 1 == 1), _SHARED, _ALONE
        )
        anchor_statuses[variant_counts > self.crowded_fragments] = _CROWDED
        label_statuses = np.empty(len(labels), np.uint8)
        label_statuses[order] = np.repeat(anchor_statuses, record_counts)
        return _build_response_payloads(payloads, label_statuses, offsets)

    def ask_about_fragments(
        self, serialized: pa.Table, anchor_statuses: pa.Table
    ) -> pa.Table:
        block = _Block(serialized, self.cutter)
        _, strings, _ = block.candidates(anchor_statuses)
        payloads = self._parcels(block, strings["anchor"], strings)
        return _transcode_payloads(
            payloads, zstandard.ZstdCompressor(_ZSTD_LEVEL).compress
        )

    def find_repeats(self, payloads: pa.Table) -> pa.Table:
        """Return a bitmask per string marking the windows that also occur under a lower id."""
        payloads = _transcode_payloads(
            payloads, zstandard.ZstdDecompressor().decompress
        )
        requests, offsets = _unpack_payloads(payloads, _fragment_dtype(self.cutter))
        strings, string_idx = _fold(requests)
        is_repeated = np.zeros((len(strings), self.cutter.most_windows), bool)
        # After deduplication, a string with a unique anchor cannot match any other, so skip it.
        _, anchor_idx, counts = np.unique(
            strings["anchor"], return_inverse=True, return_counts=True
        )
        if (shares_anchor := counts[anchor_idx] > 1).any():
            is_repeated[shares_anchor] = self._repeated_windows(strings[shares_anchor])
        is_later_copy = strings["id"][string_idx] < requests["id"]
        bits = np.packbits(is_repeated[string_idx] | is_later_copy[:, None], axis=1)
        return _build_response_payloads(payloads, bits.ravel(), offsets * bits.shape[1])

    def _repeated_windows(self, strings: np.ndarray) -> np.ndarray:
        """Sort the suffixes of distinct strings and compare document ids within each LCP run."""
        buckets = strings["anchor"] % (1 + len(strings) // _FRAGMENTS_PER_COLLECTION)
        order = buckets.argsort()
        groups = np.split(order, run_starts(buckets[order])[1:])
        lengths = strings["windows"].astype(int) + self.cutter.window - 1
        collections = [
            bwt.StringCollection(strings["bytes"][group], lengths[group])
            for group in groups
        ]

        columns = np.arange(self.cutter.most_windows)
        is_repeated = np.empty((len(strings), len(columns)), bool)
        indexes = bwt.build_bwt_and_lcp(collections, self.folder)
        for (transform, lcp), collection, group in zip(indexes, collections, groups):
            rows = collection.suffix_rows(transform, len(columns))
            run_ids = np.cumsum(lcp < self.cutter.window)[rows]
            doc_ids = np.broadcast_to(strings["id"][group, None], run_ids.shape)
            is_window = columns < strings["windows"][group, None]
            min_ids = np.full(len(lcp) + 1, _MAX_DOC_ID)
            np.minimum.at(min_ids, run_ids[is_window], doc_ids[is_window])
            is_repeated[group] = min_ids[run_ids] < doc_ids
        return is_repeated

    def clean(self, serialized: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(serialized, self.cutter)
        max_windows = self.cutter.most_windows
        is_anchor_status = responses["question"].to_numpy() == 1
        fragments, strings, string_idx = block.candidates(
            responses.filter(is_anchor_status)
        )
        bits, _ = _unpack_payloads(
            responses.filter(~is_anchor_status).sort_by("shard"), np.uint8
        )
        is_repeated = np.unpackbits(
            bits.reshape(-1, -(-max_windows // 8)), axis=1, count=max_windows
        ).view(bool)
        is_later_copy = strings["id"][string_idx] < block.ids[fragments.texts]
        is_window = np.arange(max_windows) < fragments.windows[:, None]
        fragment_idx, window_offsets = np.nonzero(
            (is_repeated[string_idx] | is_later_copy[:, None]) & is_window
        )
        return _remove_windows(
            block,
            np.sort(fragments.starts[fragment_idx] + window_offsets),
            self.cutter.window,
        )

    def _parcels(
        self, block: _Block, anchors: np.ndarray, records: np.ndarray
    ) -> pa.Table:
        """Build one payload row per shard. `records` must be sorted by their 48-bit `anchors`."""
        shard_ids = ((anchors >> 16) * np.uint64(self.shards) >> 32).astype(np.int32)
        starts = run_starts(shard_ids)
        packed = binary_array(records, np.append(starts, len(records)))
        block_ids = np.full(len(starts), block.number)
        return pa.table(
            {"block": block_ids, "shard": shard_ids[starts], "records": packed}
        )


def _fragment_dtype(fragmenter: Fragmenter) -> np.dtype:
    return np.dtype(
        [
            ("anchor", "<u8"),
            ("id", "<i8"),
            ("windows", "u1"),
            ("bytes", "u1", (fragmenter.most_bytes,)),
        ]
    )


def _fold(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate strings, keeping the lowest id of each, and return them with inverse indices."""
    content = np.column_stack([strings["windows"], strings["bytes"]])
    values = binary_array(
        content.ravel(), np.arange(len(content) + 1) * content.shape[1]
    )
    encoded = values.dictionary_encode()
    inverse = encoded.indices.to_numpy()
    representative_idx = np.empty(len(encoded.dictionary), np.intp)
    representative_idx[inverse] = np.arange(len(inverse))
    distinct = strings.take(representative_idx)
    min_ids = np.full(len(representative_idx), _MAX_DOC_ID)
    np.minimum.at(min_ids, inverse, strings["id"].copy())
    distinct["id"] = min_ids
    return distinct, inverse


def _unpack_payloads(payloads: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(payloads["records"].combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _transcode_payloads(
    payloads: pa.Table, transcode: Callable[[bytes], bytes]
) -> pa.Table:
    records = pa.array(map(transcode, payloads["records"].to_pylist()), pa.binary())
    return payloads.drop_columns("records").append_column("records", records)


def _build_response_payloads(
    payloads: pa.Table, responses: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return payloads.drop_columns("records").append_column(
        "records", binary_array(responses, offsets)
    )


def _remove_windows(
    block: _Block, window_starts: np.ndarray, window_size: int
) -> pa.Table:
    """Remove the windows at `window_starts` (sorted ascending) from the block's rows."""
    text_idx = np.searchsorted(block.offsets, window_starts, "right") - 1
    is_boundary = np.ones(len(text_idx) + 1, bool)
    is_boundary[1:-1] = (np.diff(window_starts) > window_size) | (np.diff(text_idx) > 0)
    starts = window_starts[is_boundary[:-1]]
    ends = window_starts[is_boundary[1:]] + window_size
    text_idx = text_idx[is_boundary[:-1]]
    span_offsets = np.searchsorted(text_idx, np.arange(len(block.offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[text_idx], ends - starts], ["start", "length"]
    )

    data, segments_by_text = block.data.tobytes(), []
    for (text_start, text_end), (first, last) in zip(
        pairwise(block.offsets), pairwise(span_offsets)
    ):
        segments = zip([text_start, *ends[first:last]], [*starts[first:last], text_end])
        segments_by_text.append([data[start:end] for start, end in segments])
    return pa.table(
        {
            "row": block.rows["row"],
            "text": [
                "".join(segment.decode(errors="ignore") for segment in segments)
                for segments in segments_by_text
            ],
            "kept_bytes": [b"".join(segments) for segments in segments_by_text],
            "n_bytes": np.diff(block.offsets),
            "removed_spans": list_array(spans, span_offsets),
        }
    )
