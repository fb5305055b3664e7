"""Byte-level substring deduplication against earlier documents, using one suffix array per shard.

Identical byte windows must reach the same shard without shuffling each byte once per window that
covers it. Each window is therefore anchored by its minimum-hash substring and routed by that anchor's
first occurrence. The windows of a copied passage then go to the same shard as the original, packed
into a few long pieces. Windows whose anchor occurs in no other document cannot be duplicates and are
not shuffled.

In a shard's suffix array, identical windows are adjacent entries with a long common prefix. Grouping
them gives the earliest document that contains each window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays, blocks
from tillhouse.llm.suffix_sorting import (
    BUFFER_BYTES,
    PADDING,
    MemoryBudget,
    sorted_suffixes,
    open_spill_file,
)
from tillhouse.llm.tasks import (
    Columns,
    arrow_schema,
    as_table,
    carried,
    prepare_task_input,
    rebatch_by_size,
    store,
)
from tillhouse.llm.texts import SPANS_SCHEMA, WORD, TextBuffer
from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.sources.scratch import temporary_folder

_RESULT_SCHEMA = (
    f"n_bytes bigint, removed_spans {SPANS_SCHEMA}, kept_bytes binary, kept_text string"
)
_PIECES_SCHEMA = "block bigint, start bigint, doc_id bigint, route bigint, piece binary"
_RUNS_SCHEMA = "piece_id binary, first bigint, strings bigint, earliest bigint"

# Size of the byte range whose first-seen anchors share a routing key, and the maximum windows per piece.
_ROUTE_BYTES = 256
_PIECE_STRINGS = 512

_SMALL_SHARD_BYTES = 1 << 17
_HASH_BATCH_SIZE = 1 << 15
_NO_DOCUMENT = np.iinfo(np.int64).max


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = 256 << 20,
    buffer_bytes: int = BUFFER_BYTES,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of `length` bytes that also occurs in a document with a smaller `doc_id`.

    Each `text` is read as UTF-8, and windows never span documents. Rows with the same `doc_id` are not
    deduplicated against each other, and null ids sort last. Null texts are treated as empty.

    Adds `n_bytes`, `removed_spans` (the maximal removed byte ranges), `kept_bytes` (the exact remaining
    bytes) and `kept_text`, which also drops partial characters left at range boundaries.

    Shards hold up to about `shard_bytes`. Tasks keep no array or queue larger than `buffer_bytes`
    in memory, so a shard can be much larger than executor memory.
    """
    if length < 8:
        raise ValueError("strings must be at least 8 bytes long")
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_DOCUMENT)).alias(
        "doc_id"
    )
    task_input, schema = prepare_task_input(docs, _RESULT_SCHEMA, doc_id, "text")
    corpus = blocks.partition_by_size(task_input, block_bytes)
    with temporary_folder(docs.sparkSession, "pieces") as temp_dir:
        pieces = _find_candidate_pieces(corpus, length, temp_dir)
        runs = _with_earliest_document(
            pieces, length, shard_bytes, MemoryBudget(buffer_bytes), temp_dir
        )
        repeats = runs.where(F.col("earliest") < F.col("doc_id")).select(
            "block", "start", "strings"
        )
        repeats = blocks.pack_rows(repeats, corpus.count).stored()
    return blocks.to_rows(
        partial(_remove_repeated_spans, length), schema, corpus, repeats
    )


def drop_repeated_bytes(docs: DataFrame, **options: int) -> DataFrame:
    """Deduplicate `text` with `remove_repeated_bytes` and drop rows that become blank as a result.

    The output has the same columns as `docs`. Texts with nothing removed are left unchanged.
    """
    doc_struct = F.struct("*").withField("text", F.lit("")).alias("doc")
    deduped = remove_repeated_bytes(
        docs.select("doc_id", "text", doc_struct), **options
    )
    filtered = deduped.where(
        (F.size("removed_spans") == 0) | F.col("kept_text").rlike(WORD)
    )
    text = F.when(F.isnotnull("text"), F.col("kept_text"))
    return filtered.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


class _Anchors:
    """A block's distinct anchors and its runs of consecutive windows that share an anchor."""

    def __init__(self, block: pa.Table, length: int, buckets: int):
        self.texts = texts = TextBuffer(block["text"])
        ends = np.maximum(texts.ends - length + 1, texts.starts)
        is_valid = arrays.span_mask(len(texts.data), texts.starts, ends)
        boundaries = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        n_windows = len(texts.data) - length + 1
        for start in range(0, n_windows, _HASH_BATCH_SIZE):
            min_hashes = _min_substring_hashes(
                texts.data[start : start + _HASH_BATCH_SIZE + length - 1], length
            )
            offsets = np.flatnonzero(
                arrays.changes(min_hashes)
                | arrays.changes(is_valid[start:][: len(min_hashes)])
            )
            boundaries.append(start + offsets)
            anchors.append(min_hashes[offsets])
        boundaries = np.append(np.concatenate(boundaries), n_windows)
        is_valid_run = is_valid[boundaries[:-1]]
        self.starts = boundaries[:-1][is_valid_run]
        self.ends = boundaries[1:][is_valid_run]
        self.rows = texts.rows_at(self.starts)
        self.codes, self.distinct = pd.factorize(
            arrays.mix64(np.concatenate(anchors)[is_valid_run])
        )
        self.buckets = blocks.assign_buckets(self.distinct, buckets)


def _min_substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over substrings of about two thirds of `length`."""
    anchor_bytes = 8 * max(length // 12, 1)
    chunks = arrays.sliding_uint64(data) * arrays.GOLDEN_RATIO_64
    chunks ^= chunks >> 32
    hashes = np.zeros(len(data) - anchor_bytes + 1, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes += chunks[offset:][: len(hashes)]
        hashes *= arrays.GOLDEN_RATIO_64
    return arrays.window_minima(hashes, length - anchor_bytes + 1)


def _find_candidate_pieces(
    corpus: blocks.Blocks, length: int, temp_dir: str
) -> DataFrame:
    """Return pieces covering every window that may occur in multiple rows. Identical windows share a `route`."""
    buckets = corpus.count

    def emit_anchors(block: pa.Table) -> tuple[Columns, np.ndarray]:
        anchors = _Anchors(block, length, buckets)
        first_indices = arrays.first_occurrence_indices(anchors.codes)
        is_shared = (
            np.bincount(
                anchors.codes,
                anchors.rows != anchors.rows[first_indices][anchors.codes],
            )
            > 0
        )
        range_ids = anchors.starts[first_indices] // _ROUTE_BYTES
        return (
            anchors.distinct.astype(np.int32),
            range_ids,
            is_shared,
        ), anchors.buckets

    def assign_routes(bucket: pa.Table) -> Columns:
        codes, _ = pd.factorize(bucket["anchor"].to_numpy())
        is_shared = np.bincount(codes, 1 + bucket["shared"].to_numpy()) > 1
        first_rows = bucket.take(arrays.first_occurrence_indices(codes))
        senders, range_ids = (
            first_rows[name].to_numpy().astype(np.uint64)
            for name in ("sender", "stretch")
        )
        routes = (
            arrays.mix64(senders * arrays.GOLDEN_RATIO_64 + range_ids).astype(np.int32)
            | 1
        )
        return [np.where(is_shared, routes, 0)[codes], bucket["sender"]]

    def extract_pieces(block: pa.Table, replies: pa.Table) -> Columns:
        anchors = _Anchors(block, length, buckets)
        routes = blocks.align_replies(replies.select(["route"]), anchors.buckets)[
            "route"
        ][anchors.codes]
        is_run_start = arrays.changes(routes) | arrays.changes(anchors.rows)
        first, last = (
            np.flatnonzero(mask & (routes != 0))
            for mask in (is_run_start, np.roll(is_run_start, -1))
        )
        span_indices, starts, ends = arrays.split_spans(
            anchors.starts[first], anchors.ends[last], _PIECE_STRINGS
        )
        run_indices = first[span_indices]
        data = arrays.take_spans(anchors.texts.data, starts, ends + length - 1)
        block_ids = replies["block"].take(anchors.codes[run_indices])
        return (
            block_ids,
            starts,
            block["doc_id"].take(anchors.rows[run_indices]),
            routes[run_indices],
            data,
        )

    requests = blocks.scatter(
        emit_anchors, "anchor int, stretch int, shared boolean", buckets, corpus
    )
    route_replies = blocks.reply(
        assign_routes, "route int, block bigint", corpus.count, requests
    ).stored(temp_dir)
    return blocks.to_rows(extract_pieces, _PIECES_SCHEMA, corpus, route_replies)


def _with_earliest_document(
    pieces: DataFrame,
    length: int,
    shard_bytes: int,
    memory: MemoryBudget,
    temp_dir: str,
) -> DataFrame:
    """Split pieces into runs with the same `earliest` document, each covering `strings` windows from `start`."""
    spark = pieces.sparkSession
    piece_key = F.concat(F.format_string("%d:", "route").cast("binary"), "piece")
    pieces = store(
        pieces.withColumn("piece_id", F.unhex(F.sha2(piece_key, 224))), temp_dir
    )
    # Deduplicate pieces so that each is sorted only once.
    distinct_pieces = pieces.groupBy("piece_id", "route", "piece").agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct_pieces = store(distinct_pieces, temp_dir)
    piece_size = F.length("piece")
    total_bytes = distinct_pieces.agg(F.sum(piece_size)).first()[0] or 0
    n_shards = max(
        total_bytes // shard_bytes + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    skew_threshold = min(max(total_bytes // n_shards, _SMALL_SHARD_BYTES), shard_bytes)
    route_sizes = (
        distinct_pieces.where(piece_size > length)
        .groupBy("route")
        .agg(F.sum(piece_size).alias("bytes"))
    )
    skewed_routes = store(route_sizes.where(F.col("bytes") > skew_threshold), temp_dir)

    sharded = anti_join(distinct_pieces, skewed_routes, ["route"]).repartition(
        n_shards, "route"
    )
    runs = sharded.mapInArrow(
        partial(_sort_shard, length, memory, arrow_schema(_RUNS_SCHEMA)), _RUNS_SCHEMA
    )
    if not skewed_routes.isEmpty():
        # A passage that appears in many contexts causes skew, so repartition its windows by their full hash.
        start = F.explode(F.sequence(F.lit(0), piece_size - length)).alias("start")
        substring = F.substring("piece", F.col("start") + 1, F.lit(length))
        windows = (
            semi_join(distinct_pieces, skewed_routes, ["route"])
            .select(F.col("piece_id").alias("whole_id"), "doc_id", "piece", start)
            .withColumns({"piece": substring, "route": F.xxhash64(substring)})
        )
        with_earliest = _with_earliest_document(
            windows, length, shard_bytes, memory, temp_dir
        )
        runs = runs.union(_merge_into_runs(with_earliest))
    with_earliest = lookup_join(
        pieces.drop("route", "piece"), runs, "piece_id", how="inner"
    )
    return with_earliest.withColumn("start", F.col("start") + F.col("first")).drop(
        "piece_id", "first"
    )


def _merge_into_runs(windows: DataFrame) -> DataFrame:
    """Merge each piece's consecutive windows back into runs before joining to all copies of the piece."""
    run_id = F.col("start") - F.row_number().over(
        Window.partitionBy("whole_id", "earliest").orderBy("start")
    )
    runs = windows.withColumn("gap", run_id).groupBy("whole_id", "earliest", "gap")
    return runs.agg(
        F.min("start").alias("first"), F.count("*").alias("strings")
    ).select("whole_id", "first", "strings", "earliest")


def _sort_shard(
    length: int,
    memory: MemoryBudget,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort a shard and yield each piece's runs of windows with the same earliest document."""
    with open_spill_file() as spill_file:
        file_offsets, total_bytes = [], 0
        for table in rebatch_by_size(batches, memory.chunk):
            file_offsets.append(spill_file.tell())
            with pa.ipc.new_stream(spill_file, table.schema) as writer:
                writer.write_table(table)
            total_bytes += len(TextBuffer(table["piece"]).data)

        def read_spilled_tables() -> (
            Iterator[tuple[pa.Table, TextBuffer, np.ndarray, slice]]
        ):
            """Yield each table with its byte buffer, a mask of valid window starts, and its slice of the shard."""
            shard_offset = 0
            for file_offset in file_offsets:
                spill_file.seek(file_offset)
                table = pa.ipc.open_stream(spill_file).read_all()
                pieces = TextBuffer(table["piece"])
                is_valid = arrays.span_mask(
                    len(pieces.data), pieces.starts, pieces.ends - length + 1
                )
                yield table, pieces, is_valid, slice(
                    shard_offset, shard_offset + len(is_valid)
                )
                shard_offset += len(is_valid)

        text = memory.array(total_bytes + PADDING, np.uint8)
        for _, pieces, _, shard_slice in read_spilled_tables():
            text[shard_slice] = pieces.data
        window_ids, n_distinct = (
            memory.array(total_bytes, np.min_scalar_type(total_bytes)),
            0,
        )
        for positions, lcp_lengths in sorted_suffixes(text, length, memory):
            indices = n_distinct + np.cumsum(lcp_lengths < length)
            window_ids[positions], n_distinct = indices - 1, indices[-1]

        min_doc_ids = memory.array(n_distinct, np.int64)
        min_doc_ids[:] = _NO_DOCUMENT
        for table, pieces, is_valid, shard_slice in read_spilled_tables():
            doc_ids = np.repeat(
                table["doc_id"].to_numpy(), pieces.ends - pieces.starts - length + 1
            )
            np.minimum.at(min_doc_ids, window_ids[shard_slice][is_valid], doc_ids)
        for table, pieces, is_valid, shard_slice in read_spilled_tables():
            rows, indices = arrays.expand_groups(
                pieces.ends - pieces.starts - length + 1
            )
            doc_ids = min_doc_ids[window_ids[shard_slice][is_valid]]
            run_starts = np.flatnonzero(arrays.changes(doc_ids) | (indices == 0))
            piece_ids, run_lengths = table["piece_id"].take(rows[run_starts]), np.diff(
                run_starts, append=len(rows)
            )
            yield from as_table(
                (piece_ids, indices[run_starts], run_lengths, doc_ids[run_starts]),
                schema,
            ).to_batches()


def _remove_repeated_spans(length: int, block: pa.Table, repeats: pa.Table) -> Columns:
    texts = TextBuffer(block["text"])
    starts = repeats["start"].to_numpy()
    spans = starts, ends = arrays.merge_spans(
        starts, starts + repeats["strings"].to_numpy() + length - 1
    )
    # Expand spans to UTF-8 character boundaries. A character has up to three continuation bytes (10xxxxxx).
    for _ in range(3):
        starts = starts - (
            (texts.data[starts] >> 6 == 2)
            & (starts > texts.starts[texts.rows_at(starts)])
        )
        ends = ends + (texts.data[ends] >> 6 == 2)
    kept_text = texts.without(*arrays.merge_spans(starts, ends))
    n_bytes = texts.ends - texts.starts
    return (
        *carried(block),
        n_bytes,
        texts.span_lists(*spans),
        texts.without(*spans),
        kept_text,
    )
