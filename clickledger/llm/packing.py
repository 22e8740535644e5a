"""Pack documents into fixed-length sequences that each match a target source mixture."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.executors import Batches, map_batches
from clickledger.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    pack,
    slice_batches,
    unpack,
)
from clickledger.llm.round_robin import DeficitRoundRobin
from clickledger.llm.steps import store_step
from clickledger.llm.tokenization import Vocabulary, tokenize
from clickledger.operators.keyed import lookup_join
from clickledger.session import get_shuffle_partitions

PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"

_SLICE_BYTES = 4 << 20
_CELLS_AT_ONCE = 1 << 18
_TOKENS_PER_SECTION = 1 << 26


def pack_mixture(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    shares: Mapping[str | None, float] | None = None,
    max_queues: int = 256,
) -> DataFrame:
    """Split documents (`doc_id`, `source`, `text`) into pieces and pack them into sequences of `window` tokens.

    Each source is a queue of documents in a deterministic pseudo-random order. Deficit round-robin decides
    how many tokens each queue contributes to each sequence. Every token belongs to exactly one piece, and
    only the last sequence can be shorter than `window`.

    `shares` maps sources to target proportions; unlisted sources split the remainder by token count. By
    default, every sequence therefore matches the corpus mixture. When a source is exhausted, its share is
    redistributed proportionally. The sources in `shares` and the `max_queues` largest are scheduled in memory.
    The rest share an overflow queue, whose allocation is split by a second round-robin over a table of their sizes.

    Returns one row per piece: `doc_id`, `source`, `doc_tokens`, `start` within the document, `length`,
    `sequence_id`, `offset` within the sequence, and `ids` as little-endian unsigned 32-bit integers.

    Null or empty text yields only the end-of-document token, and long text can span multiple sequences. A null
    source is treated as a regular source. Every row is packed, including those with null or duplicate ids.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("text").cast("string"),
    )
    tokens = store_step(
        tokenize(texts, vocabulary).withColumn("row", F.monotonically_increasing_id())
    )
    total_tokens = tokens.agg(F.sum("n_tokens")).first()[0]
    if not total_tokens:
        return docs.sparkSession.createDataFrame([], PIECES_SCHEMA)

    sources, schedule = _schedule_sources(
        tokens, total_tokens, shares or {}, max_queues
    )
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession), total_tokens // _TOKENS_PER_SECTION
    )
    documents = tokens.select(
        "row", "doc_id", "source", "n_tokens", _source_index(sources).alias("queue")
    )
    allocations = _allocate_queue_ranges(docs.sparkSession, schedule, window)
    if len(sources) < len(schedule.lengths):
        documents, allocations = _split_overflow_queue(
            documents, allocations, len(sources), num_partitions
        )
    splits = _compute_document_splits(
        _queue_positions(documents, num_partitions), allocations, window
    )
    return map_batches(
        tokens.join(splits, "row"),
        partial(_split_documents, dtype=vocabulary.dtype),
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, the piece `offsets` and the concatenated `ids`.

    A short sequence is padded to `window`, unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _schedule_sources(
    tokens: DataFrame,
    total_tokens: int,
    shares: Mapping[str | None, float],
    max_queues: int,
) -> tuple[list[str | None], DeficitRoundRobin]:
    """Return the sources scheduled in memory and their schedule, with a final overflow queue for any others."""
    has_explicit_share = _source_index(list(shares)) < len(shares)
    sizes = tokens.groupBy("source").agg(F.sum("n_tokens").alias("length"))
    top_sources = sizes.orderBy(
        has_explicit_share.desc(), F.desc("length"), "source"
    ).take(len(shares) + max_queues)
    sources, lengths = map(list, zip(*top_sources))
    explicit_shares = [shares.get(source, np.nan) for source in sources]
    if sum(lengths) < total_tokens:
        lengths = [*lengths, total_tokens - sum(lengths)]
        explicit_shares = [*explicit_shares, np.nan]
    lengths = np.array(lengths)
    targets = np.array(explicit_shares, float)
    is_unset = np.isnan(targets)
    targets[is_unset] = (
        round(1 - np.nansum(targets), 9)
        * lengths[is_unset]
        / max(lengths[is_unset].sum(), 1)
    )
    if targets.min() <= 0:
        raise ValueError(
            "Every source must be left a positive share, or its documents could not be packed"
        )
    return sources, DeficitRoundRobin(lengths, targets)


def _source_index(sources: list[str | None]) -> Column:
    """Return the zero-based index of the row's source in `sources`, or `len(sources)` if it is absent."""
    names = F.array(*(F.lit(source).cast("string") for source in sources)).cast(
        "array<string>"
    )
    index = F.nullif(F.array_position(names, F.col("source")), F.lit(0)) - 1
    null_index = F.when(
        F.isnull("source"), sources.index(None) if None in sources else None
    )
    return F.coalesce(index, null_index, F.lit(len(sources)))


def _queue_positions(documents: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each document's token range [`head`, `tail`) within its queue.

    The cumulative sum runs within hash buckets and then over bucket totals, so no task processes a whole source.
    """
    documents = documents.withColumn("place", F.xxhash64("doc_id", "n_tokens"))
    documents = documents.withColumn(
        "section", F.shiftright("place", 64 - num_partitions.bit_length())
    )
    sums = documents.groupBy("queue", "section").agg(
        F.sum("n_tokens").alias("n_tokens")
    )

    def tokens_before(window_spec: Window) -> Column:
        return F.sum("n_tokens").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("n_tokens")

    bases = sums.select(
        "queue",
        "section",
        tokens_before(Window.partitionBy("queue").orderBy("section")).alias("base"),
    )
    local_offset = tokens_before(
        Window.partitionBy("queue", "section").orderBy("place", "doc_id", "row")
    )
    with_offsets = documents.join(bases, ["queue", "section"]).withColumn(
        "head", F.col("base") + local_offset
    )
    return with_offsets.select(
        "row", "queue", "head", (F.col("head") + F.col("n_tokens")).alias("tail")
    )


def _allocate_queue_ranges(
    spark: SparkSession, schedule: DeficitRoundRobin, window: int
) -> DataFrame:
    """Compute the token range [`first`, `stop`) each queue contributes to each sequence, and its `offset` there."""
    chunk_size = max(1, _CELLS_AT_ONCE // len(schedule.lengths))

    def allocate_ranges(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                sequence_ids = batch["id"].slice(start, chunk_size).to_numpy()
                first = schedule.sent(sequence_ids * window)
                stop = schedule.sent((sequence_ids + 1) * window)
                token_counts = stop - first
                nonzero = sequence_idx, queue_idx = np.nonzero(token_counts)
                offset = (token_counts.cumsum(axis=1) - token_counts)[nonzero]
                columns = [
                    sequence_ids[sequence_idx],
                    queue_idx,
                    first[nonzero],
                    stop[nonzero],
                    offset,
                ]
                yield pa.record_batch(
                    columns, names=["sequence_id", "queue", "first", "stop", "offset"]
                )

    sequences = spark.range(-(-int(schedule.lengths.sum()) // window))
    return map_batches(
        sequences,
        allocate_ranges,
        "sequence_id long, queue long, first long, stop long, offset long",
    )


def _split_overflow_queue(
    documents: DataFrame,
    allocations: DataFrame,
    overflow_queue: int,
    num_partitions: int,
) -> tuple[DataFrame, DataFrame]:
    """Split `overflow_queue` into one queue per source and return the updated documents and allocations."""
    is_overflow = F.col("queue") == overflow_queue
    overflow_docs = documents.where(is_overflow).drop("queue")
    sizes = (
        overflow_docs.groupBy("source")
        .agg(F.sum("n_tokens").alias("length"))
        .orderBy("source")
    )
    sizes = store_step(
        sizes.withColumn("queue", overflow_queue + F.monotonically_increasing_id())
    )
    overflow_docs = lookup_join(
        overflow_docs, sizes.drop("length"), ["source"], "inner", match_nulls=True
    )
    scheduled = _round_robin_positions(
        _queue_positions(overflow_docs, num_partitions),
        sizes.drop("source"),
        num_partitions,
    )

    positions = F.explode(F.sequence("first", F.col("stop") - 1)).alias("position")
    slots = allocations.where(is_overflow).select("sequence_id", "offset", positions)
    ranges = scheduled.join(slots.hint("merge"), "position").groupBy(
        "sequence_id", "offset", "queue"
    )
    ranges = ranges.agg(
        F.min("token").alias("first"), (F.max("token") + 1).alias("stop")
    )
    length = F.col("stop") - F.col("first")
    offset = (
        F.col("offset")
        + F.sum(length).over(Window.partitionBy("sequence_id").orderBy("queue"))
        - length
    )
    updated_allocations = allocations.where(~is_overflow).unionByName(
        ranges.withColumn("offset", offset)
    )
    return documents.where(~is_overflow).unionByName(overflow_docs), updated_allocations


def _round_robin_positions(
    doc_ranges: DataFrame, sizes: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute the deficit round-robin `position` of each `token` in each `queue`, with quanta proportional to `length`.

    A token is sent in the first round its queue has enough credit, so a sort replaces simulating the rounds.
    """
    max_length = sizes.agg(F.max("length")).first()[0]
    tokens = lookup_join(doc_ranges, sizes, ["queue"], "inner").repartition(
        num_partitions, "row"
    )
    tokens = tokens.withColumn(
        "token", F.explode(F.sequence("head", F.col("tail") - 1))
    )
    tokens = tokens.withColumn(
        "round",
        F.expr(f"(cast(token + 1 as decimal(19)) * {max_length} - 1) div length"),
    )
    sorted_tokens = tokens.repartitionByRange(
        num_partitions, "round", "queue"
    ).sortWithinPartitions("round", "queue")
    id_columns = F.spark_partition_id().alias(
        "section"
    ), F.monotonically_increasing_id().alias("number")
    numbered = store_step(sorted_tokens.select("queue", "token", *id_columns))
    stats = numbered.groupBy("section").agg(
        F.count("*").alias("size"), F.max("number").alias("last")
    )
    shifts = stats.select(
        "section",
        (F.sum("size").over(Window.orderBy("section")) - 1 - F.col("last")).alias(
            "shift"
        ),
    )
    position = (F.col("number") + F.col("shift")).alias("position")
    return numbered.join(F.broadcast(shifts), "section").select(
        "queue", "token", position
    )


def _compute_document_splits(
    doc_ranges: DataFrame, allocations: DataFrame, window: int
) -> DataFrame:
    """Intersect each document's range with its queue's allocations, using a range join with bins of `window` tokens."""

    def explode_bins(df: DataFrame, begin: str, end: str) -> DataFrame:
        return df.withColumn(
            "stretch",
            F.expr(
                f"explode(sequence({begin} div {window}, ({end} - 1) div {window}))"
            ),
        )

    begin = F.greatest("head", "first")
    end = F.least("tail", "stop")
    # Force a sort-merge join: Spark estimates the allocations' size from the sequence id range and may broadcast them.
    overlaps = (
        explode_bins(doc_ranges, "head", "tail")
        .join(
            explode_bins(allocations, "first", "stop").hint("merge"),
            ["queue", "stretch"],
        )
        .where((begin < end) & (begin >= F.col("stretch") * window))
    )
    split = F.struct(
        (begin - F.col("head")).alias("start"),
        (end - begin).alias("length"),
        "sequence_id",
        (F.col("offset") + begin - F.col("first")).alias("offset"),
    )
    return overlaps.groupBy("row").agg(
        F.sort_array(F.collect_list(split)).alias("cuts")
    )


def _split_documents(batches: Batches, dtype: np.dtype) -> Batches:
    for batch in slice_batches(batches, "ids", _SLICE_BYTES):
        splits, doc_indices = batch["cuts"].flatten(), parent_indices(
            list_offsets(batch["cuts"])
        )
        ids, _ = unpack(batch["ids"], dtype)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "source": batch["source"].take(doc_indices),
                "doc_tokens": batch["n_tokens"].take(doc_indices),
                **{field.name: splits.field(field.name) for field in splits.type},
                "ids": pack(
                    ids.astype("<u4"),
                    lengths_to_offsets(splits.field("length").to_numpy()),
                ),
            }
        )
