"""Pack documents into training sequences of several context lengths and group them into load-balanced steps.

Based on Yao et al., "Hierarchical Balance Packing", 2025. Attention cost is quadratic in the length of a piece (a
contiguous span of one document), so batching short documents with long ones creates stragglers. To avoid that:

1. Documents are hash-partitioned into pools of bounded size. Each pool is tokenized and packed by a single task.
2. Each document is split into full windows of the largest *tier* (context length), and the remainder is assigned to
   the smallest tier that fits it.
3. Tiers are packed in descending order, longest piece first. Remaining capacity is filled with the longest pending
   piece that fits, from the same tier or a smaller one. A piece is split only if none fits, so every sequence in a
   pool except the last is exactly full.
4. Across all pools, each tier's sequences are sorted by attention cost, and adjacent ones form a training step.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from tillbeat.llm.corpus import select_id_and_text, read_corpus
from tillbeat.llm.numbering import assign_row_numbers
from tillbeat.llm.sharding import FeistelPermutation
from tillbeat.llm.tasks import release_memory, slice_batches, ship_library
from tillbeat.llm.tokenizing import SharedTokenizer
from tillbeat.llm.words import buffers_to_strings, lengths_to_offsets
from tillbeat.operators.skew import Crowding
from tillbeat.sources.scratch import materialize

_SEQUENCE_SCHEMA = """
    sequence_id bigint, tier bigint, n_tokens bigint, attention_cost bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing configuration. A step holds ``step_tokens`` tokens, so smaller tiers fit more sequences.

    Splits that would produce a piece shorter than ``min_piece`` tokens are avoided where possible.
    """

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    step_tokens: int = 16_384
    min_piece: int = 16
    end_id: int = 1
    pool_bytes: int = 4 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError(f"tiers must be positive and ascending, not {self.tiers}")
        if self.step_tokens < self.tiers[-1]:
            raise ValueError(
                "a step must hold at least one sequence of the largest tier"
            )


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in a document. ``document`` is its index within the pool."""

    length: int
    document: int
    start: int


def plan_sequences(
    doc_lengths: Sequence[int], settings: PackingSettings
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths, yielding the tier and pieces of each sequence."""
    max_length = settings.tiers[-1]
    # Sorting by length also groups the pieces by tier, with the largest tier last.
    pending = sorted(
        Piece(min(max_length, length - start), doc_index, start)
        for doc_index, length in enumerate(doc_lengths)
        for start in range(0, length, max_length)
    )
    while pending:
        pieces = [pending.pop()]
        tier = settings.tiers[bisect_left(settings.tiers, pieces[0].length)]
        remaining = tier - pieces[0].length
        while remaining and pending:
            pieces.append(_take_filler(pending, remaining, settings.min_piece))
            remaining -= pieces[-1].length
        yield tier, pieces


def _take_filler(pending: list[Piece], remaining: int, min_piece: int) -> Piece:
    """Pop an exact fit, else the longest piece that leaves room for another, else split a piece to fit."""

    def count_at_most(length: int) -> int:
        return bisect_right(pending, (length, math.inf))

    n_fitting = count_at_most(remaining)
    if n_fitting and pending[n_fitting - 1].length == remaining:
        return pending.pop(n_fitting - 1)
    if n_with_headroom := count_at_most(remaining - min_piece):
        return pending.pop(n_with_headroom - 1)
    candidate = pending.pop(
        min(count_at_most(remaining + min_piece - 1), len(pending) - 1)
    )
    if candidate.length <= remaining:
        return candidate
    insort(
        pending,
        Piece(
            candidate.length - remaining,
            candidate.document,
            candidate.start + remaining,
        ),
    )
    return candidate._replace(length=remaining)


def pack_sequences(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return a materialized DataFrame of training sequences containing every document token exactly once.

    The columns are ``sequence_id``, ``tier``, ``n_tokens``, ``attention_cost`` (the sum of squared piece lengths),
    ``ids`` (unpadded token IDs as little-endian uint32) and ``pieces``.

    ``end_id`` is appended to each document, so a null or empty text yields only that token. Rows with null or
    duplicate IDs are packed normally, without deduplication. Texts are never truncated, other columns are ignored,
    and empty input yields no sequences. Ties in piece length are broken by ID and text, so the result is independent
    of input partitioning, unless a single hot ID has more than one task's share of the rows.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    # Add a fixed per-row overhead so that pools of very short texts are also bounded.
    total_bytes = (
        docs.agg(F.sum(octet_length("text").cast("bigint") + 64)).first()[0] or 1
    )
    is_hot_key = Crowding.measure(docs, ["doc_id"]).is_crowded(["doc_id"])
    row_hash = xxhash64(
        lit(settings.seed), "doc_id", "text", when(is_hot_key, spark_partition_id())
    )
    pools = docs.withColumn(
        "pool", pmod(row_hash, lit(math.ceil(total_bytes / settings.pool_bytes)))
    ).groupBy("pool")
    pack = partial(_pack_pool, SharedTokenizer.load(spark, tokenizer_path), settings)
    ship_library(spark)
    return materialize(
        pools.applyInArrow(lambda pool: pack(pool), _SEQUENCE_SCHEMA), bulky=True
    )


def _pack_pool(
    tokenizer: SharedTokenizer, settings: PackingSettings, pool: pa.Table
) -> pa.Table:
    release_memory()
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    encoder = tokenizer.encoder()
    encoded = [
        encoder.encode(batch["text"], settings.end_id)
        for batch in slice_batches(pool.to_batches(), "text")
    ]
    documents = [
        document
        for ids, offsets in encoded
        for document in np.split(ids, offsets[1:-1])
    ]
    doc_lengths = np.array([len(document) for document in documents])

    tiers, layouts = zip(*plan_sequences(doc_lengths.tolist(), settings))
    lengths, doc_indices, starts = np.array(
        [piece for pieces in layouts for piece in pieces]
    ).T
    seq_bounds = lengths_to_offsets([len(pieces) for pieces in layouts])
    token_offsets = lengths_to_offsets(lengths)
    offsets_in_seq = token_offsets[:-1] - np.repeat(
        token_offsets[seq_bounds[:-1]], np.diff(seq_bounds)
    )
    piece_structs = pa.StructArray.from_arrays(
        [
            pool["doc_id"].combine_chunks().take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            offsets_in_seq,
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    spans = [
        documents[index][start : start + length]
        for length, index, start in zip(lengths, doc_indices, starts)
    ]
    packed_ids = buffers_to_strings(
        np.concatenate(spans).view(np.uint8),
        4 * token_offsets[seq_bounds],
        pa.large_binary(),
    )
    return pa.table(
        {
            "sequence_id": (pool["pool"][0].as_py() << 32) + np.arange(len(layouts)),
            "tier": np.array(tiers),
            "n_tokens": np.diff(token_offsets[seq_bounds]),
            "attention_cost": np.add.reduceat(lengths**2, seq_bounds[:-1]),
            "ids": packed_ids.cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                seq_bounds.astype(np.int32), piece_structs
            ),
        }
    )


def build_balanced_schedule(
    sequences: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each ``sequence_id`` a training ``step`` and a ``step_slot`` within it, both contiguous from 0.

    Sequences in a step share a tier and have similar attention cost, which balances load across devices. At most one
    step per tier is incomplete. Steps are shuffled to interleave tiers and costs during training.
    """
    tier_counts = dict(sorted(sequences.groupBy("tier").count().collect()))
    batch_sizes = [settings.step_tokens // tier for tier in tier_counts]
    step_counts = [
        math.ceil(count / batch_size)
        for count, batch_size in zip(tier_counts.values(), batch_sizes)
    ]

    def lookup_by_tier(values: Sequence[int]) -> Column:
        arrays = (
            lit(list(items)).cast("array<bigint>") for items in (tier_counts, values)
        )
        return map_from_arrays(*arrays)[col("tier")]

    sort_keys = ["tier", "attention_cost", "sequence_id"]
    numbered_df, _ = assign_row_numbers(
        sequences.select(*sort_keys), [col(name) for name in sort_keys]
    )
    ranked_df = numbered_df.select("row.*", "row_number").withColumns(
        {
            "rank": col("row_number")
            - lookup_by_tier([0, *accumulate(tier_counts.values())][:-1]),
            "width": lookup_by_tier(batch_sizes),
            "first_step": lookup_by_tier([0, *accumulate(step_counts)][:-1]),
        }
    )
    permutation = FeistelPermutation(sum(step_counts), settings.seed)
    step = permutation.column(
        sequences.sparkSession, expr("first_step + rank div width")
    )
    return ranked_df.select(
        "sequence_id", step.alias("step"), expr("rank % width AS step_slot")
    )


def build_piece_report(sequences: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one row per piece with its source span, its packed position and the checksum of its token IDs."""
    token_ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    pieces = sequences.select("sequence_id", "tier", "ids", inline("pieces"))
    checksummed_df = pieces.withColumn("ids_crc32", crc32(token_ids))
    return checksummed_df.join(schedule, "sequence_id").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
        "step_slot",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens and report each piece with its sequence and step."""
    sequences = pack_sequences(
        read_corpus(spark, data_dir, "documents"), tokenizer_path=tokenizer_path
    )
    return build_piece_report(sequences, build_balanced_schedule(sequences))
