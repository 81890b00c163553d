"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a sequence of one long document costs more than one
of many short documents, and the most expensive sequence delays the whole training step. Document
chunks (pieces) are therefore assigned greedily in descending order of cost, each to the lowest-cost
sequence with enough remaining capacity.

Pieces are hash-partitioned into groups of bounded size that are packed independently. Each group is
a representative sample of the corpus, so balancing within groups also balances cost globally.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import doc_key
from touchledger.llm.ragged import Ragged, concat_ranges
from touchledger.llm.tasks import Columns, map_groups, map_text_batches, share
from touchledger.llm.tokenizing import Encoder, append_eos_id

_PIECE_SCHEMA = "doc_id long, text_hash long, start long, doc_tokens long, ids binary"
_PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, cost double, ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of `capacity` tokens, with `end_id` as the EOS token.

    A piece of n tokens costs `linear_cost * n + quadratic_cost * n * n`; for a transformer with
    hidden size h, the ratio of the two coefficients is 6h to 1. If `cut_to_fit` is set, a piece that
    fits in no sequence is split to fill the largest gaps, leaving less than one sequence of padding
    per group. Otherwise it starts a new sequence. Each group covers about `group_bytes` of text.
    """

    capacity: int = 2048
    end_id: int = 1
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (6 * 1024)
    cut_to_fit: bool = True
    group_bytes: int = 2**22

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the training cost of a piece of `length` tokens."""
        return self.linear_cost * length + self.quadratic_cost * length * length


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per piece. Each token is in exactly one piece.

    A piece has a `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, its
    `sequence_id` and `offset` in that sequence, its `cost`, and its token `ids` as little-endian
    32-bit integers. Sequence ids are unique but not consecutive. Null or empty text yields only the
    EOS token. Duplicate rows are packed separately, and ties in cost are broken by document order.
    """
    encoder = Encoder(tokenizer_path)
    dtype = encoder.dtype
    broadcast_encoder = share(docs.sparkSession, encoder)
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0] or 1
    )
    num_groups = math.ceil(total_bytes / settings.group_bytes)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        token_ids = append_eos_id(
            broadcast_encoder.value.encode(batch["text"]), settings.end_id
        )
        piece_counts = -(-token_ids.sizes // settings.capacity)
        row_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
        start = settings.capacity * concat_ranges(0, piece_counts)
        pieces = Ragged(
            token_ids.values,
            np.append(token_ids.offsets[row_idx] + start, len(token_ids.values)),
        )
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "text_hash": batch["text_hash"].take(row_idx),
            "start": start,
            "doc_tokens": token_ids.sizes[row_idx],
            "ids": pieces.to_bytes(),
        }

    def pack_group(group: pa.Table) -> Columns:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
        )
        token_ids = Ragged.from_bytes(group["ids"], dtype)
        assignments = list(balance_sequences(token_ids.sizes.tolist(), settings))
        row_idx, piece_offset, length, seq_idx, seq_offset = np.array(assignments).T
        packed_ids = token_ids.values[
            concat_ranges(token_ids.offsets[row_idx] + piece_offset, length)
        ].astype("<u4")
        return {
            "doc_id": group["doc_id"].take(row_idx),
            "start": group["start"].to_numpy()[row_idx] + piece_offset,
            "length": length,
            "doc_tokens": group["doc_tokens"].take(row_idx),
            "sequence_id": seq_idx * num_groups + group["group"][0].as_py(),
            "offset": seq_offset,
            "cost": settings.cost(length),
            "ids": Ragged.of_sizes(packed_ids, length).to_bytes(),
        }

    texts = docs.select(doc_key(), "text").select("doc.*", "text")
    group_id = F.pmod(F.xxhash64("doc_id", "text_hash", "start"), F.lit(num_groups))
    pieces = map_text_batches(
        texts, tokenize_and_split, _PIECE_SCHEMA, 2**22
    ).withColumn("group", group_id)
    return map_groups(pieces, ["group"], pack_group, _PACKED_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded `ids`, `cost`, and `lengths` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("cost").alias("cost")
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "cost",
        F.col("parts.length").alias("lengths"),
    )


def balance_sequences(
    lengths: Sequence[int], settings: PackingSettings
) -> Iterator[tuple[int, ...]]:
    """Assign pieces to sequences, balancing cost. No piece may exceed the sequence capacity.

    Yields (piece index, offset in piece, length, sequence index, offset in sequence).
    """
    capacity = settings.capacity
    num_sequences = -(-sum(lengths) // capacity)
    piece_heap = sorted(
        (-length, piece_idx, 0) for piece_idx, length in enumerate(lengths)
    )
    # Sequences stay in the waiting heap, least full first, until the current piece fits in them.
    waiting_heap = [(0, 0.0, seq_idx) for seq_idx in range(num_sequences)]
    ready_heap = []
    while piece_heap:
        neg_length, piece_idx, piece_offset = heapq.heappop(piece_heap)
        length = -neg_length
        while waiting_heap and waiting_heap[0][0] + length <= capacity:
            seq_length, cost, seq_idx = heapq.heappop(waiting_heap)
            heapq.heappush(ready_heap, (cost, seq_idx, seq_length))
        if ready_heap:
            cost, seq_idx, seq_length = heapq.heappop(ready_heap)
        elif settings.cut_to_fit:
            seq_length, cost, seq_idx = heapq.heappop(waiting_heap)
            free_space = capacity - seq_length
            heapq.heappush(
                piece_heap, (free_space - length, piece_idx, piece_offset + free_space)
            )
            length = free_space
        else:
            cost, seq_idx, seq_length, num_sequences = (
                0.0,
                num_sequences,
                0,
                num_sequences + 1,
            )
        yield piece_idx, piece_offset, length, seq_idx, seq_length
        heapq.heappush(
            waiting_heap, (seq_length + length, cost + settings.cost(length), seq_idx)
        )
