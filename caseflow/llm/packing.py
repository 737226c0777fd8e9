"""Best-fit packing of documents into training sequences, planned from a histogram of piece lengths.

In best-fit decreasing, pieces of equal length are interchangeable, as are sequences with equal remaining
capacity. The algorithm can therefore run on counts, and the plan size depends on the sequence length rather than
the corpus size. Pieces are then assigned to the planned slots by their rank within each length. The result is
as tight as packing them individually.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from caseflow.llm.arrays import lengths_to_offsets, row_and_element_indices, to_binary
from caseflow.llm.corpus import materialize_table, select_texts
from caseflow.llm.tasks import map_texts
from caseflow.llm.tokenizing import TOKENIZER_BATCH_BYTES, SharedTokenizer
from caseflow.operators.ordering import add_global_row_number
from caseflow.schema import build_schema
from caseflow.sources.tables import from_records

SEQUENCE_TOKENS = 2048


class SlotRange(NamedTuple):
    """Slots for ``n_pieces`` pieces of the same ``length``, starting at rank ``first_rank``.

    Each consecutive sequence from ``first_sequence`` holds ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split. The first piece holds the remainder, and the rest are full.
    An empty text yields one piece containing only ``end_id``. Null or duplicate ids get no special handling.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    chunk_fn = partial(
        _chunk_batch, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(select_texts(docs), chunk_fn, schema, TOKENIZER_BATCH_BYTES)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which must have ``doc_id``, ``piece`` and ``length``.

    Sequence ids are consecutive from 0, and each sequence is filled contiguously from offset 0. Every row gets its
    own slot, including duplicates. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = materialize_table(
        pieces.select(
            F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")
        ),
        "pieces",
    )
    piece_lengths = keyed_pieces.select("row.length", "row.doc_id", "row.piece", "key")
    histogram = dict(piece_lengths.groupBy("length").count().take(capacity + 1))
    plan = plan_slots(histogram, capacity)
    n_shorter_by_length = dict(
        zip(
            sorted(histogram),
            lengths_to_offsets(
                [histogram[length] for length in sorted(histogram)]
            ).tolist(),
        )
    )
    slots = from_records(
        pieces.sparkSession,
        (
            {
                **slot_range._asdict(),
                "n_shorter": n_shorter_by_length[slot_range.length],
            }
            for slot_range in plan
        ),
        build_schema(**dict.fromkeys([*SlotRange._fields, "n_shorter"], LongType())),
    )
    # A range-partitioned global row number avoids skew: even the most common length is spread over many tasks.
    numbered = add_global_row_number(piece_lengths, piece_lengths.columns, "number")
    rank = F.col("number") - 1 - F.col("n_shorter")
    slot = rank - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    matched = numbered.join(F.broadcast(slots), "length").where(
        (slot >= 0) & (slot < F.col("n_pieces"))
    )
    assignments = matched.select(
        "key",
        (F.col("first_sequence") + F.floor(slot / per_sequence)).alias("sequence_id"),
        (F.col("first_offset") + slot % per_sequence * F.col("length")).alias("offset"),
    )
    return keyed_pieces.join(assignments.hint("merge"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences are grouped into runs with equal remaining capacity. Each length adds at most two runs and fills
    each run at most once.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    # Each run is (remaining capacity, first sequence, sequence count). The last run holds the empty sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            remaining, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(remaining // length, count - rank)
            n_used = min(n_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - remaining,
                )
            )
            rank += n_used * per_sequence
            insort(runs, (remaining - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(runs, (remaining, first_sequence + n_used, n_sequences - n_used))
    return plan


def _chunk_batch(
    batch: pa.RecordBatch, tokenizer: SharedTokenizer, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids, doc_offsets = tokenizer.encoder.encode(batch["text"], end_id)
    n_full, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
    row_indices, piece_indices = row_and_element_indices(n_full + 1)
    lengths = np.where(piece_indices == 0, remainder[row_indices] + 1, capacity)
    piece_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[row_indices],
            "length": lengths,
            "ids": to_binary(ids, piece_offsets),
        }
    )
