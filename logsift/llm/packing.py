"""Packing documents into as few fixed-length training sequences as possible.

How many pieces there are of each length is all that a packing depends on, and that
histogram has at most as many entries as a sequence has tokens, however large the corpus.
The packing is therefore planned on the histogram:

1. A configuration is a set of lengths that fits into one sequence. The linear program
   "fewest configurations that cover all pieces" is solved by multiplicative weights: the
   weight of a length falls as it gets covered, and a knapsack dynamic program finds the
   configuration of most weight.
2. The fractional solution is rounded down to whole sequences.
3. The pieces left over are placed by best fit, whole runs of equal pieces at a time.

The plan says where the k-th piece of each length goes; Spark ranks the pieces within
their length and looks their places up.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.tokens import ID_BYTES, text_encoder
from logsift.operators.ranking import dense_rank_by
from logsift.session import work_dir

ROUNDS = 600
STEP = 0.6
DECAY = 4.0
LONG_FIRST = 1.3
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
FILE_BITS = 33
TIME_BITS = 29
STRETCHES = 32


def stored_order(docs: DataFrame) -> Column:
    """A rising number for the rows of ``docs`` in the order in which they were written.

    Spark reads the files of a table in any order; their names and the places of the rows in
    them still tell. Rows that don't come from files count in the order of their partitions.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    file = F.coalesce(F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).try_cast("long"), F.lit(0))
    return F.shiftleft(file, FILE_BITS) + F.col("_metadata.row_index")


def cut_documents(docs: DataFrame, capacity: int, tokenizer_file: str, end_id: int, keep_order: bool = False) -> DataFrame:
    """Token ids of every text with ``end_id`` behind, cut into pieces of ``capacity`` ids.

    Only the last piece of a document may be shorter. A null text has only the end id.
    ``ids`` are little-endian unsigned 32-bit integers. With ``keep_order`` each piece has the
    ``place`` of its document, by which ``pack`` orders the sequences.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            at = 0
            for flat, counts in encoder.encode(batch.column("text")):
                flat, counts = np.insert(flat, np.cumsum(counts), end_id).astype("<u4"), counts + 1
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, counts[row] - start)
                offsets = pa.array(np.concatenate([[0], np.cumsum(length)]) * ID_BYTES, pa.int32())
                place = [batch.column("place").slice(at, len(counts)).take(pa.array(row))] if keep_order else []
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(counts)).take(pa.array(row)),
                    pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, offsets.buffers()[1], pa.py_buffer(flat)]),
                    *place,
                ], names=["doc_id", "piece", "start", "length", "ids", *(["place"] if place else [])])
                at += len(counts)

    place = [stored_order(docs).alias("place")] if keep_order else []
    return docs.select(F.col("doc_id").cast("long"), "text", *place).mapInArrow(cut, PIECE_SCHEMA + (", place long" if place else ""))


def _heaviest(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack by dynamic programming: how many of each length make the heaviest configuration."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    within = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        value = best[room - lengths[:within[room]]] + weights[:within[room]]
        k = int(value.argmax())
        best[room], chosen[room] = value[k], k
    amounts, room = np.zeros(len(lengths), dtype=np.int64), capacity
    while room >= lengths[0]:
        amounts[chosen[room]] += 1
        room -= int(lengths[chosen[room]])
    return amounts


def configurations(counts: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Whole sequences from the configuration program: lengths, how many of each, how many sequences."""
    lengths = np.flatnonzero(counts)
    left, covered = counts[lengths].astype(np.int64), np.zeros(len(lengths))
    solution: dict[bytes, float] = {}
    for _ in range(ROUNDS if len(lengths) else 0):
        amounts = _heaviest(lengths, lengths ** LONG_FIRST * np.exp(-DECAY * covered), capacity)
        amounts = np.minimum(amounts, counts[lengths])
        used = amounts > 0
        step = max(1.0, STEP * (counts[lengths][used] / amounts[used]).min())
        covered[used] += step * amounts[used] / counts[lengths][used]
        solution[amounts.tobytes()] = solution.get(amounts.tobytes(), 0.0) + step
        if covered.min() >= 1:
            break
    for key, amount in sorted(solution.items(), key=lambda x: (-x[1], x[0])):
        amounts = np.frombuffer(key, dtype=np.int64)
        used = amounts > 0
        n = min(int(amount), int((left[used] // amounts[used]).min()))
        if n:
            left[used] -= n * amounts[used]
            yield lengths[used], amounts[used], n


def plan_packing(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity``.

    One row per run of equal pieces: length, rank of the first piece, pieces, sequence of
    the first piece (the next ones go to the sequences behind it) and offset there.
    """
    runs, ranked, sequences = [], np.zeros(capacity + 1, dtype=np.int64), 0

    def put(length: int, n: int, first: int, offset: int) -> None:
        runs.append((length, ranked[length], n, first, offset))
        ranked[length] += n

    rooms: list[int] = []  # sorted; the free space of open sequences
    open_runs: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, how many)

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_runs:
                bisect.insort(rooms, room)
            open_runs.setdefault(room, []).append((first, n))

    for lengths, amounts, n in configurations(counts, capacity):
        offset = 0
        for length in np.repeat(lengths, amounts):
            put(int(length), n, sequences, offset)
            offset += int(length)
        leave(capacity - offset, sequences, n)
        sequences += n
    for length in range(capacity, 0, -1):
        while (left := int(counts[length] - ranked[length])) > 0:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                n = max(1, left // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            room = rooms[at]
            first, n = open_runs[room].pop()
            if not open_runs[room]:
                del open_runs[room], rooms[at]
            taken = min(n, left)
            put(length, taken, first, capacity - room)
            leave(room - length, first, taken)
            leave(room, first + taken, n - taken)
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def take_turns(runs: np.ndarray) -> np.ndarray:
    """Share out the pieces of each length so that all its runs are filled at the same pace, in STRETCHES steps.

    Pieces that come one after another then lie in sequences of the same time. Places stay the same.
    """
    length, _, n, first, offset = runs.T
    filled = (np.arange(STRETCHES + 1)[:, None] * n + first * 7 % STRETCHES) // STRETCHES  # short runs don't all wait for the end
    steps = np.diff(filled, axis=0)
    parts = np.stack([np.broadcast_to(length, steps.shape), np.zeros_like(steps), steps, first + filled[:-1], np.broadcast_to(offset, steps.shape)], axis=-1)
    parts = parts.reshape(-1, 5)[steps.ravel() > 0]
    parts = parts[np.argsort(parts[:, 0], kind="stable")]
    before = np.cumsum(parts[:, 2]) - parts[:, 2]
    parts[:, 1] = before - before[np.searchsorted(parts[:, 0], parts[:, 0])]
    return parts


class SequenceTimes:
    """When each sequence is due: the mean share of pieces of their own length before its pieces.

    Pieces of a length take their places in order, so between two ends of runs this changes evenly
    from one sequence to the next, and a few numbers for each stretch are enough.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray) -> None:
        length, rank, n, first, _ = runs.T
        size = np.maximum(1, counts[length]).astype(float)
        self.ends, at = np.unique(np.concatenate([first, first + n]), return_inverse=True)
        changes = np.zeros((3, len(self.ends)))
        for line, value in enumerate((np.ones(len(runs)), 1 / size, (rank - first) / size)):
            np.add.at(changes[line], at[:len(runs)], value)
            np.add.at(changes[line], at[len(runs):], -value)
        self.runs, self.slope, self.start = changes.cumsum(axis=1)

    def number(self, sequence: np.ndarray) -> np.ndarray:
        """Numbers that differ between sequences and rise with their times."""
        k = np.searchsorted(self.ends, sequence, side="right") - 1
        time = (self.start[k] + self.slope[k] * sequence) / np.maximum(1, self.runs[k].round())
        return (np.clip(time, 0, 1) * ((1 << TIME_BITS) - 1)).astype(np.int64) << FILE_BITS | sequence


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``capacity``.

    Every row gets a place of its own; places in a sequence are gapless from 0. The input
    is stored once in the shared work folder, because its rows are ranked after their
    lengths are counted. It must have no columns named sequence_id, offset, row or rank. If it
    has a ``place``, that column is taken away and sequences follow its order as closely as their lengths allow.
    """
    spark, path = pieces.sparkSession, work_dir(pieces.sparkSession, "packing")
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.schema(T.StructType([*pieces.schema.fields]).add("row", "long")).parquet(path)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in stored.groupBy("length").count().collect():
        counts[length] = n
    runs = plan_packing(counts, capacity)
    if "place" in pieces.columns:
        runs = take_turns(runs)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    starts = np.cumsum(counts) - counts  # ranks of all lengths on one scale
    run_starts = starts[runs[:, 0]] + runs[:, 1]

    kept = T.StructType([f for f in pieces.schema if f.name != "place"])
    times = SequenceTimes(runs, counts) if "place" in pieces.columns else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = starts[batch.column("length").to_numpy()] + batch.column("rank").to_numpy()
            run = np.searchsorted(run_starts, rank, side="right") - 1
            sequence = runs[run, 3] + rank - run_starts[run]
            batch = batch.select(kept.fieldNames())
            batch = batch.append_column("sequence_id", pa.array(times.number(sequence) if times else sequence))
            yield batch.append_column("offset", pa.array(runs[run, 4]))

    order = ["place", "row"] if times else ["row"]
    ranked = dense_rank_by(stored, order, F.shiftright(order[0], FILE_BITS), ["length"])
    schema = T.StructType([*kept.fields]).add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)
