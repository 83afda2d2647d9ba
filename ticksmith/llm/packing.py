"""Pack tokenised documents into fixed-length sequences with minimum bin slack."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F, types as T

from ticksmith.llm.bpe import encode_text, encoding_of, read_ranks
from ticksmith.llm.shared_store import saved

#: Ids that a task holds before it hands its pieces on.
BATCH_IDS = 1 << 20

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>")


def _piece_bounds(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Start and end of each piece: all are full but the first, which may be shorter."""
    first = n_ids % capacity or capacity
    ends = range(first, n_ids + 1, capacity)
    return [(max(0, end - capacity) if end > first else 0, end) for end in ends]


def cut_documents(documents: DataFrame, rank_path: str, capacity: int = 2048,
                  end_id: int = 0) -> DataFrame:
    """Token ids of every whole text, followed by ``end_id``, in pieces of at most ``capacity``.

    Reads doc_id and text of ``documents``; a null text counts as an empty one, and repeated
    rows and null ids are documents of their own. Only documents longer than ``capacity``
    are cut. ``start`` counts a document's ids before the piece, and ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers. The driver reads the rank file
    (about 1 MB), so executors need no copy.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches):
        encoding, rows, held = encoding_of(ranks.value), [], 0

        def handed_on():
            columns = [list(column) for column in zip(*rows)]
            ids = np.frombuffer(b"".join(columns.pop()), "<i4")
            offsets = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [*map(pa.array, columns, types), pa.ListArray.from_arrays(offsets, pa.array(ids))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode_text(encoding, text.as_py() or ""), end_id], "<i4")
                for piece, (start, end) in enumerate(_piece_bounds(len(ids), capacity)):
                    part = ids[start:end].tobytes()
                    rows.append((doc_id.as_py(), piece, start, end - start, zlib.crc32(part), part))
                    held += end - start
                    if held >= BATCH_IDS:
                        yield handed_on()
                        rows, held = [], 0
        if rows:
            yield handed_on()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """The available lengths, with how often each is taken, that fill ``room`` best.

    Bit s of ``reach`` says whether some of the pieces seen so far sum up to s. Long pieces
    come first, so that short ones, which fit anywhere, are left for later bins.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        for _ in range(min(int(counts[length]), room // length)):
            wider = reach | reach << length & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room & 1:
            break
    at, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> at & 1:
            taken[length] = taken.get(length, 0) + 1
            at -= length
    return taken


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Bins as (how many alike, pieces of each length in one), for ``counts[length]`` pieces.

    Each bin starts from the longest piece left and takes the combination that leaves the
    least slack. It is repeated while its pieces last, so the work depends on the number of
    distinct lengths and not on that of pieces.
    """
    counts, bins = counts.copy(), []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            taken = _fullest(counts, capacity - longest)
            counts[longest] += 1
            taken[longest] = taken.get(longest, 0) + 1
            alike = min(int(counts[length]) // n for length, n in taken.items())
            for length, n in taken.items():
                counts[length] -= alike * n
            bins.append((alike, taken))
    return bins


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add ``__part`` and ``__nth``, a piece's number among those of its length in that part."""
    at = pieces.columns.index("length")

    def run(batches):
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            nth = np.empty(batch.num_rows, np.int64)
            for row, length in enumerate(batch.column(at).to_pylist()):
                nth[row] = seen[length] = seen.get(length, -1) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(batch.num_rows, part, np.int64)), pa.array(nth)],
                [*batch.schema.names, "__part", "__nth"])

    return pieces.mapInArrow(run, T.StructType([*pieces.schema.fields, T.StructField("__part", T.LongType()),
                                                T.StructField("__nth", T.LongType())]))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset, each piece's place, to any table with a ``length`` column.

    Lengths lie between 1 and ``capacity``; others raise an error. Pieces of equal length
    are alike, so one row per length suffices to plan all bins on the driver, and each piece
    finds its place from its number among those of its length. Columns of the added names
    are replaced. The pieces are written once to the shared folder.
    """
    rows = saved(_numbered(pieces.drop("sequence_id", "offset")), "pieces")
    parts = rows.groupBy("length", "__part").agg(F.count("*").alias("n"))
    totals = {row["length"]: row["n"] for row in
              parts.groupBy("length").agg(F.sum("n").alias("n")).limit(capacity + 1).collect()}
    if any(length is None or not 0 < length <= capacity for length in totals):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(totals)] = list(totals.values())
    firsts = np.cumsum(counts) - counts
    places, filled, sequence = [], firsts.copy(), 0
    for alike, taken in plan_bins(counts, capacity):
        offset = 0
        for length in sorted(taken, reverse=True):
            places.append((filled[length], taken[length], sequence, offset))
            filled[length] += alike * taken[length]
            offset += taken[length] * length
        sequence += alike
    plan = rows.sparkSession.sparkContext.broadcast(
        np.array(sorted(places), np.int64).reshape(-1, 4).T)
    earlier = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("length", "__part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__start"))
    numbered = rows.join(starts, ["length", "__part"]).select(
        *rows.columns[:-2], (F.col("__start") + F.col("__nth")).alias("__number"))
    at = numbered.columns.index("length")

    def place(batches):
        first, per_bin, sequence, offset = plan.value
        for batch in batches:
            length = batch.column(at).to_numpy().astype(np.int64)
            number = batch.column(batch.num_columns - 1).to_numpy() + firsts[length]
            row = np.searchsorted(first, number, "right") - 1
            nth, within = np.divmod(number - first[row], per_bin[row])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[row] + nth), pa.array(offset[row] + within * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered.mapInArrow(place, T.StructType([
        *numbered.schema.fields[:-1], T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())]))
