"""Packing documents into fixed-length training sequences, by sum of squares.

Each piece of a document goes where the sum of squares of the counts of open
sequences per residual gap becomes smallest: this keeps many different gaps
open, so that later pieces find one that they fill.  Pieces are placed from
the longest to the shortest.

A task packs one lot of pieces by itself.  Lots are drawn by hash and all of
about the same size, however large the table is; each leaves a few sequences
unfilled at most.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, text_or_empty
from .tokens import lots_of_texts, worker_encoder

END = b"\0\0\0\0"
SEQUENCES = 500  # filled sequences that travel together


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """The token ids of every whole text, with id 0 as its end, cut into pieces.

    Only documents of more than ``capacity`` ids are cut, into pieces of that
    length; the first one may be shorter.  Columns: row_key (unique for each
    row of ``docs``), doc_id, piece (from 0), start (the document's ids before
    it), length, ids_crc32 and ids.  The row keys follow the tasks, so store the
    result before reading it twice.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encoder, key = worker_encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            for some in lots_of_texts(batch):
                rows, ids = [], []
                for doc, data in zip(some.column(0).to_pylist(),
                                     encoder.encode_all(some.column(1).to_pylist())):
                    data += END
                    n, start = len(data) // 4, 0
                    for piece in range(-(-n // capacity)):
                        size = (n - 1) % capacity + 1 if piece == 0 else capacity
                        part = data[4 * start:4 * (start + size)]
                        rows.append((key, doc, piece, start, size, zlib.crc32(part)))
                        ids.append(part)
                        start += size
                    key += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                ends = np.cumsum([0] + [len(x) // 4 for x in ids])
                columns.append(pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = ("row_key long, doc_id long, piece int, start long, length long, ids_crc32 long, "
              "ids array<int>")
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        cut, schema)


def place_by_sum_of_squares(lengths, capacity: int):
    """Sequence number and offset of each length, placed in the given order.

    Of N(g) sequences with gap g, putting s tokens into one turns N(g) into
    N(g) - 1 and N(g - s) into N(g - s) + 1; the sum of squares changes by
    2 (N(g - s) - N(g) + 1).  Full and empty sequences do not count.
    """
    import numpy as np

    open_at = np.zeros(capacity + 1, dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, s in enumerate(lengths.tolist()):
        change = open_at[:capacity + 1 - s] - open_at[s:] + 1
        change[0] -= 1 + open_at[0]
        change[open_at[s:] == 0] = len(lengths) + 1
        change[capacity - s] = open_at[capacity - s] if s < capacity else 0
        left = int(change.argmin())
        gap = left + s
        if gap == capacity:
            bin_, opened = opened, opened + 1
        else:
            bin_ = waiting[gap].pop()
            open_at[gap] -= 1
        if left:
            waiting[left].append(bin_)
            open_at[left] += 1
        sequence[i], offset[i] = bin_, capacity - gap
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048, lot: int = 50_000) -> DataFrame:
    """``pieces`` (any columns with row_key, piece and length from 1 to
    ``capacity``) with sequence_id and offset.

    Pieces lie in their sequence without gaps, from offset 0.  Equal tables
    give equal sequences.  An empty table gives an empty result.
    """
    lots = -(-max(pieces.count(), 1) // lot)

    def place(table: pa.Table) -> pa.Table:
        import numpy as np

        # The lot is full of equal lengths; the keys make their order definite.
        table = table.sort_by([("length", "descending"), ("row_key", "ascending"),
                               ("piece", "ascending")])
        sequence, offset = place_by_sum_of_squares(table.column("length").to_numpy(), capacity)
        number = (table.column("_lot")[0].as_py() << 32) + sequence
        return (table.drop_columns(["_lot"]).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(offset.astype(np.int64))))

    schema = pieces.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint"
    return (pieces.withColumn("_lot", F.pmod(F.xxhash64("row_key", "piece"), F.lit(lots)))
            .groupBy("_lot").applyInArrow(place, schema))


def packed_sequences(pieces: DataFrame, capacity: int = 2048, lots: int = 1) -> DataFrame:
    """One row for each sequence that ``pieces`` (from ``token_pieces``) fill.

    Columns: sequence_id, ids, and pieces, which says where each document's piece
    lies in it (offset, length, doc_id, piece).  Ids move once, to the task that
    places their lot and writes its sequences; ``lots`` sets how many there are.
    An empty table gives an empty result.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        # The ids are copied twice: into one array, and from there, some sequences at
        # a time, to their places.
        table = pa.Table.from_batches(list(batches)).combine_chunks()
        keys = table.select(["length", "row_key", "piece"])
        order = pc.sort_indices(keys, [("length", "descending"), ("row_key", "ascending"),
                                       ("piece", "ascending")]).to_numpy()
        sequence, offset = place_by_sum_of_squares(keys.column("length").to_numpy()[order], capacity)
        placed = np.lexsort((offset, sequence))
        sequence, offset, order = sequence[placed], offset[placed], order[placed]
        first = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
        starts = np.append(first, len(sequence))
        number = (table.column("_lot")[0].as_py() << 32) + sequence[first].astype(np.int64)
        rows = table.select(["length", "doc_id", "piece", "ids"]).to_batches()[0]
        for at in range(0, len(first), SEQUENCES):
            bounds = starts[at:at + SEQUENCES + 1]
            here = slice(bounds[0], bounds[-1])
            length, doc_id, piece, ids = rows.take(pa.array(order[here])).columns
            ends = np.append(0, length.to_numpy().cumsum()).astype(np.int32)
            bounds = (bounds - bounds[0]).astype(np.int32)
            inside = pa.StructArray.from_arrays([pa.array(offset[here].astype(np.int64)), length, doc_id, piece],
                                                ["offset", "length", "doc_id", "piece"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(number[at:at + SEQUENCES]), pa.ListArray.from_arrays(ends[bounds], ids.flatten()),
                 pa.ListArray.from_arrays(bounds, inside)], ["sequence_id", "ids", "pieces"])

    return (pieces.select("row_key", "doc_id", "piece", "length", "ids",
                          F.pmod(F.xxhash64("row_key", "piece"), F.lit(lots)).alias("_lot"))
            .groupBy("_lot").applyInArrow(fill, "sequence_id long, ids array<int>, pieces array<struct<"
                                          "offset:long,length:long,doc_id:long,piece:int>>"))


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, lot_bytes: int = 48 << 20) -> DataFrame:
    """The training sequences of all whole texts, with their token ids; see
    ``packed_sequences``.  A lot holds about ``lot_bytes`` of text."""
    size = docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0
    return packed_sequences(token_pieces(docs, tokenizer, capacity), capacity, -(-size // lot_bytes) or 1)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its ids, sequence_id and offset; see
    ``token_pieces`` and ``pack_pieces``.  A null or empty text is one piece
    with the end id."""
    pieces = stored(token_pieces(docs, tokenizer, capacity), "token-pieces")
    # Only keys and lengths decide where a piece goes; the ids join afterwards.
    placed = pack_pieces(pieces.select("row_key", "piece", "length"), capacity)
    return pieces.join(placed.drop("length"), ["row_key", "piece"])
