"""Golomb-coded fingerprint exchange: find the keys that occur more than once in all the data.

The data stays where it is, in *packets*: rows that hold many 64-bit keys in one binary column.
Every packet sorts its keys, cuts them to 48 bits and sends each owner of a key range its part as
a Golomb-Rice code, 3 to 4 bytes a key. An owner merges the codes it gets and answers each packet
with a bitmap: one bit per key, set if another packet sent it too. Keys repeated inside one packet
need no message. The answer may name a key wrongly when two keys agree in 48 bits, so callers
verify; it never misses a repeat. A key held by a third of all rows costs one entry per packet.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

KEY_BITS = 48
KEYS_PER_OWNER = 4_000_000
SLOTS = 1 << 20


def golomb_encode(values: np.ndarray) -> bytes:
    """Code ascending distinct 64-bit integers: the first as it is, then gaps as unary quotients and remainders."""
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values.astype(np.uint64))
    width = max(0, int(np.log2(max(1.0, 0.69 * float(values[-1] - values[0]) / n))))
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + n - 1, np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    planes = [((gaps >> np.uint64(b)) & np.uint64(1)).astype(np.uint8) for b in range(width)]
    head = np.array([values[0], n, width, len(unary)], np.uint64).tobytes()
    return b"".join([head, np.packbits(unary).tobytes(), *(np.packbits(p).tobytes() for p in planes)])


def golomb_decode(blob: bytes) -> np.ndarray:
    """The integers that :func:`golomb_encode` coded."""
    if not blob:
        return np.zeros(0, np.uint64)
    first, *sizes = np.frombuffer(blob, np.uint64, 4)
    n, width, bits = map(int, sizes)
    raw = np.frombuffer(blob, np.uint8, offset=32)
    cut, step = (bits + 7) // 8, (n + 6) // 8
    ends = np.flatnonzero(np.unpackbits(raw[:cut], count=bits))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    for b in range(width):
        plane = np.unpackbits(raw[cut + b * step:cut + (b + 1) * step], count=n - 1)
        gaps |= plane.astype(np.uint64) << np.uint64(b)
    return np.cumsum(np.append(first, gaps), dtype=np.uint64)


def _short(keys: bytes) -> np.ndarray:
    return np.frombuffer(keys, np.uint64) >> np.uint64(64 - KEY_BITS)


def _ranges(distinct: np.ndarray, owners: int) -> np.ndarray:
    """Where each owner's part of a sorted key list starts, and the list's end."""
    starts = [(i << KEY_BITS) // owners for i in range(1, owners)]
    return np.concatenate([[0], np.searchsorted(distinct, np.array(starts, np.uint64)), [len(distinct)]])


def _send(owners: int):
    def send(batches):
        for batch in batches:
            for packet, keys in zip(batch["packet"].to_pylist(), batch["keys"].to_pylist()):
                distinct = np.unique(_short(keys))
                cuts = _ranges(distinct, owners)
                to = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_pydict({
                    "packet": pa.array(np.full(len(to), packet), pa.int64()),
                    "owner": pa.array(to, pa.int32()),
                    "code": pa.array([golomb_encode(distinct[cuts[i]:cuts[i + 1]]) for i in to], pa.binary()),
                })
    return send


def _answer(table: pa.Table) -> pa.Table:
    lists = [golomb_decode(code) for code in table["code"].to_pylist()]
    values = np.concatenate(lists)
    values.sort()
    twice = values[1:][values[1:] == values[:-1]]
    bits = [np.packbits(np.searchsorted(twice, x) < np.searchsorted(twice, x, "right")).tobytes() for x in lists]
    return pa.table({"packet": table["packet"], "owner": table["owner"], "bits": pa.array(bits, pa.binary())})


def _apply(owners: int, names: list[str], finish: Callable[[pa.Table], pa.Table] | None):
    def apply(packets: pa.Table, answers: pa.Table) -> pa.Table:
        bits = dict(zip(answers["owner"].to_pylist(), answers["bits"].to_pylist()))
        masks = []
        for keys in packets["keys"].to_pylist():
            distinct, place, count = np.unique(_short(keys), return_inverse=True, return_counts=True)
            cuts = _ranges(distinct, owners)
            repeated = count > 1
            for owner, raw in bits.items():
                lo, hi = cuts[owner], cuts[owner + 1]
                repeated[lo:hi] |= np.unpackbits(np.frombuffer(raw, np.uint8), count=int(hi - lo)).astype(bool)
            masks.append(np.packbits(repeated[place]).tobytes())
        marked = packets.select(names).append_column("repeated", pa.array(masks, pa.binary()))
        return finish(marked) if finish else marked
    return apply


def mark_repeated(packets: DataFrame, finish: Callable[[pa.Table], pa.Table] | None = None,
                  schema: str | None = None) -> DataFrame:
    """Add ``repeated``, a bitmap over each packet's ``keys``: does the key occur again anywhere?

    ``packets`` is a stored table with a unique ``packet`` (long) and ``keys`` (64-bit integers as
    one binary); other columns pass through. The number of owners follows the number of keys, so an
    owner's share stays near :data:`KEYS_PER_OWNER`. A packet without keys gets an empty bitmap.
    With ``finish``, each packet's marked table is turned into rows of ``schema`` in the same task, so
    that its keys need not leave the worker.
    """
    total = packets.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    owners = max(int(packets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 total // 8 // KEYS_PER_OWNER + 1)
    answers = (packets.select("packet", "keys")
               .mapInArrow(_send(owners), "packet long, owner int, code binary")
               .groupBy("owner").applyInArrow(_answer, "packet long, owner int, bits binary"))
    marked = StructType([*packets.schema.fields, StructField("repeated", BinaryType())])
    return (packets.groupBy("packet").cogroup(answers.groupBy("packet"))
            .applyInArrow(_apply(owners, packets.columns, finish), schema if finish else marked))


def split_possible(rows: DataFrame, key: Column, wanted: DataFrame, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be in ``wanted`` (one column), and the others, which certainly are not.

    Keys are hashed to a fixed number of slots and the occupied slots are broadcast: at most
    ``slots`` integers, whatever the data's size. No row moves. Rows of other keys that share a slot
    are among the possible ones, so the caller's next join or grouping decides about them.
    """
    slot = "_slot"
    taken = F.broadcast(wanted.select(F.pmod(F.xxhash64(wanted.columns[0]), F.lit(slots)).alias(slot)).distinct())
    placed = rows.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(slots)))
    return tuple(placed.join(taken, slot, how).drop(slot) for how in ("left_semi", "left_anti"))


def keep_possible(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The first part of :func:`split_possible`."""
    return split_possible(rows, key, wanted)[0]
