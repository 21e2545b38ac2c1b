"""Shards along a Hilbert curve, so that files cover few values of several columns.

A Hilbert curve visits every cell of a grid and moves to a neighbour at each
step. Rows cut into runs along it lie close together in all dimensions at once,
and a reader that filters by any of them can skip most files.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.operators.sizing import materialize, materialize_small

SHARDS = 40
BITS = 4
ROWS_PER_RUN = 20_000


def _curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """Position and next state for each state and cell of one level of the curve.

    A state is the corner where the curve enters a cube and the axis along which
    it leaves. Inside, it visits the sub-cubes in Gray code order.
    """
    size, mask = 1 << dims, (1 << dims) - 1

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & mask

    def trailing_ones(x: int) -> int:
        return (~x & (x + 1)).bit_length() - 1

    positions, states = [], []
    for state in range(size * dims):
        corner, axis = state % size, state // size
        for cell in range(size):
            position, gray = 0, turn(cell ^ corner, -(axis + 1))
            while gray:
                position, gray = position ^ gray, gray >> 1
            entry = 0 if position == 0 else ((position - 1) & ~1) ^ ((position - 1) & ~1) >> 1
            along = 0 if position == 0 else trailing_ones(position - 1 if position % 2 == 0 else position) % dims
            positions.append(position)
            states.append((corner ^ turn(entry, axis + 1)) + size * ((axis + along + 1) % dims))
    return positions, states


def hilbert_index(dims: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell whose coordinates are below ``2 ** bits``."""
    n = len(dims)
    positions, states = (F.array(*map(F.lit, x)) for x in _curve_steps(n))

    def step(done: Column, level: Column) -> Column:
        cell = sum((F.floor(x / F.pow(F.lit(2), level)).cast("int") % 2) * (1 << i) for i, x in enumerate(dims))
        at = done["state"] * (1 << n) + cell
        return F.struct(
            (done["index"] * (1 << n) + F.get(positions, at)).alias("index"), F.get(states, at).alias("state"))

    levels = F.array(*(F.lit(level) for level in reversed(range(bits))))
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(levels, start, step, lambda done: done["index"])


def _ranks(docs: DataFrame, name: str) -> DataFrame:
    """Each different text of a column and how many rows have a smaller one.

    The texts are dealt out in order; each part counts its own, and a table of
    the parts' sums gives what comes before.
    """
    counts = docs.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("text")).agg(F.count("*").alias("n"))
    dealt = materialize(counts.repartitionByRange("text").withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("part").agg(F.sum("n").alias("in_part")).select(
        "part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("first"))
    smaller = Window.partitionBy("part").orderBy("text").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.join(F.broadcast(parts), "part").select(
        "text", (F.col("first") + F.coalesce(F.sum("n").over(smaller), F.lit(0))).cast("double").alias("rank"))


def _with_numbers(docs: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    """Every dimension as a number in the same order, in ``dim_0`` and so on; of a text, its rank among all."""
    for i, name in enumerate(dims):
        if isinstance(docs.schema[name].dataType, T.StringType):
            ranks = materialize_small(_ranks(docs, name)).toDF(f"text_{i}", f"dim_{i}")
            docs = docs.join(ranks, docs[name] == ranks[f"text_{i}"], "left").drop(f"text_{i}")
        else:
            docs = docs.withColumn(f"dim_{i}", F.col(name).cast("double"))
    return docs


def shard_by_curve(
    docs: DataFrame, dims: tuple[str, ...] = ("lang", "source", "size"), shards: int = SHARDS, bits: int = BITS,
) -> DataFrame:
    """Put documents into ``shards`` runs of equal length along a Hilbert curve over ``dims``.

    ``docs`` needs ``doc_id``, ``text`` and the columns in ``dims``; ``size`` is
    the text's UTF-8 bytes plus 16. Every dimension is cut into ``2 ** bits``
    ranges with about as many rows each; there are at most
    ``2 ** (bits * len(dims))`` cells, so a table of them can be broadcast.

    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32`` (of a
    null text: of the empty one), ``law`` (``rows``: shards differ by one row at
    most), ``shard``, ``slot`` (from 0, without gaps), ``grown_shard`` (null) and
    ``cell``, the position on the curve. Nulls in a dimension come first.
    Repeated rows each get a slot of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.withColumn("size", (F.octet_length(text) + 16).cast("long"))
    own = sized.select("doc_id", "size", F.crc32(text).alias("text_crc32"), *(x for x in dims if x != "size"))
    rows = materialize(_with_numbers(own, dims).select("doc_id", "size", "text_crc32", *(f"dim_{i}" for i in range(len(dims)))))
    cuts = [i / 2**bits for i in range(1, 2**bits)]
    # One row: the number of documents and the limits between the ranges.
    found = rows.agg(F.count("*").alias("n"), *(
        F.percentile_approx(f"dim_{i}", cuts, 10_000).alias(f"cuts_{i}") for i in range(len(dims)))).first()
    if not found["n"]:
        return _shards(rows.withColumns({"cell": F.lit(0).cast("long"), "rank": F.lit(0).cast("long")}), 1, shards)

    def part(i: int) -> Column:
        # A frequent value is several limits at once, so rare ones keep their distance.
        return sum((F.when(F.col(f"dim_{i}") > limit, times).otherwise(0)
                    for limit, times in Counter(found[f"cuts_{i}"] or []).items()), F.lit(0))

    parts = rows.select("doc_id", "size", "text_crc32", *(part(i).alias(f"part_{i}") for i in range(len(dims))))
    placed = materialize(parts.select(
        "doc_id", "size", "text_crc32", hilbert_index([F.col(f"part_{i}") for i in range(len(dims))], bits).alias("cell"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32"), 1).alias("mixed")))
    # A cell may hold any share of the rows, so large ones are cut into runs. A
    # rank is the number of rows in the runs before plus the place in its own.
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / ROWS_PER_RUN).alias("runs"))
    in_runs = placed.join(F.broadcast(cells), "cell").withColumn("run", F.floor(F.col("mixed") / 2.0**63 * F.col("runs")))
    before = Window.orderBy("cell", "run").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(in_runs.groupBy("cell", "run").count().select(
        "cell", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy("cell", "run").orderBy("mixed")
    ranked = in_runs.join(starts, ["cell", "run"]).withColumn("rank", F.col("first") + F.row_number().over(inside) - 1)
    return _shards(ranked, found["n"], shards)


def _shards(ranked: DataFrame, n: int, shards: int) -> DataFrame:
    first = F.expr(f"(shard * {n}L + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", F.expr(f"int((rank * {shards}) div {n})")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("rank") - first).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "cell")
