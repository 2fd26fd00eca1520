"""Near copies by exact Jaccard similarity of word shingles.

The join is a prefix filter whose prefixes adapt to each document.  All shingles have one
global order, rare ones first.  If two sets of shingles are similar enough, the first
``l`` shingles they share lie within the first ``size - needed + l`` shingles of both,
whatever ``l`` is.  A document whose plain prefix (``l`` = 1) holds shingles of many other
documents therefore takes a longer prefix and asks for more shared shingles before a pair
is verified; one with rare shingles keeps the short prefix.

Groups of documents that resemble each other are not compared pair by pair: documents
with the same words are one node, nodes are first compared with one centre per shingle,
and what is linked by then is compared only with nodes outside its own component.  There, two
nodes meet only at a shingle that can be the first they share: all that precede it lie in one
of the two sets alone, so it stands early in both.  No link between components is missed, so
components are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.llm.bit_table import bit_table, marked
from rfmlens.llm.components import components
from rfmlens.llm.words import row_blocks, row_sets, shingle_hashes, word_hashes
from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.plans.storage import ensure_checkpoint_dir, shuffles_freed

#: Slots of the table of frequent shingles, one byte each, and bytes of text whose shingles are counted together.
COUNT_SLOTS, COUNTED_BYTES = 1 << 23, 2_000_000
#: Most shared shingles that a prefix may ask for, and the cost of verifying a pair next to reading a posting.
MOST_SHARED = 4
VERIFY_COST = 20
#: Place in the global order of shingles that are not counted: after those in up to 15 documents.
UNCOUNTED = 4


def near_copy_components(
    docs: DataFrame, width: int = 3, percent: int = 90, most_shared: int = MOST_SHARED
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links reach.

    Two rows are linked when their sets of ``width``-word shingles, A-Z read as a-z, have a
    Jaccard similarity of at least ``percent`` / 100.  A text with fewer words is one
    shingle.  Rows without words are linked with nothing and keep their own id, null texts
    included.  Repeated rows and ids are rows of one component each; a null ``doc_id`` is
    never the smallest unless its component has no other.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with shuffles_freed(docs.sparkSession):
        signed, named = _named_nodes(docs.select("doc_id", "text"), width, percent, most_shared)
    found = signed.join(named, "node", "left").select(
        "doc_id", "n_shingles", "node", F.coalesce("component", "node").alias("component")
    )
    smallest = found.filter("node is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )


def document_components(spark, tables_dir: str) -> DataFrame:
    """Near-copy components of all documents: three-word shingles, similarity 0.9."""
    return near_copy_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one of each component of near copies.

    Rows are known by a hash of id and text, and the one with the smallest stays.  Rows that
    are repeated in full have one hash and stay or go together; remove exact copies first.
    """
    key = F.xxhash64("doc_id", "text")
    found = near_copy_components(docs.select(key.alias("doc_id"), "text"), width, percent)
    others = found.filter("doc_id <> component_id").select(F.col("doc_id").alias("key")).checkpoint()
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return rows.join(bounded_broadcast(others), "key", "left_anti").select("row.*")


def _named_nodes(docs: DataFrame, width: int, percent: int, most_shared: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with the node of their words, and the component of each linked node."""
    signed = docs.mapInArrow(
        _signatures(_frequent_shingles(docs, width, percent), width, percent, most_shared),
        "doc_id long, node long, n_shingles long, level int, last long, prefix array<long>",
    ).checkpoint()
    known = signed.filter("node is not null").drop("doc_id")
    repeated = bit_table(known.groupBy(F.col("node").alias("hash")).count().filter("count > 1"))
    # Only the prefixes of repeated nodes travel to be made one.
    nodes = known.mapInArrow(_marked_nodes(repeated, False), known.schema).union(
        known.mapInArrow(_marked_nodes(repeated), known.schema).dropDuplicates(["node"])
    )
    shared = nodes.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count().filter("count > 1")
    shared = shared.select("shingle").checkpoint()
    facts = F.struct("n_shingles", "level", "last", "length").alias("facts")
    of_node = Window.partitionBy("node")
    postings = (
        nodes.mapInArrow(
            _postings(bit_table(shared.withColumnRenamed("shingle", "hash"))),
            "node long, n_shingles long, level int, last long, length int, place int, shingle long",
        )
        .select("node", facts, "place", "shingle")
        .join(shared, "shingle")
        # Shingles that no other prefix holds: those before this one, and all.
        .withColumn("alone", F.col("place") + 1 - F.row_number().over(of_node.orderBy("place")))
        .withColumn("own", F.col("facts.length") - F.count("*").over(of_node))
        .checkpoint()
    )
    centre = F.min(F.struct("own", "node", "facts", "place", "alone")).alias("centre")
    to_centre = (
        postings.join(postings.groupBy("shingle").agg(centre), "shingle")
        .filter("node <> centre.node")
        .filter(_may_be_similar("", "centre.", percent))
        .groupBy(F.col("centre.node").alias("a"), F.col("node").alias("b"))
        .agg(F.count("*").alias("n"), F.max(_least_shared("facts", "centre.facts", percent)).alias("least"))
        .filter("n >= least")
    )
    links = _verified(docs, to_centre.select("a", "b"), width, percent)
    rest = _verified(docs, _pairs_across(postings, nodes, components(links), percent), width, percent)
    return signed, components(links.union(rest))


def _pairs_across(postings: DataFrame, nodes: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different components that share as many prefix shingles as the
    less demanding of the two asks for.

    For every shingle, one side of the join leaves out the component that has most of its
    nodes, so a large group of near copies is read once for each outsider, never squared.
    Of two similar enough nodes, one at least has the first shingle they share very early;
    those that have it later are never paired with each other.
    """
    early = postings.select("node", "shingle", "place", F.col("facts.n_shingles").alias("size")).filter(
        f"100 * (size - place) >= {percent} * size"
    )
    owned = early.join(named, "node", "left").withColumn("component", F.coalesce("component", "node"))
    per_shingle = (
        owned.groupBy("shingle", "component").count()
        .groupBy("shingle")
        .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    late = F.expr(f"{100 + percent} * place > {100 - percent} * size")
    owned = owned.join(per_shingle.drop("n"), "shingle").withColumn("late", late).checkpoint()
    partners = F.explode(F.when(F.col("late"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
    pairs = owned.withColumn("late", partners).alias("x").join(
        owned.filter("component <> main").alias("y"), ["shingle", "late"]
    ).filter(
        f"""x.component <> y.component and (x.component = x.main or x.node < y.node)
        and {100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)
        and {100 + percent} * (x.place + y.place) <= {100 - percent} * (x.size + y.size)"""
    )
    pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct().checkpoint()
    facts = F.struct("n_shingles", "level", "last", F.size("prefix").alias("length"), "prefix")
    met = nodes.mapInArrow(_marked_nodes(_nodes_of(pairs)), nodes.schema)
    both = pairs.join(met.select(F.col("node").alias("a"), facts.alias("x")), "a").join(
        met.select(F.col("node").alias("b"), facts.alias("y")), "b"
    )
    return both.filter(F.size(F.array_intersect("x.prefix", "y.prefix")) >= _least_shared("x", "y", percent)).select("a", "b")


def _may_be_similar(x: str, y: str, percent: int) -> str:
    """Condition that the postings ``x`` and ``y`` of one shingle meet if their sets are
    similar enough.

    ``place`` counts the shingles of a set that precede the shared one, and ``alone`` those
    of them that no other prefix holds.  The two sets have no more of the preceding ones in
    common than the smaller rest, so the others lie in one set only.
    """
    sizes = f"({x}facts.n_shingles + {y}facts.n_shingles)"
    only_x = f"greatest({x}alone, {x}place - {y}place + {y}alone)"
    only_y = f"greatest({y}alone, {y}place - {x}place + {x}alone)"
    return (
        f"{100 + percent} * least({x}facts.n_shingles - {only_x}, {y}facts.n_shingles - {only_y}) >= {percent} * {sizes}"
        f" and {100 + percent} * ({only_x} + {only_y}) <= {100 - percent} * {sizes}"
    )


def _least_shared(x: str, y: str, percent: int) -> Column:
    """How many prefix shingles two similar enough sets share at least.

    Of the prefix that ends first in the global order, every shingle that the other prefix
    lacks is missing from the other set too, and the sizes say how many may be missing.
    """
    first = F.expr(f"if({x}.last <= {y}.last, {x}, {y})")
    overlap = F.expr(f"ceil({percent} * ({x}.n_shingles + {y}.n_shingles) / {100 + percent})")
    return F.greatest(F.expr(f"least({x}.level, {y}.level)"), first["length"] - first["n_shingles"] + overlap)


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole sets are similar enough."""
    pairs = pairs.checkpoint()
    sets = docs.select("text").mapInArrow(_sets(_nodes_of(pairs), width), "node long, shingles array<long>").dropDuplicates(["node"])
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"
    )
    common = F.size(F.array_intersect("left", "right"))
    return both.filter(common * 100 >= (F.size("left") + F.size("right") - common) * percent).select("a", "b").checkpoint()


def _nodes_of(pairs: DataFrame) -> np.ndarray:
    return bit_table(pairs.select(F.explode(F.array("a", "b")).alias("hash")))


def _marked_nodes(bits: np.ndarray, are_set: bool = True) -> Callable:
    """The nodes whose bit is set, or those whose bit is not."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(bits, batch.column("node").to_numpy()) == are_set))

    return chosen


def _postings(shared: np.ndarray) -> Callable:
    """One row per node and prefix shingle whose bit is set, with its place in the prefix.
    Most shingles occur in one prefix only, and never leave their task."""

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            shingles = prefix.flatten().to_numpy()
            lengths = prefix.value_lengths().to_numpy()
            place = np.arange(len(shingles)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            kept = np.flatnonzero(marked(shared, shingles))
            row = np.repeat(np.arange(len(lengths)), lengths)[kept]
            facts = [batch.column(name).take(pa.array(row)) for name in ("node", "n_shingles", "level", "last")]
            new = [pa.array(lengths[row], pa.int32()), pa.array(place[kept], pa.int32()), pa.array(shingles[kept])]
            yield pa.RecordBatch.from_arrays(
                [*facts, *new], ["node", "n_shingles", "level", "last", "length", "place", "shingle"]
            )

    return posted


def _nodes(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A number for each row that is the same for rows with the same shingles, repeats
    counted."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles * (shingles | np.uint64(1)))])
    return (sums[firsts[1:]] - sums[firsts[:-1]]).view(np.int64)


def _frequent_shingles(docs: DataFrame, width: int, percent: int) -> tuple[int, np.ndarray]:
    """Below which hash shingles are counted, and by slot the logarithm (base 2) of how
    often the most frequent one of the slot occurs.

    Only a fixed part of the shingles is counted in full, 1.5 times as many as a prefix
    holds: the rare ones among them fill almost every prefix.  Others count where they occur
    twice in one block of texts, as those of large groups do.  The table has a fixed size.
    """
    limit = int(2**64 * min(0.99, 0.015 * (100 - percent)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, size=COUNTED_BYTES):
                parts = [shingle_hashes(*word_hashes(part.column("text")), width)[0] for part in row_blocks(block)]
                values, counts = np.unique(np.concatenate(parts), return_counts=True)
                kept = (values < np.uint64(limit)) | (counts > 1)
                yield pa.RecordBatch.from_arrays([pa.array(values[kept].view(np.int64)), pa.array(counts[kept])], ["shingle", "n"])

    slots = (
        docs.select("text").mapInArrow(counted, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n")).filter("n > 1")
        .groupBy(F.pmod("shingle", F.lit(COUNT_SLOTS)).cast("int").alias("slot"))
        .agg(F.max(F.floor(F.log2("n"))).cast("byte").alias("level"))
        .toArrow()
    )
    table = np.zeros(COUNT_SLOTS, np.uint8)
    table[slots["slot"].to_numpy()] = slots["level"].to_numpy()
    return limit, table


def _signatures(frequent: tuple[int, np.ndarray], width: int, percent: int, most_shared: int) -> Callable:
    limit, table = frequent

    def prefix_of(shingles: np.ndarray) -> tuple[int, int, np.ndarray]:
        """How many shared shingles the prefix asks for, where it ends in the global order,
        and the prefix."""
        size = len(shingles)
        needed = -(-percent * size // 100)
        place = table[(shingles & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)]
        others = (1 << place.astype(np.int64)) - 1
        rare = (shingles >= np.uint64(limit)) & (place < UNCOUNTED)
        place = np.where(rare, UNCOUNTED, place + (place >= UNCOUNTED))
        others[rare] = 1
        order = np.argsort(place, kind="stable")[: size - needed + most_shared]
        levels = np.arange(1, min(most_shared, needed) + 1)
        reached = np.cumsum(others[order])[size - needed + levels - 1]
        level = int(levels[np.argmin(reached * (1 + VERIFY_COST / levels))])
        order = order[: size - needed + level]
        last = (int(place[order[-1]]) << 58) + (int(shingles[order[-1]]) >> 6)
        return level, last, shingles[order]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch):
                shingles, firsts = shingle_hashes(*word_hashes(block.column("text")), width)
                sizes, levels, lasts, prefixes = [], [], [], []
                for distinct in row_sets(shingles, firsts):
                    sizes.append(len(distinct))
                    level, last, prefix = prefix_of(distinct) if len(distinct) else (0, 0, distinct)
                    levels.append(level)
                    lasts.append(last)
                    prefixes.append(prefix.view(np.int64))
                ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id").cast(pa.int64()),
                        pa.array(_nodes(shingles, firsts), mask=np.array(sizes) == 0),
                        pa.array(sizes, pa.int64()),
                        pa.array(levels, pa.int32()),
                        pa.array(lasts, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes))),
                    ],
                    ["doc_id", "node", "n_shingles", "level", "last", "prefix"],
                )

    return signed


def _sets(wanted: np.ndarray, width: int) -> Callable:
    """Emits the whole sets of nodes whose bit is set.  Other nodes may share a bit; the
    join that follows drops them."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for block in row_blocks(batch):
                shingles, firsts = shingle_hashes(*word_hashes(block.column("text")), width)
                nodes = _nodes(shingles, firsts)
                hit = marked(wanted, nodes) & (np.diff(firsts) > 0)
                rows = [i for i in np.flatnonzero(hit).tolist() if nodes[i] not in seen and not seen.add(nodes[i])]
                found = [np.unique(shingles[firsts[i] : firsts[i + 1]]).view(np.int64) for i in rows]
                if found:
                    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[rows]), lists], ["node", "shingles"])

    return sets
