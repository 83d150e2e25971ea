"""Near-duplicate documents from bottom-k sketches of one hash function.

A document's set holds the hashes of its distinct word shingles. Documents with equal
sets are one node. A node retains its smallest hashes: the ``SKETCH`` smallest of all,
and the ``RETAINED`` smallest of each of ``BUCKETS`` hash ranges. Nodes that retain the
same values in a range meet in that range's inverted list. For a similarity of 0.85 a
pair misses all lists with a probability of about 1e-8 (0.8: 3e-6).

A list is not expanded into pairs. Its most widely shared node, the hub, is compared with
the others, and links found that way merge nodes into components. Two nodes that are still
apart can only be similar if both lie almost inside the hub, or if they share hashes that the
hub lacks; an inverted list of few such hashes (a prefix filter) finds the pairs left to try.
Those that the fewest nodes of the hub's lists have come first, so that what the hub itself has
lost, and most copies still share, makes no long lists.
These are estimated from the smallest values of both sketches together and then confirmed on
the full sets.

Texts without words, and null texts, have an empty set and link with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import apply_decisions, read_documents, text_key
from loanlens.llm.components import connected_components
from loanlens.llm.words import map_pieces, mix, shingle_hashes, split_words
from loanlens.session import store

SKETCH = 64
BUCKETS = 32
RETAINED = 5
#: An estimate from 64 values is off by more than this once in about ten million pairs.
ESTIMATE_MARGIN = 0.25
#: Stands in the lists of hashes for lying almost inside the hub.
INSIDE = 0


def _sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    hashes, starts = shingle_hashes(split_words(batch.column("text")), width)
    return [np.unique(hashes[a:b].view(np.int64)) for a, b in zip(starts, starts[1:])]


def _list_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """One key per hash range in which the set has values: a hash of the smallest ones there.

    Sets of very different sizes cannot be similar, so the keys also hold a size class. The
    classes are as wide as similar sets may differ, and each set enters its own and the next.
    """
    bits = values.view(np.uint64)
    bucket = (bits % np.uint64(BUCKETS)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, bits = bucket[order], bits[order]
    first = np.searchsorted(bucket, bucket)
    few = np.arange(len(bucket)) - first < RETAINED
    present, start = np.unique(bucket[few], return_index=True)
    keys = mix(np.add.reduceat(mix(bits[few]), start) + present.astype(np.uint64))
    size = int(np.log(len(values)) / -np.log(percent / 100) + 1e-9)
    return np.concatenate([mix(keys + np.uint64(s)) for s in (size, size + 1)]).view(np.int64)


def sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``digest`` of the set, ``sketch``, ``list_keys``, ``row``."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _sets(batch, width)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             # the upper half of a hash orders and tells apart these few values just as well
             pa.array([(s[:SKETCH] >> 32).astype(np.int32) for s in sets], pa.list_(pa.int32())),
             pa.array([_list_keys(s, percent) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "digest", "sketch", "list_keys"])

    return (docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key"))
            .mapInArrow(map_pieces(convert), "doc_id long, text_key long, n_shingles long, digest binary, "
                                             "sketch array<int>, list_keys array<long>")
            .withColumn("row", F.monotonically_increasing_id()))


@contextmanager
def runtime_filters(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop rows that find no partner before a join shuffles them, whatever the tables' sizes.

    The Bloom filter that it makes for this has a fixed size, so the usual limits are not needed.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    settings = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1t"}
    before = {key: spark.conf.get(prefix + key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(prefix + key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(prefix + key, value)


def shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node`` and its full ``shingles``, read from the text of one document of each node."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(_sets(batch, width), pa.list_(pa.int64()))], ["node", "shingles"])

    named = docs.select(F.col("doc_id").cast("long").alias("id"), "text", text_key().alias("key"))
    return (named.join(nodes, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
            .select("node", "text").mapInArrow(map_pieces(convert), "node long, shingles array<long>")
            .dropDuplicates(["node"]))


def _both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``pairs`` with the ``value`` of both nodes as ``value_a`` and ``value_b``."""
    return (pairs.join(table.select(F.col("node").alias("a"), F.col(value).alias(f"{value}_a")), "a")
            .join(table.select(F.col("node").alias("b"), F.col(value).alias(f"{value}_b")), "b"))


def _similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def similar_pairs(pairs: DataFrame, small: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets share at least ``percent`` of their union."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    estimate = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)) / F.size(union)
    likely = _both(pairs, small, "sketch").filter(estimate >= percent / 100 - ESTIMATE_MARGIN).select("a", "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (_both(likely, sets, "shingles")
            .filter(_similar(shared, F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document with the smallest ``doc_id`` that links of similar sets reach.

    Columns: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_key``. One row of
    each component is kept, also where ids repeat or are null.
    """
    rows = store(sketches(docs, width, percent), "sketches")
    groups = rows.filter("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"))
    members = store(rows.select("doc_id", "text_key", "n_shingles", "digest", "row")
                    .join(groups, "digest", "left").drop("digest")
                    .withColumn("node", F.coalesce("node", "row")), "members")
    nodes = rows.join(members.filter("node = row").select("row"), "row").withColumnRenamed("row", "node")

    entries = nodes.select("node", F.explode("list_keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    lists = store(entries.join(shared, "key"), "inverted-lists")
    listed = lists.groupBy("node").agg(F.sum("length").alias("reach"))
    suspects = store(nodes.join(listed, "node").select("node", "doc_id", "text_key", "sketch", "reach"), "suspects")
    with runtime_filters(docs.sparkSession):  # most texts are in no list; Spark makes a filter only from a filtered side
        chosen = suspects.filter("reach > 1").select("node", "doc_id", "text_key")
        sets = store(shingle_sets(docs, chosen, width), "shingle-sets")
    small = suspects.select("node", "sketch")

    component = _link_lists(lists.join(suspects.select("node", "reach"), "node"), small, sets, percent)
    joined = members.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = joined.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return (joined.join(lowest, "component")
            .select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                    (F.col("row") == F.col("first.row")).alias("kept"), "text_key"))


def _compare_with_hubs(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``hub``, ``node`` for all that meet in a list; whether they are ``similar``; the node's ``size``, what of it is
    ``shared`` with the hub, and its ``new`` hashes, which the hub lacks."""
    hubs = lists.groupBy("key").agg(F.max_by("node", F.struct("reach", "node")).alias("hub"))
    pairs = lists.join(hubs, "key").filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    size, new = F.size("shingles_a"), F.array_except("shingles_a", "shingles_b")
    shared = size - F.size("new")
    return store(_both(pairs, sets, "shingles").withColumn("new", new).select(
        F.col("a").alias("node"), F.col("b").alias("hub"), _similar(shared, size, F.size("shingles_b"), percent).alias("similar"),
        size.alias("size"), shared.alias("shared"), "new"), "compared")


def _prefixes(placed: DataFrame, percent: int) -> DataFrame:
    """The inverted lists, as ``hub`` and ``entry``, in which nodes of different components can still find each other.

    A node similar to this one shares at least ``percent`` of its hashes. So many of them are not in the hub that one is
    among the first ``n - percent * n + 1``, rarest first, or else the node lies almost inside the hub. ``left`` is how
    many of the hashes that the hub lacks two nodes can share at most if they first meet in this list.
    """
    is_inside = 100 * F.col("shared") >= percent * F.col("size")
    ends = placed.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                     F.min(F.when(is_inside, F.col("size"))).alias("smallest"))
    mixed = placed.join(ends.filter("low < high").select("hub", "smallest"), "hub")
    columns = ["hub", "node", "component", "size", "shared", "apart"]
    rarity = F.count("*").over(Window.partitionBy("hub", "entry"))
    place = F.row_number().over(Window.partitionBy("hub", "node").orderBy("others", "entry"))
    first = (mixed.select(*columns, F.explode("new").alias("entry")).withColumn("others", rarity).withColumn("place", place)
             .filter((F.col("others") > 1) & (F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1))
             .select(*columns, "entry", (F.col("size") - F.col("shared") - F.col("place") + 1).alias("left")))
    # the smallest node inside the hub must fit into what this one shares with the hub
    inside = (mixed.filter(is_inside & _similar(F.col("shared"), F.col("size"), F.col("smallest"), percent))
              .select(*columns, F.lit(INSIDE).cast("long").alias("entry"), F.lit(0).alias("left")))
    entries = store(first.union(inside), "prefixes")
    open_lists = (entries.groupBy("hub", "entry").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .filter("low < high").select("hub", "entry"))
    return store(entries.join(open_lists, ["hub", "entry"]), "entries")


def _link_lists(lists: DataFrame, small: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``component`` after every pair that shares a list is linked, ruled out or already connected."""
    compared = _compare_with_hubs(lists, sets, percent)
    links = compared.filter("similar").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    component = connected_components(links)

    def with_component(table: DataFrame, node: str, name: str) -> DataFrame:
        of = component.select(F.col("node").alias(node), F.col("component").alias(name))
        return table.join(of, node, "left").withColumn(name, F.coalesce(name, node))

    placed = with_component(with_component(compared, "node", "component"), "hub", "hub_component")
    entries = _prefixes(placed.withColumn("apart", F.col("component") != F.col("hub_component")), percent)
    others = entries.select("hub", "entry", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "shared", "left", "apart")])
    most = F.least("shared", "other_shared") + F.least("left", "other_left")
    possible = _similar(most, F.col("size"), F.col("other_size"), percent)
    once = ~F.col("other_apart") | (F.col("node") < F.col("other_node"))
    pairs = store(entries.filter("apart").join(others, ["hub", "entry"]).filter("component <> other_component").filter(once & possible)
                  .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct(), "pairs")
    found = store(similar_pairs(pairs, small, sets, percent), "links")
    return component if found.isEmpty() else connected_components(links.union(found))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates."""
    return apply_decisions(docs, near_duplicates(docs, width, percent))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by at least 85 %."""
    return near_duplicates(read_documents(spark, data_dir), width=3, percent=85).drop("text_key")
