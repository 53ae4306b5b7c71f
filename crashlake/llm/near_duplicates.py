"""Near-duplicate documents by a Jaccard join on word n-grams.

Two documents link when their sets of n-grams share at least a given percentage of their union. A link needs a
common n-gram among the first few of both sets in any order that all documents share, so only these prefixes are
joined. The order puts n-grams that are frequent in the corpus last; prefixes then rarely meet by chance.
Length, positional and suffix filters discard most pairs that meet, and each remaining pair is verified
once on the whole sets.

Large groups of copies don't grow pairs with the square of their size. Documents with equal sets are known by a
128-bit digest of the set and only the first of them is joined. Among the documents that share a
prefix n-gram, each is first compared with one leader, the one that has the n-gram earliest (in a group of
edited copies, the least edited). These links make first groups. Documents already in one group need no pair
between them; every other pair that passes the filters is then verified too, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm.arrow_text import SLICE_BYTES, Words, bound_batches, int_lists, mix, text_slices
from crashlake.llm.spread import SENT_KEYS, crowd_size, pick, spread_join
from crashlake.session import freed_shuffles, shared_dir

#: Frequent n-grams that the shared order knows by their count. Any order gives the same links; the bound costs speed alone.
KNOWN_FREQUENT = 200_000
#: A set's members are counted in parts of the hash range for the suffix filter: at least so many parts, a power of two,
#: and enough for 8 members a part on average. With fuller parts, long sets that have little in common would look alike.
LEAST_PARTS, PART_MEMBERS = 32, 8


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct n-grams; fewer words than ``size`` make one together."""
    words = Words(texts, fold=True)
    grams = words.windows(size)
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        yield np.unique(grams[first : max(last - size + 1, first + 1)]) if last > first else grams[:0]


def frequent_shingles(docs: DataFrame, size: int, known: int = KNOWN_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and counts of the n-grams found most often, from all texts.

    N-grams are counted per slice of texts first; those seen once there are not frequent and stay out of the shuffle.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 16 * SLICE_BYTES):
            sets = [s for part in text_slices([batch], "text") for s in shingle_sets(part.column("text"), size)]
            grams, times = np.unique(np.concatenate(sets) if sets else np.empty(0, np.uint64), return_counts=True)
            often = times > 2
            yield pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(times[often])], ["gram", "n"])

    counts = docs.select("text").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "gram").limit(known).toPandas()
    grams, times = top["gram"].to_numpy(dtype=np.int64).view(np.uint64), top["n"].to_numpy(dtype=np.int64)
    order = np.argsort(grams)
    return grams[order], times[order]


def spread_of(members: np.ndarray) -> np.ndarray:
    """How many members of a set fall into each part of the hash range."""
    parts = max(LEAST_PARTS, 1 << (-(-len(members) // PART_MEMBERS) - 1).bit_length())
    return np.bincount((members & np.uint64(parts - 1)).astype(np.int64), minlength=parts)


def common_at_most(left: str, right: str) -> Column:
    """Upper bound of the common members of two sets from their spreads; null if one has over twice the parts of the other."""

    def halved(spread: str, other: str) -> Column:
        half = (F.size(spread) / 2).cast("int")
        folded = F.zip_with(F.slice(spread, 1, half), F.slice(spread, half + 1, half), lambda x, y: x + y)
        return F.when(F.size(spread) > F.size(other), folded).otherwise(F.col(spread))

    a, b = halved(left, right), halved(right, left)
    bound = F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    return F.when(F.greatest(F.size(left), F.size(right)) <= 2 * F.least(F.size(left), F.size(right)), bound)


def profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its set's size and digest, its prefix in the shared order and how its members spread over the hash range."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, size))

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = frequent.value
        for batch in text_slices(batches, "text"):
            sizes, totals, parities, prefixes, spreads = [], [], [], [], []
            for members in shingle_sets(batch.column("text"), size):
                count = len(members)
                rank = np.zeros(count, dtype=np.int64)
                if len(known) and count:
                    place = np.minimum(np.searchsorted(known, members), len(known) - 1)
                    rank = np.where(known[place] == members, times[place], 0)
                prefix = count - -(-percent * count // 100) + 1 if count else 0
                # Ties of the count go by another hash: the sorted members themselves would favour one part of the range.
                mixed = mix(members)
                order = np.lexsort((mixed, rank))[:prefix]
                sizes.append(count)
                totals.append(np.add.reduce(mixed).view(np.int64))
                parities.append(np.bitwise_xor.reduce(members).view(np.int64))
                prefixes.append(members[order].view(np.int64))
                spreads.append(spread_of(members))
            digests = [pa.array(totals, type=pa.int64()), pa.array(parities, type=pa.int64())]
            lists = [int_lists(prefixes, pa.int64()), int_lists(spreads, pa.int32())]
            columns = [batch.column("doc"), pa.array(sizes, type=pa.int32()), *digests, *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "size", "total", "parity", "prefix", "spread"])

    return docs.mapInArrow(profiled, "doc long, size int, total long, parity long, prefix array<long>, spread array<int>")


def needed(left: Column, right: Column, percent: int) -> Column:
    """Least number of common members for two sets of these sizes to link."""
    return F.ceil((percent * (left + right)).cast("double") / (100 + percent) - 1e-9)


def may_link(percent: int) -> Column:
    """Length and positional filters for entries ``a`` and ``b`` of one n-gram (positions from 0)."""
    a, b = F.col("a.size"), F.col("b.size")
    left = F.least(a - F.col("a.position"), b - F.col("b.position"))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (left >= needed(a, b, percent))


def verified(pairs: DataFrame, profile: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) that link: suffix filter first, then the whole sets once a pair."""
    spread = profile.select("doc", "size", "spread")
    near = (
        pairs.join(spread.toDF("a", "a_size", "a_spread"), "a")
        .join(spread.toDF("b", "b_size", "b_spread"), "b")
        .where(F.coalesce(common_at_most("a_spread", "b_spread") >= needed(F.col("a_size"), F.col("b_size"), percent), F.lit(True)))
        .select("a", "b")
        .checkpoint()
    )

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [members.view(np.int64) for members in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), int_lists(sets, pa.int64())], ["doc", "members"])

    wanted = near.select(F.col("a").alias("doc")).union(near.select(F.col("b").alias("doc"))).distinct()
    sets = pick(docs, wanted, ["doc"], "left_semi").mapInArrow(listed, "doc long, members array<long>")
    common = F.size(F.array_intersect("a_members", "b_members"))
    union = F.size("a_members") + F.size("b_members") - common
    return (
        near.join(sets.toDF("a", "a_members"), "a")
        .join(sets.toDF("b", "b_members"), "b")
        .where(100 * common >= percent * union)
        .select("a", "b")
        .distinct()
    )


def with_least(edges: DataFrame, largest: int, most: int) -> DataFrame:
    """Each edge (a, b) with ``m``, the smallest b of its a. ``largest`` is how many edges one a has at most.

    Only if that is more than ``most`` are the edges of one node dealt out, which takes joins and tables sent to every task.
    """
    if largest <= most:
        return edges.withColumn("m", F.min("b").over(Window.partitionBy("a")))
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    return spread_join(edges, least, least, ["a"], most, deal="b")


def components(edges: DataFrame) -> DataFrame:
    """The smallest member of each connected group: (doc, component) for every document on an edge (a, b).

    Alternates between linking each node's larger neighbours, then its smaller ones, to the smallest of them, which ends in
    stars after few rounds however long the chains are. Each round is checkpointed.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nodes = both.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.when(F.col("a") > F.col("b"), F.xxhash64("a", "b"))).alias("x"))
        *now, largest = nodes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.bit_xor("x"), F.coalesce(F.max("n"), F.lit(0))).first()
        if now == before:
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("component"))
        before, most = now, crowd_size(now[0])
        # No node gets more edges by the first step than it had, so ``largest`` holds for the second as well.
        large = with_least(both, largest, most).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        ends = F.explode(F.array("a", "b")).alias("end")
        edges = with_least(large, largest, most).select("m", ends).select(F.col("end").alias("a"), F.col("m").alias("b")).where("a != b").distinct().checkpoint()


def grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each row of (doc, text) with its set's ``size``, and its group: ``by_text`` from the text, else ``by_key`` from others of its key."""
    profile = profiles(docs, size, percent).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rows, places = profile.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("prefix")), F.lit(0))).first()
    digest = ["size", "total", "parity"]
    first = F.min(F.when(F.col("doc").isNotNull(), F.struct("doc", "row"))).alias("first")
    sets = profile.groupBy(*digest).agg(first, F.count(F.lit(1)).alias("n")).checkpoint()
    whole = profile.where("doc IS NOT NULL AND size > 0")
    copied = sets.where("n > 1 AND size > 0")
    copies = spread_join(whole.select("doc", "row", *digest), copied, copied, digest, crowd_size(rows), deal="row").where("row != first.row")
    copies = copies.select("row", "doc", F.col("first.doc").alias("first")).checkpoint()
    distinct = pick(whole, copies.select("row"), ["row"], "left_anti")

    most = crowd_size(places)
    entries = distinct.select("doc", "size", F.posexplode("prefix").alias("position", "gram"))
    shared = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    entries = spread_join(entries, shared, shared, ["gram"], most, deal="doc").checkpoint()
    counts = entries.where(F.col("n") > most).select("gram", "n").distinct()
    entries = entries.drop("n")

    leaders = entries.groupBy("gram").agg(F.min(F.struct("position", "doc", "size")).alias("b"))
    led = spread_join(entries, leaders, counts, ["gram"], most, deal="doc").alias("a").where(F.col("a.doc") != F.col("b.doc"))
    pairs = led.where(may_link(percent)).select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()
    linked = verified(pairs, distinct, docs, size, percent).checkpoint()

    followers = led.select("gram", F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).join(linked, ["a", "b"], "left_semi")
    settled = followers.select("gram", F.col("a").alias("doc")).union(leaders.select("gram", "b.doc"))
    unsettled = entries.join(settled, ["gram", "doc"], "left_anti")
    met = spread_join(
        unsettled.select("gram", "doc", F.struct("doc", "size", "position").alias("a")),
        entries.select("gram", F.struct("doc", "size", "position").alias("b")),
        unsettled.groupBy("gram").agg(F.count(F.lit(1)).alias("n")),
        ["gram"],
        most,
        deal="doc",
    )
    others = met.where((F.col("a.doc") != F.col("b.doc")) & may_link(percent))
    others = others.select(F.greatest("a.doc", "b.doc").alias("a"), F.least("a.doc", "b.doc").alias("b")).distinct()
    tried = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    joined = components(linked)
    apart = (
        others.join(tried, ["a", "b"], "left_anti")
        .join(joined.toDF("a", "a_group"), "a", "left")
        .join(joined.toDF("b", "b_group"), "b", "left")
        .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b"))
        .select("a", "b")
    )
    bridges = verified(apart, distinct, docs, size, percent)

    # Copies get the group of their set at the end. Only keys with several texts tie groups together, so they alone count as edges.
    text_id = F.xxhash64(*digest)
    several = profile.groupBy("doc").agg(F.min(text_id).alias("least"), F.max(text_id).alias("largest")).where("doc IS NOT NULL AND least != largest")
    several = several.select("doc").checkpoint()
    ties = pick(copies, several, ["doc"], "left_semi").select("doc", "first")
    groups = components(joined.toDF("a", "b").union(bridges).union(ties)).checkpoint()

    owner = F.when(F.col("size") > 0, F.coalesce("component", "first.doc")).alias("by_text")
    owners = sets.join(groups.withColumnRenamed("doc", "owner"), F.col("first.doc") == F.col("owner"), "left").where("n > 1 OR component IS NOT NULL")
    owners = owners.select(*digest, "n", owner)
    found = spread_join(profile.select("doc", "row", *digest), owners, owners, digest, crowd_size(rows), deal="row", how="left")
    by_key = several.join(groups, "doc").withColumnRenamed("component", "by_key")
    return found.join(F.broadcast(by_key) if by_key.count() <= SENT_KEYS else by_key, "doc", "left")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of ``size`` words in a row link, directly or over others, at ``percent`` or more.

    Returns the key, ``n_shingles`` (size of the set) and ``component_id`` (smallest key of the group). A-Z count as a-z. A
    text with fewer words is one n-gram; a null text, or one without a word, has an empty set and links with nothing. Keys are
    integers; rows of one key are taken as one document, and a row with a null key is alone, with a null group.
    """
    shared_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    with freed_shuffles(docs.sparkSession):
        found = grouped(docs, size, percent)
    component = F.when(F.col("doc").isNotNull(), F.coalesce("by_text", "by_key", "doc"))
    return found.select(F.col("doc").alias(key), F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"))
