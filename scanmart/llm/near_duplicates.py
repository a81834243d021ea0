"""Near-duplicate documents: word shingles, SetSketch registers, banding and exact checks.

1. Every document becomes its set of distinct word shingles, of which a sketch is kept. Register
   i is the smallest of the set's exponentially distributed hashes under function i, truncated
   to exponentially spaced steps. Registers of a union are the larger ones of both sketches, and
   two registers are equal with a probability close to the sets' similarity.
2. Documents with equal sets are one class, and only its smallest id goes on.
3. Bands of registers are hashed; documents that share a band meet in a block of bounded size.
   There the similarity of two sketches is estimated by maximum likelihood from how many
   registers are larger, smaller and equal. What could reach the threshold forms clusters.
4. Within a cluster the full sets are compared, again in blocks of bounded size. Only links that
   hold there count. Each block returns which documents belong together, never its pairs.

The number of bands follows from the threshold, so that a pair at the threshold is missed with a
probability below one in a million.

A large band or cluster is dealt over blocks, so no task receives a whole group. First one member visits
all blocks and joins those that are alike, which links most groups of copies as a whole. Only members
that are not yet linked with most of their group then visit all blocks, so that any two members meet or
are linked already. The work thus grows with a group's size, and with its square only where its members
are no copies of one another.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import shared_dir, stored
from scanmart.llm.texts import Texts, chunks, hash_words, map_batches, mix, ranges
from scanmart.operators.graph import connected_components

BAND_ROWS = 5
MISS = 1e-6
BLOCK = 256  # documents of a block; a task compares up to two blocks
BASE = 1.001  # ratio of neighbouring register steps
STEPS = (1 << 16) - 2
RATE = 20.0


def band_count(threshold: float) -> int:
    """Bands needed to miss a pair at the threshold with probability MISS."""
    return math.ceil(math.log(MISS) / math.log1p(-threshold**BAND_ROWS))


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z.

    A text with fewer words than a shingle has its whole word sequence as one; a text without
    words has none.
    """
    words = hash_words(texts, fold_case=True)
    sets, end = [], 0
    for count in words.per_text.tolist():
        begin, end = end, end + count
        own, width = words.hashes[begin:end], min(size, count)
        if not count:
            sets.append(own)
            continue
        total = np.full(count - width + 1, width, dtype=np.uint64)
        for i in range(width):
            total = mix(total + own[i: count - width + 1 + i])
        sets.append(np.unique(total))
    return sets


def registers(shingles: np.ndarray, count: int) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes (all 0 for an empty set)."""
    factors = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[i: i + 512, None] * factors).min(axis=0), out=least)
    if not len(shingles):
        return np.zeros(count, dtype=np.uint16)
    smallest = -np.log1p(-np.minimum(least / 2.0**64, 1 - 2.0**-53)) / RATE
    steps = np.floor(1 - np.log(np.maximum(smallest, 1e-300)) / math.log(BASE))
    return np.clip(steps, 0, STEPS + 1).astype(np.uint16)


def likeliest_similarity(sizes: tuple[np.ndarray, np.ndarray], larger: np.ndarray, smaller: np.ndarray, count: int) -> np.ndarray:
    """Jaccard similarity of greatest likelihood, from set sizes and unequal registers.

    With the sets' shares u and v of their summed size, the first register is larger with
    probability p(u - vJ) and smaller with p(v - uJ), where p(x) = -log_b(1 - x (b - 1) / b).
    """
    u = sizes[0] / (sizes[0] + sizes[1])
    v = 1 - u
    grid = np.linspace(0, 1, 101)[:, None] * np.minimum(u / v, v / u)
    chance = lambda x: np.maximum(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE), 1e-9)
    up, down = chance(u - v * grid), chance(v - u * grid)
    likelihood = larger * np.log(up) + smaller * np.log(down) + (count - larger - smaller) * np.log(np.maximum(1 - up - down, 1e-9))
    return np.take_along_axis(grid, likelihood.argmax(axis=0)[None], axis=0)[0]


class Clusters:
    """Documents of one block that belong together, by a label for each."""

    def __init__(self, table: pa.Table):
        self.ids = table["doc_id"].to_numpy()
        self.block = np.uint64(table["block"][0].as_py() & 0xFFFFFFFFFFFFFFFF)
        self.labels = np.arange(len(self.ids))
        visits = table["visits"].to_numpy(zero_copy_only=False)
        self.at_home = len(visits) - int(visits.sum())  # members of the block come before its visitors

    def unlinked(self, i: int) -> np.ndarray:
        """Documents after the i-th that are not linked with it yet."""
        return i + 1 + np.flatnonzero(self.labels[i + 1:] != self.labels[i])

    def link(self, i: int, others: np.ndarray) -> None:
        if len(others):
            joined = np.unique(np.append(self.labels[others], self.labels[i]))
            self.labels[np.isin(self.labels, joined)] = joined[0]

    def members(self) -> pa.RecordBatch:
        """(group, node) of every document that has a partner; groups of different blocks have their own names."""
        linked = np.bincount(self.labels, minlength=len(self.ids))[self.labels] > 1
        groups = mix(self.block + self.labels[linked].astype(np.uint64)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(groups), pa.array(self.ids[linked])], names=["group", "node"])


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each block, from batches sorted by column ``block``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        if held and held[-1].column("block")[-1].as_py() != block[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(block):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def deal_blocks(members: DataFrame, visits: Column) -> DataFrame:
    """Give every member (group, doc_id) its blocks (columns block and visits).

    members and visitors are the numbers of both in the member's group. A group is cut by a hash of the id.
    Each member stays in its cut, and visitors also go to all others. If there are too many visitors for
    one block, a cut has several, each with all its members and a part of the visitors.
    """
    cuts, parts = F.ceil(F.col("members") / BLOCK), F.ceil(F.col("visitors") / BLOCK)
    place = lambda cut, part, visit: F.struct(cut.alias("cut"), part.alias("part"), F.lit(visit).alias("visits"))
    home, own = F.col("home"), F.col("own")
    stays = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda part: place(home, part, False))
    goes = F.transform(F.sequence(F.lit(0).cast("long"), cuts - 1), lambda cut: place(cut, own, True))
    dealt = (
        members.withColumn("home", F.pmod(F.xxhash64("doc_id"), cuts)).withColumn("own", F.pmod(F.xxhash64("doc_id", F.lit(1)), parts))
        .select("group", "doc_id", "home", F.explode(F.when(visits & (cuts > 1), F.concat(stays, goes)).otherwise(stays)).alias("place"))
        .where("NOT place.visits OR place.cut <> home")
    )
    return dealt.select("doc_id", F.xxhash64("group", "place.cut", "place.part").alias("block"), "place.visits").distinct()


def _together(rows: DataFrame, compare) -> DataFrame:
    """Run ``compare`` on every block; it returns (group, node) of the documents it links."""

    def run(batches):
        for table in blocks_of(batches):
            if table.num_rows > 1:
                yield compare(table)

    return rows.repartition("block").sortWithinPartitions("block", "visits").mapInArrow(run, "group bigint, node bigint")


def link_members(members: DataFrame, contents: DataFrame, compare) -> DataFrame:
    """Components (node, component) of the links that ``compare`` finds between members of a group.

    Takes the members (group, doc_id) of all groups, and each document's contents by doc_id.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("members"), F.min("doc_id").alias("first")).where("members > 1")
    members = stored(members.join(sizes, "group").withColumn("visitors", F.lit(1)))
    meet = lambda dealt: _together(dealt.join(contents, "doc_id"), compare)
    linked = connected_components(meet(deal_blocks(members, F.col("doc_id") == F.col("first"))))

    large = members.where(F.col("members") > BLOCK).select("group", "doc_id", "members")
    if large.isEmpty():
        return linked
    large = large.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    large = stored(large.withColumn("component", F.coalesce("component", "doc_id")))
    shares = large.groupBy("group", "members", "component").agg(F.count("*").alias("share"))
    rest = shares.groupBy("group", "members").agg(F.max_by("component", "share").alias("most"), F.max("share").alias("share"))
    rest = rest.where("share < members").select("group", "most", (F.col("members") - F.col("share")).alias("visitors"))
    found = stored(meet(deal_blocks(large.join(rest, "group"), F.col("component") != F.col("most"))))
    if found.isEmpty():
        return linked
    labelled = found.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    merged = connected_components(labelled.select("group", F.col("component").alias("node")))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("onward"))
    every = linked.unionByName(labelled.select("node", "component").where("node = component")).distinct()
    return every.join(merged, "component", "left").select("node", F.coalesce("onward", "component").alias("component"))


def sketch_documents(docs: DataFrame, shingle: int, bands: int) -> DataFrame:
    """Sketch every document: doc_id, n_shingles, two set hashes, registers and band hashes."""
    count = bands * BAND_ROWS

    def sketch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batch.column(1)):
            sets = shingle_sets(texts, shingle)
            rows = np.array([registers(s, count) for s in sets])
            keys = np.full((len(rows), bands), np.uint64(0)) + np.arange(bands, dtype=np.uint64)
            for i in range(BAND_ROWS):
                keys = mix(keys * np.uint64(31) + rows[:, i::BAND_ROWS])
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[texts.first: texts.first + len(texts)],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                pa.array([r.tobytes() for r in rows], pa.binary()),
                pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        rows, sketch,
        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary, bands array<bigint>",
    )


def _likely_links(threshold: float, count: int):
    """Cluster a block's sketches whose estimated similarity could reach the threshold.

    The margin below the threshold is five standard deviations of the estimate.
    """
    least = threshold - 5 * math.sqrt(threshold * (1 - threshold) / count)

    def compare(table: pa.Table) -> pa.RecordBatch:
        clusters, sizes = Clusters(table), table["n_shingles"].to_numpy().astype(float)
        own = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype=np.uint16).reshape(len(sizes), count)
        for i in range(clusters.at_home):
            near = clusters.unlinked(i)
            near = near[np.minimum(sizes[near], sizes[i]) >= threshold * np.maximum(sizes[near], sizes[i])]
            near = near[(own[near] == own[i]).sum(axis=1) >= 0.9 * least * count]
            if len(near):
                larger, smaller = (own[i] > own[near]).sum(axis=1), (own[i] < own[near]).sum(axis=1)
                clusters.link(i, near[likeliest_similarity((sizes[i], sizes[near]), larger, smaller, count) >= least])
        return clusters.members()

    return compare


def _true_links(percent: int, shingle: int):
    """Cluster a block's documents whose full sets reach the threshold."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        clusters = Clusters(table)
        sets = [own for texts in chunks(table["text"]) for own in shingle_sets(texts, shingle)]
        sizes = np.array([len(s) for s in sets])
        _, which = np.unique(np.concatenate(sets), return_inverse=True)
        begins, marked = np.cumsum(sizes) - sizes, np.zeros(which.max() + 1, dtype=np.int64)
        for i in range(clusters.at_home):
            others = clusters.unlinked(i)
            others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
            if not len(others):
                continue
            own = which[begins[i]: begins[i] + sizes[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[which[ranges(begins[others], sizes[others])]], np.cumsum(sizes[others]) - sizes[others])
            marked[own] = 0
            clusters.link(i, others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)])
        return clusters.members()

    return compare


def texts_of(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Texts of the documents in clusters.

    ``clusters`` is a stored table, whose size is known: the ids of few documents are sent to the texts, and
    the texts of all others are not shuffled.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").join(clusters.select("doc_id"), "doc_id")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent``.

    Takes (doc_id, text); rows with the same id count as one document. Returns for every row
    doc_id, n_shingles, component_id (the smallest doc_id that links reach, itself included) and
    kept (true for that document). Documents without words, or with a null text, are linked with
    nothing. A row with a null id only joins documents with an equal set; without one, its
    component_id is null and it is kept.
    """
    spark, threshold = docs.sparkSession, percent / 100
    bands = band_count(threshold)
    folder = f"{shared_dir(spark).rstrip('/')}/near-duplicates-{uuid.uuid4().hex}"
    sketch_documents(docs, shingle, bands).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    firsts = classes.select(F.col("first_id").alias("doc_id"))

    banded = sketches.select("doc_id", F.explode("bands").alias("group")).join(firsts, "doc_id")
    registers_of = sketches.select("doc_id", "n_shingles", "registers")
    likely = link_members(banded, registers_of, _likely_links(threshold, bands * BAND_ROWS))

    clusters = stored(likely.select(F.col("node").alias("doc_id"), F.col("component").alias("group")))
    texts_of(docs, clusters).write.parquet(f"{folder}/texts")
    linked = link_members(clusters, spark.read.parquet(f"{folder}/texts"), _true_links(percent, shingle))

    members = classes.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left")
    members = members.select(*same_set, F.coalesce("component", "first_id").alias("component_id"))
    own = F.coalesce("component_id", "doc_id")
    return sketches.select("doc_id", *same_set).join(members, same_set, "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row, with all its columns, of each group of near duplicates.

    Of rows with the same id one stays, and so it is for rows with a null id and equal texts.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key")
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, percent)
    kept = found.where("kept").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key, F.struct(*docs.columns).alias("row"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("row.*")


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle=3, percent=85)
