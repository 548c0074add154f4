"""Near-duplicate documents by min-max hashing, confirmed on their full sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.components import components
from tollgate.llm.tables import SMALL_ROWS, map_texts, row_key, without_rows
from tollgate.llm.words import NOT_SPACE, Words, mix, split_words
from tollgate.session import checkpointed
from tollgate.sources.tables import read_table

#: Links need at least this share of the shingles of either document in both, in hundredths.
SIMILARITY = 80
#: Each permutation gives two values, its smallest and its largest hash.
PERMUTATIONS = 60
#: Values per band. Two documents at the threshold share none of the 30 bands once in 7 million times.
BAND = 4
BANDS = 2 * PERMUTATIONS // BAND
#: A pair is followed up if this many of its 120 values agree in four bits; at the threshold, 97 do and fewer than 76 once in 3 million times.
AGREEING = 76
#: Sets of a band's bucket that are compared with each other in one task, about 100 bytes each. Larger buckets are compared part by part.
WIDE = 1024
#: Documents compared in one task. Larger clusters are split, and their parts compared with each other.
BLOCK = 4096
#: Sets of a split cluster that are compared in all its parts, so that the parts' groups join.
SHARED = 8

_DRAW = np.random.default_rng(7)
_FLIPS = _DRAW.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
_FACTORS = _DRAW.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words, hashed and sorted. A shorter text is one run, one without words none."""
    at, hashes = words.windows(size)
    bounds = np.searchsorted(at, words.first)
    out = [np.unique(hashes[b:e]) for b, e in zip(bounds[:-1], bounds[1:])]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            at, hashes = words.windows(n)
            for i, place in zip(short, np.searchsorted(at, words.first[short])):
                out[i] = hashes[place : place + 1]
    return out


def min_max_values(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, the smallest hash under every permutation and then the largest."""
    flat = np.concatenate(sets)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((2 * PERMUTATIONS, len(sets)), dtype=np.uint64)
    for k in range(PERMUTATIONS):
        permuted = (flat ^ _FLIPS[k]) * _FACTORS[k]
        out[k] = np.minimum.reduceat(permuted, begins)
        out[PERMUTATIONS + k] = np.maximum.reduceat(permuted, begins)
    return mix(out).T


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band of two smallest and two largest hashes, all from different permutations."""
    keys = []
    for b in range(BANDS):
        low = [b, b + BANDS]
        high = [PERMUTATIONS + (b + BANDS // 2 + i * BANDS) % PERMUTATIONS for i in range(2)]
        key = np.full(len(values), b, dtype=np.uint64)
        for column in (*low, *high):
            key = mix(key ^ values[:, column]) + np.uint64(b)
        keys.append(key)
    return np.stack(keys, axis=1)


def sketches(values: np.ndarray) -> np.ndarray:
    """Four bits of each value, sixteen to a number."""
    bits = values & np.uint64(15)
    padded = np.zeros((len(values), -(-bits.shape[1] // 16) * 16), dtype=np.uint64)
    padded[:, : bits.shape[1]] = bits
    shifts = np.arange(0, 64, 4, dtype=np.uint64)
    return np.bitwise_or.reduce(padded.reshape(len(values), -1, 16) << shifts, axis=2)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], NOT_SPACE, lower=True):
                sets = shingle_sets(words, size)
                n = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(n)
                # Texts without words are alone in their set.
                which = batch["key"].to_numpy()[words.rows].view(np.uint64).copy()
                bands: list = [None] * len(sets)
                sketch: list = [None] * len(sets)
                if len(full):
                    held = [sets[i] for i in full]
                    which[full] = [np.bitwise_xor.reduce(mix(s)) ^ np.uint64(len(s)) for s in held]
                    values = min_max_values(held)
                    for i, b, k in zip(full, band_keys(values).view(np.int64), sketches(values).view(np.int64)):
                        bands[i], sketch[i] = b, k
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][words.rows],
                        batch["key"][words.rows],
                        pa.array(n),
                        pa.array(which.view(np.int64)),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(sketch, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "row_key", "n_shingles", "set", "bands", "sketch"],
                )

    return run


def _agreeing(a: str, b: str) -> Column:
    """How many of two sketches' four-bit values are equal."""
    words = -(-2 * PERMUTATIONS // 16)
    differing = F.lit(0)
    for i in range(words):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differing = differing + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return F.lit(2 * PERMUTATIONS) - differing


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of a bucket, links between sets with agreeing sketches that join its components.

    Only sets marked ``outside`` are compared, each with all members.
    """
    for batch in batches:
        found: list[tuple[int, int]] = []
        for members in batch["members"]:
            fields = members.values
            which = fields.field("set").to_numpy()
            _, label = np.unique(fields.field("component").to_numpy(), return_inverse=True)
            sketch = fields.field("sketch").flatten().to_numpy().view(np.uint64).reshape(len(which), -1)
            for i in np.flatnonzero(fields.field("outside").to_numpy(zero_copy_only=False)):
                x = sketch ^ sketch[i]
                x |= x >> np.uint64(1)
                x |= x >> np.uint64(2)
                differing = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
                for j in np.flatnonzero((differing <= 2 * PERMUTATIONS - AGREEING) & (label != label[i])):
                    if label[j] != label[i]:
                        found.append((which[i], which[j]))
                        label[label == label[j]] = label[i]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _open_buckets(members: DataFrame) -> DataFrame:
    """Members (``set``, ``component``, ``bucket``) of buckets that still hold several components.

    Adds the bucket's size ``n``, whether a set is ``outside`` its largest component, and how many are (``n_outside``).
    Buckets of up to three sets are left out: the links to their ends are all there are.
    """
    held = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("held"))
    sizes = held.groupBy("bucket").agg(F.sum("held").alias("n"), F.max("held").alias("most"), F.max_by("component", F.struct("held", "component")).alias("main"))
    joined = members.join(sizes.where("n > most and n > 3"), "bucket")
    return joined.select("bucket", "set", "component", "n", (F.col("component") != F.col("main")).alias("outside"), (F.col("n") - F.col("most")).alias("n_outside"))


def _in_parts(members: DataFrame, size: int) -> DataFrame:
    """Members of open buckets with the ``part`` of the bucket they are compared in.

    A bucket of up to ``size`` sets is one part.  A larger one is cut into blocks of members, and its outside sets
    into rounds; each block meets each round in a part of its own, so every outside set is compared with
    every member and no part holds more than about twice ``size``.
    """
    blocks, rounds = F.ceil(F.col("n") / size), F.ceil(F.col("n_outside") / size)

    def part(block: Column, turn: Column, outside: Column) -> Column:
        return F.struct((block * rounds + turn).alias("part"), outside.alias("outside"))

    place = F.xxhash64("set", F.lit("part"))
    as_member = F.transform(F.sequence(F.lit(0).cast("long"), rounds - 1), lambda turn: part(F.pmod(place, blocks), turn, F.lit(False)))
    as_outside = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda block: part(block, F.pmod(place, rounds), F.lit(True)))
    whole = F.array(part(F.lit(0).cast("long"), F.lit(0).cast("long"), F.col("outside")))
    places = F.when(F.col("n") <= size, whole).when(F.col("outside"), F.concat(as_member, as_outside)).otherwise(as_member)
    return members.withColumn("place", F.explode(places)).select("bucket", "place.part", "set", "component", "sketch", "place.outside")


def likely_clusters(sets: DataFrame) -> DataFrame:
    """Components (``node``, ``component``) of sets that share a band and have agreeing sketches.

    First, in each band's bucket, every set is linked to the two with the smallest and largest number, which joins
    most similar sets with few links.  Buckets whose members are then still apart, such as those
    of many texts from one template, are searched for every link that would join them, whatever their size.
    """
    members = sets.where("bands is not null").select("set", F.explode("bands").alias("band"))
    ends = members.groupBy("band").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high")
    pairs = members.join(ends, "band").select("set", F.explode(F.array("low", "high")).alias("end")).where("set <> end")
    links = pairs.select(F.least("set", "end").alias("a"), F.greatest("set", "end").alias("b")).distinct()
    sketch = sets.select("set", "sketch")
    seen = links.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
    first = components(seen.where(_agreeing("sketch_a", "sketch_b") >= AGREEING).select("a", "b"))

    placed = sets.where("bands is not null").join(first.withColumnRenamed("node", "set"), "set", "left")
    placed = placed.select("set", F.coalesce("component", "set").alias("component"), F.explode("bands").alias("bucket"))
    apart = checkpointed(_open_buckets(placed))
    if apart.isEmpty():
        return first
    parts = _in_parts(apart.join(sketch, "set"), WIDE).groupBy("bucket", "part")
    searched = parts.agg(F.collect_list(F.struct("set", "component", "sketch", "outside")).alias("members")).select("members")
    more = map_texts(searched, _joining_links, "a long, b long")
    return components(first.toDF("a", "b").unionByName(more))


def linked_groups(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """A label per set, equal for sets joined by links; every link that matters is tested.

    One set at a time is compared with all others at once.  Once the sets not yet compared are all in one
    group, nothing can join two groups any more.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    begins = np.concatenate([[0], np.cumsum(size)])
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(number.max() + 1, dtype=np.int32)
    label, waiting = np.arange(n), np.ones(n, dtype=bool)
    while True:
        left = np.flatnonzero(waiting)
        labels, counts = np.unique(label[left], return_counts=True)
        if len(labels) <= 1:
            return label
        # Start with the first set; then take those outside the largest group.
        i = left[0] if len(left) == n else left[np.argmax(label[left] != labels[np.argmax(counts)])]
        waiting[i] = False
        own = number[begins[i] : begins[i + 1]]
        held[own] = 1
        both = np.add.reduceat(held[number], begins[:-1])
        held[own] = 0
        linked = 100 * both >= similarity * (size + size[i] - both)
        linked[i] = True
        joined = np.unique(label[linked])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]


def _confirmed(size: int, similarity: int):
    def run(table: pa.Table) -> pa.Table:
        sets = [s for words in split_words(table["text"].combine_chunks(), NOT_SPACE, lower=True) for s in shingle_sets(words, size)]
        which = table["set"].to_numpy()
        label = linked_groups(sets, similarity)
        return pa.table({"a": which, "b": which[label]})

    return run


def _blocks(number: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.col(number), F.lit("block")), blocks)


def _compared(rows: DataFrame, keys: list[str], size: int, similarity: int) -> DataFrame:
    links = rows.groupBy(*keys).applyInArrow(_confirmed(size, similarity), "a long, b long")
    return links.where("a <> b")


def confirmed_links(docs: DataFrame, clusters: DataFrame, size: int, similarity: int, block: int = BLOCK) -> DataFrame:
    """Links between sets of a cluster that are similar by their full sets, enough to join all that belong together.

    ``clusters`` has ``set``, ``cluster`` and ``key``, the row of a document with that set.  A cluster of up to
    ``block`` sets is compared in one task.  A larger one is compared in parts that share a few sets; then the sets outside
    its largest group, usually few, are compared with every part.
    """
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.min_by("set", F.xxhash64("set", F.lit(i))) for i in range(SHARED)]).alias("shared"))
    placed = clusters.join(sizes, "cluster").withColumn("blocks", F.ceil(F.col("n") / block))
    placed = checkpointed(placed.withColumn("block", _blocks("set", F.col("blocks"))))
    few = placed.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    texts = docs.select(row_key("doc_id", "text").alias("key"), "text").join(F.broadcast(placed) if few else placed, "key")
    large = placed.where("blocks > 1").limit(1).count() > 0
    if not large:
        return _compared(texts.select("cluster", "block", "set", "text"), ["cluster", "block"], size, similarity)
    texts = checkpointed(texts)
    everywhere = F.when(F.array_contains("shared", F.col("set")), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    parts = texts.select("cluster", "set", "text", F.explode(everywhere).alias("block"))
    first = checkpointed(_compared(parts, ["cluster", "block"], size, similarity))
    groups = texts.where("blocks > 1").select("cluster", "set").join(components(first).withColumnRenamed("node", "set"), "set", "left")
    groups = groups.select("cluster", "set", F.coalesce("component", "set").alias("component"))
    largest = groups.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = checkpointed(groups.join(largest, "cluster").where("component <> main").select("cluster", "set"))
    chunks = outside.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).alias("chunks"))
    split = texts.join(chunks, "cluster")
    members = split.select("cluster", "block", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "set", "text")
    probes = split.join(outside, ["cluster", "set"]).select(
        "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), _blocks("set", F.col("chunks")).alias("chunk"), "set", "text"
    )
    both = members.unionByName(probes)
    return first.unionByName(_compared(both, ["cluster", "block", "chunk"], size, similarity))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Every document's group of near-duplicates, by chains of links between similar documents.

    Two documents are linked if the distinct runs of ``shingle_words`` words they share are at
    least ``similarity`` hundredths of those in either.  Returns ``doc_id``, ``row_key``, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (whether it is the document's own).

    Documents with equal sets are settled by a hash of the set, so only different sets are compared.  Texts without
    words are linked with nothing.  A null id is the smallest only in a group without others; rows
    that repeat an id and its text are judged alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text")
    schema = "doc_id long, row_key long, n_shingles long, set long, bands array<long>, sketch array<long>"
    signed = checkpointed(map_texts(rows, _signatures(shingle_words), schema))
    sets = signed.groupBy("set").agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("key"))
    bands = signed.join(sets.select("set", "key"), "set").where("row_key = key").select("set", "bands", "sketch").dropDuplicates(["set"])
    found = likely_clusters(checkpointed(bands))
    members = found.select(F.col("node").alias("set"), F.col("component").alias("cluster"))
    members = members.unionByName(found.select(F.col("component").alias("set"), F.col("component").alias("cluster")).distinct())
    clusters = members.join(sets.select("set", "key"), "set")
    joined = components(confirmed_links(docs, clusters, shingle_words, similarity, block))
    grouped = sets.join(joined.withColumnRenamed("node", "set"), "set", "left").select("set", "first_id", F.coalesce("component", "set").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set", "component_id")
    return signed.select("doc_id", "row_key", "n_shingles", "set").join(named, "set").select(
        "doc_id", "row_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest ``doc_id``."""
    return without_rows(docs, near_duplicates(docs).where(~F.col("kept")).select("row_key"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group by pairs of neighbouring words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2).drop("row_key")
