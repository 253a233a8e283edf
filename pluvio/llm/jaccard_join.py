"""Similarity join of texts on word n-grams, by chosen paths.

A text is the set of its five-word shingles, and its sketch holds the smallest hash of the set under 64 functions. All
sketches start in one bucket. A bucket splits on sampled places of the sketch: texts with the same token there stay
together. Splitting goes on while buckets are large; small ones are compared by brute force. As similar texts may part
on the way, the whole is repeated with other samples until a pair at the threshold is found with the target recall.

Sketches only tell which texts may be similar. Those are gathered in clusters, and within each cluster the whole
shingle sets are compared exactly, in tiles of bounded size. Texts with equal sets are compared once, however many.

Texts of fewer than five words have one shingle, all their words. Null and empty texts, and those without words, are
similar to none. Rows with the same doc_id are one document; if their texts differ, the one with the smallest hash counts.
Long texts are compared as a whole.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import WORD, first_linked, keep, text_of, whole_groups
from pluvio.llm.components import components

FIND_WORDS = re.compile(WORD).findall
PLACES = 64
FACTORS = np.random.default_rng(7).integers(1, 2**63, (2, PLACES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BRANCH = 25  # percent of buckets that split on two places, so that similar texts stay together in one on average

SHARED = 16  # texts of a large cluster that all of its tiles are compared with, about


def shingles(text: str, n: int) -> np.ndarray:
    """The sorted hashes of all runs of n words."""
    words = FIND_WORDS(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = min(n, len(words))
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        runs = (runs ^ hashes[i:len(hashes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def sketch(found: np.ndarray) -> np.ndarray:
    least = np.full(PLACES, 2**32 - 1, np.uint64)
    for i in range(0, len(found), 4096):
        least = np.minimum(least, ((found[i:i + 4096, None] * FACTORS[0] + FACTORS[1]) >> np.uint64(32)).min(axis=0))
    return least.astype(np.uint32).view(np.int32)


def text_id() -> Column:
    return F.xxhash64(text_of())


def sketches(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, text_id (hash of the text that counts), set_id (equal for equal sets, null without words) and sketch."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text_id, text in zip(batch["doc_id"], batch["text_id"], batch["text"]):
                found = shingles(text, n)
                known = len(found) > 0
                out.append((doc_id, text_id, hashlib.blake2b(found.tobytes(), digest_size=16).digest() if known else None,
                            sketch(found) if known else None))
            yield pd.DataFrame(out, columns=["doc_id", "text_id", "set_id", "sketch"])

    found = docs.select("doc_id", text_of().alias("text"), text_id().alias("text_id")).mapInPandas(
        rows, "doc_id long, text_id long, set_id binary, sketch array<int>")
    return found.groupBy("doc_id").agg(F.min(F.struct("text_id", "set_id", "sketch")).alias("f")).select("doc_id", "f.*")


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Repetitions after which a pair of this similarity has met in a bucket of the last level with this probability."""
    meet = 1.0
    for _ in range(depth):
        meet = 1 - (1 - similarity * meet) * (1 - BRANCH / 100 * similarity * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def split(nodes: DataFrame) -> DataFrame:
    """The buckets that (rep, path, sketch) go to from the bucket `path`."""
    def below(salt: int):
        place = F.pmod(F.xxhash64("path", F.lit(salt)), F.lit(PLACES)).cast("int")
        return F.xxhash64("path", place, F.get("sketch", place))

    second = F.pmod(F.xxhash64("path", F.lit(0)), F.lit(100)) < BRANCH
    return nodes.select("rep", F.explode(F.array_compact(F.array(below(1), F.when(second, below(2))))).alias("path"))


def similar_sketches(reps: DataFrame, similarity: float, recall: float, depth: int, bucket: int) -> DataFrame:
    """Links (a, b) that join all texts which may be similar."""
    runs = F.sequence(F.lit(1).cast("long"), F.lit(runs_for(recall, similarity, depth)).cast("long"))
    nodes, small = reps.select("rep", "sketch", F.explode(runs).alias("path")), []
    for level in range(depth):
        nodes = split(nodes)
        sizes = nodes.groupBy("path").agg(F.count("*").alias("n"), F.min("rep").alias("first")).filter("n > 1")
        nodes = keep(nodes.join(sizes, "path"), "buckets")
        small.append(nodes.filter(F.col("n") <= bucket).select("rep", "path"))
        large = nodes.filter(F.col("n") > bucket)
        if large.isEmpty():
            break
        nodes = large.select("rep", "path").join(reps.select("rep", "sketch"), "rep")
    # What is still together in a large bucket shares all sampled tokens.
    dense = large.select(F.col("rep").alias("a"), F.col("first").alias("b"))
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / PLACES)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "path"):
            path, rep, places = rows["path"].to_numpy(), rows["rep"].to_numpy(), np.stack(rows["sketch"].to_numpy())
            pairs = []
            for step in range(1, len(rows)):
                i = np.flatnonzero(path[step:] == path[:-step])
                if not len(i):
                    break
                pairs.append((i[(places[i] == places[i + step]).mean(axis=1) >= least], step))
            a = np.concatenate([i for i, _ in pairs]) if pairs else np.zeros(0, int)
            b = np.concatenate([i + step for i, step in pairs]) if pairs else a
            first = first_linked(len(rows), a, b)
            linked = first != np.arange(len(rows))
            yield pd.DataFrame({"a": rep[linked], "b": rep[first[linked]]})

    rows = small[0]
    for more in small[1:]:
        rows = rows.union(more)
    return (rows.join(reps.select("rep", "sketch"), "rep").repartition("path").sortWithinPartitions("path")
            .mapInPandas(compare, "a long, b long").union(dense))


def overlaps(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, from a table of the elements that at least two sets hold."""
    elements, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count[place] > 1
    row, place = row[shared], (np.cumsum(count > 1) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int((count > 1).sum()), columns):
        a, b = np.searchsorted(place, [lo, lo + columns])
        table = np.zeros((len(sets), min(columns, place[b - 1] - lo + 1)), np.float32)
        table[row[a:b], place[a:b] - lo] = 1
        total += table @ table.T
    return total


def exact_links(docs: DataFrame, placed: DataFrame, similarity: float, n: int) -> DataFrame:
    """Exact comparison within groups.

    `placed` has rep, text_id, copies, own (a tile) and keys (the groups of the text). Rows (rep, first, links) for each
    text and group: how many texts are similar to this one there, and the first text that it is linked to. In a group of
    two tiles, only texts of different tiles are compared.
    """
    texts = docs.select(F.col("doc_id").alias("rep"), text_id().alias("text_id"), "text")
    members = texts.join(placed, ["rep", "text_id"]).dropDuplicates(["rep"])

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch.pop("text").map(lambda t: shingles(t, n).astype(np.uint32).tobytes())
            yield batch.assign(shingles=found)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "key"):
            out = []
            for _, group in rows.groupby("key", sort=False):
                found = [np.frombuffer(s, np.uint32) for s in group["shingles"]]
                size = np.array([len(s) for s in found])
                both = overlaps(found)
                similar = both >= similarity * (size[:, None] + size[None] - both) - 1e-6
                own = group["own"].to_numpy()
                if (own != own[0]).any():  # two tiles: the pairs within each have a group of their own
                    similar &= own[:, None] != own[None]
                np.fill_diagonal(similar, False)
                first = first_linked(len(group), *np.nonzero(similar))
                rep = group["rep"].to_numpy()
                out.append(pd.DataFrame({"rep": rep, "first": rep[first], "links": similar @ group["copies"].to_numpy()}))
            yield pd.concat(out)

    return (members.select("rep", "copies", "own", "keys", "text")
            .mapInPandas(sets_of, "rep long, copies long, own long, keys array<long>, shingles binary")
            .select("rep", "copies", "own", F.explode("keys").alias("key"), "shingles")
            .repartition("key").sortWithinPartitions("key").mapInPandas(compare, "rep long, first long, links long"))


def in_tiles(clusters: DataFrame, tile: int) -> DataFrame:
    """`clusters` with the number of tiles of each, some `tile` texts in size."""
    return clusters.join(clusters.groupBy("cluster").agg(F.ceil(F.count("*") / tile).alias("tiles")), "cluster")


def meetings(own: Column, others: Column) -> list[Column]:
    """A text's tile, and the groups in which it meets the tiles `others` of its cluster."""
    return [own.alias("own"), F.transform(
        others, lambda t: F.xxhash64("cluster", F.least(own, t), F.greatest(own, t))).alias("keys")]


def all_links(docs: DataFrame, clusters: DataFrame, similarity: float, n: int, tile: int) -> DataFrame:
    """Rows of `exact_links` over all pairs within clusters; each pair of tiles is a group."""
    own = F.pmod(F.xxhash64("rep"), F.col("tiles"))
    placed = in_tiles(clusters, tile).select("rep", "text_id", "copies", *meetings(own, F.sequence(F.lit(0), F.col("tiles") - 1)))
    return exact_links(docs, placed, similarity, n)


def joined_texts(docs: DataFrame, clusters: DataFrame, similarity: float, n: int, tile: int) -> DataFrame:
    """node and component of all texts with links, without comparing all pairs of a large cluster.

    Each tile is compared within itself and with a few texts that all tiles of its cluster get. Most texts of a large
    cluster are joined then, and comparing these with each other could join nothing more. Only the others are compared
    with the whole cluster.
    """
    tiled = in_tiles(clusters, tile)
    everywhere = F.pmod(F.xxhash64("rep", F.lit(1)), F.greatest(F.lit(1), F.floor(F.col("tiles") * tile / SHARED))) == 0
    tiles = F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("rep"), F.col("tiles"))))
    placed = tiled.select("rep", "text_id", "copies", F.lit(0).cast("long").alias("own"),
                          F.transform(tiles, lambda t: F.xxhash64("cluster", t)).alias("keys"))

    def links(placed: DataFrame) -> DataFrame:
        return keep(exact_links(docs, placed, similarity, n).select(F.col("rep").alias("a"), F.col("first").alias("b"))
                    .filter("a != b"), "links")

    found = links(placed)
    joined = components(found)
    parts = tiled.filter("tiles > 1").drop("tiles").join(joined, F.col("rep") == F.col("node"), "left").select(
        "rep", "text_id", "copies", "cluster", F.coalesce("component", "rep").alias("part"))
    most = parts.groupBy("cluster", "part").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.max(F.struct("n", "part")).alias("most"), F.sum("n").alias("n")).filter("n > most.n").select(
        "cluster", F.col("most.part").alias("most"), F.ceil((F.col("n") - F.col("most.n")) / tile).alias("few"),
        F.ceil(F.col("most.n") / tile).alias("many"))
    apart, place = F.col("part") != F.col("most"), F.xxhash64("rep")
    own = F.when(apart, F.pmod(place, F.col("few"))).otherwise(F.col("few") + F.pmod(place, F.col("many")))
    others = F.sequence(F.lit(0).cast("long"), F.col("few") - 1 + F.when(apart, F.col("many")).otherwise(0))
    rest = keep(parts.join(most, "cluster").select("rep", "text_id", "copies", *meetings(own, others)), "apart")
    return joined if rest.isEmpty() else components(found.union(links(rest)))


def candidates(docs: DataFrame, similarity: float, n: int, recall: float, depth: int, bucket: int) -> tuple[DataFrame, ...]:
    """Documents (doc_id, set_id), one text for each set (set_id, rep, text_id, copies), and the clusters of these texts."""
    found = keep(sketches(docs, n), "sketches")
    reps = keep(found.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_id", "sketch")).alias("r"), F.count("*").alias("copies"))
        .select("set_id", F.col("r.doc_id").alias("rep"), "r.text_id", "copies", "r.sketch"), "sketches")
    clusters = components(similar_sketches(reps, similarity, recall, depth, bucket))
    return found.select("doc_id", "set_id"), reps.drop("sketch"), clusters.join(reps, F.col("node") == F.col("rep")).select(
        "rep", "text_id", "copies", F.col("component").alias("cluster"))


def similar_documents(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999, depth: int = 4,
                      bucket: int = 200, tile: int = 256) -> DataFrame:
    """doc_id, class_id and n_links of every document.

    n_links counts the other documents whose Jaccard similarity is at least `similarity`; class_id is the smallest id
    among all that are linked to it, directly or over others.
    """
    found, reps, clusters = candidates(docs, similarity, n, recall, depth, bucket)
    exact = keep(all_links(docs, clusters, similarity, n, tile), "links")
    linked = components(exact.select(F.col("rep").alias("a"), F.col("first").alias("b")))
    counts = exact.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = reps.join(counts, "rep", "left").join(linked, F.col("rep") == F.col("node"), "left")
    return found.join(classes, "set_id", "left").select(
        "doc_id", F.coalesce("component", "rep", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))


def one_of_each(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999, depth: int = 4,
                bucket: int = 200, tile: int = 256) -> DataFrame:
    """The documents without near duplicates: of each class, the one with the smallest id stays as it is."""
    found, reps, clusters = candidates(docs, similarity, n, recall, depth, bucket)
    linked = joined_texts(docs, clusters, similarity, n, tile)
    classes = reps.join(linked, F.col("rep") == F.col("node"), "left").select("set_id", F.coalesce("component", "rep").alias("first"))
    others = found.join(classes, "set_id").filter("doc_id != first").select("doc_id")
    rows = docs.select("doc_id", text_id().alias("text_id"), F.struct("*").alias("row")).join(others, "doc_id", "left_anti")
    return rows.groupBy("doc_id").agg(F.min_by("row", "text_id").alias("row")).select("row.*")
