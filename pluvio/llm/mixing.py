"""Mixing sources to target weights, in equal blocks of words.

Documents are dealt by a hash into shards of about a million words. In each shard the sources get whole numbers of
blocks by Sainte-Laguë's method (the highest quotients of votes and odd numbers), where the votes are the words that
the source should give from this shard. The blocks are then cut from the source's documents in a seeded order, which
starts over when all are used.

Null texts have no words and are never taken. A source without words has target 0. Documents without a source form a
source of their own, the last. All steps are DataFrame expressions, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.common import GAP, WORD, keep, text_of, with_text


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """source, source_size and target; one row for each source.

    Sources in code-point order, null last, repeat the weights and share all words by them. No target exceeds `most`
    times the source's words; what is left over goes to the others by weight, until none is above. At the end every
    source below its limit has the same target per weight: the largest of the levels that result when the sources with
    the smallest limits per weight are taken as full, for any number of them.
    """
    everywhere = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(in_order) - 1) % len(weights)]
    given = lambda c: F.sum(c).over(everywhere) - F.coalesce(F.sum(c).over(before), F.lit(0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
            .withColumn("level", (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before),
                                                                                     F.lit(0))) / given("weight"))
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.col("weight") * F.max("level").over(everywhere)))
            .select("source", "source_size", "target"))


def sainte_lague(votes: DataFrame, block: int) -> DataFrame:
    """`votes` (shard, cell, votes) with `blocks`: whole numbers whose sum in a shard is its votes / `block`, rounded.

    Seats that a cell surely gets are counted at once; only the quotients near the last seat are ranked, about three
    for each cell.
    """
    shard = Window.partitionBy("shard")
    seats, cells = F.col("seats"), F.col("cells")
    rows = (votes.filter("votes > 0").withColumn("all", F.sum("votes").over(shard))
            .withColumn("cells", F.count("*").over(shard)).withColumn("seats", F.round(F.col("all") / block)))
    share = F.col("votes") / F.col("all")
    sure = F.greatest(F.lit(0), F.ceil(share * (seats - cells / 2) - 0.5).cast("long") - 1)
    rows = rows.withColumn("sure", sure).withColumn("open", seats - F.sum("sure").over(shard))
    last = F.greatest(F.col("sure"), F.floor(share * (seats + cells / 2) + 0.5).cast("long") + 1)
    ranked = rows.withColumn("k", F.explode(F.sequence("sure", last))).withColumn("place", F.row_number().over(
        shard.orderBy(F.desc(F.col("votes") / (2 * F.col("k") + 1)), "cell", "k")))
    return ranked.groupBy("shard", "cell").agg(
        (F.first("sure") + F.sum((F.col("place") <= F.col("open")).cast("long"))).alias("blocks"))


def mix(docs: DataFrame, seed: int = 1, most: int = 3, block: int = 32, shard_words: int = 1_000_000,
        whole_rows: bool = False) -> DataFrame:
    """doc_id, size, source_size, target and taken (words that the mix takes, repeats counted) for every document.

    With `whole_rows`, also the document itself, as the struct `row`.
    """
    own = [F.struct(*docs.columns).alias("row")] if whole_rows else []
    sizes = keep(docs.select("doc_id", "source", F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"), *own),
                 "mixing")
    own = ["row"] if whole_rows else []
    total = sizes.agg(F.sum("size")).first()[0] or 0
    dealt = sizes.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(total // shard_words + 1)))
    # One row for each source and shard, under a name that is never null.
    cell = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("cell")
    cells = dealt.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    targets = source_targets(sizes, most=most)
    cells = keep(cells.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                 .select(cell, "shard", "cell_size", "source_size", "target", F.when(F.col("source_size") > 0, F.col(
                     "target") * F.col("cell_size") / F.col("source_size")).otherwise(0.0).alias("votes")), "mixing")
    cells = cells.join(sainte_lague(cells.select("shard", "cell", "votes"), block), ["shard", "cell"], "left").select(
        "shard", "cell", "cell_size", "source_size", "target",
        F.least(F.coalesce("blocks", F.lit(0)) * block, most * F.col("cell_size")).alias("words"))
    order = Window.partitionBy("shard", "cell").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    size, rounds = F.col("size"), F.floor(F.col("words") / F.greatest("cell_size", F.lit(1)))
    rest = F.col("words") - rounds * F.col("cell_size") - (F.sum("size").over(order) - size)
    return dealt.select("doc_id", "size", "shard", cell, *own).join(cells, ["shard", "cell"]).select(
        "doc_id", "size", "source_size", "target",
        (rounds * size + F.greatest(F.lit(0), F.least(size, rest))).cast("long").alias("taken"), *own)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: as many whole copies as it takes, and the piece where a block ends within a text."""
    taken = mix(docs, whole_rows=True, **options).filter("taken > 0")
    whole, rest = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    # Pieces of one word each, with the white space before it, so that the words of a piece keep their spacing.
    words = F.split("row.text", rf"(?<={WORD[:-1]})(?={GAP[:-1]})")
    piece = F.array_join(F.slice(words, F.lit(1), rest.cast("int")), "")
    copies = F.concat(F.array_repeat(F.col("row.text"), whole.cast("int")),
                      F.when(rest > 0, F.array(piece)).otherwise(F.array().cast("array<string>")))
    return with_text(taken.select("row", F.explode(copies).alias("piece")), F.col("piece"), docs)
