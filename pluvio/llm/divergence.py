"""Quality rules that compare each text's histograms with those of its language.

A document's characters are counted by class, its common words one by one and all its other words together. The same counts over all documents of a
language are the references. A text is dropped if the Jensen-Shannon distance of either histogram to its reference is
too large. To keep short texts from being judged on noise, the histograms count only from a least number of words.
A text without any common word is about 0.37 from a language where these are a quarter of all words, and further where
they are more; the limit lies below that.

Null texts have no words. Documents without a language share a reference. Everything is DataFrame expressions.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import GAP, SPACES, keep, let, text_of

# The most common words of the four languages.
COMMON_WORDS = """
the of and to in is that for it as was with be by on not he this are or his from at which
der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus
de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il
el y los del las con no su al lo como más pero sus ya o
""".split()
SYMBOLS = "[#*$%&|<>]"
CLASSES = {"capital": r"\p{Lu}", "symbol": r"[#*$%&|<>{}\[\]\\^~_=+@/]", "mark": r"[!?\"'()-]"}


def count_of(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def repeated_words(text_words: Column) -> Column:
    """How many words lie in three-word windows that the text holds twice or more.

    Each window becomes one number, its hash in the high bits and its place in the low ones. Sorted, equal windows are
    neighbours; those are compared word by word.
    """
    def windows(x: Column) -> Column:
        found, low = x["words"], x["low"]
        marked = F.transform(F.slice(found, 1, F.size(found) - 2), lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)), low) + i)
        return let(F.sort_array(marked), lambda m: let(F.concat(twins(m, 1, found, low), twins(m, -1, found, low)),
                                                       lambda at: let(F.sort_array(F.array_distinct(at)), covered)))

    def twins(m: Column, step: int, found: Column, low: Column) -> Column:
        """Places of the windows whose neighbour, `step` further on, is equal."""
        at = lambda v: (v - F.call_function("shiftleft", F.call_function("shiftright", v, low), low)).cast("int")
        equal = lambda v, other: (F.call_function("shiftrightunsigned", v.bitwiseXOR(other), low) == 0) & (
            F.slice(found, at(v) + 1, 3) == F.slice(found, at(other) + 1, 3))
        return F.transform(F.filter(m, lambda v, i: equal(v, F.get(m, i + step))), at)

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b).cast("long")

    low = F.length(F.bin(F.size(text_words)))  # bits that hold any place
    return F.when(F.size(text_words) < 3, F.lit(0).cast("long")).otherwise(
        let(F.struct(text_words.alias("words"), low.alias("low")), windows))


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document: the counts of the base rules, and the histograms `classes` and `common`."""
    text, found = F.col("text"), F.col("words")
    codes = {w: chr(33 + i) for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}
    code = F.create_map(*map(F.lit, chain(*codes.items())))
    docs = docs.select("doc_id", "lang", text_of().alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != "")

    def rows(found: Column) -> Column:
        common = F.array_join(F.transform(F.filter(found, lambda w: w.isin(*codes)), lambda w: code[w]), "")
        return F.struct(F.size(found).cast("long").alias("n_words"),
                        F.length(F.array_join(found, "")).cast("long").alias("word_chars"), repeated_words(found).alias("n_repeat_words"),
                        let(common, lambda s: F.array(*[count_of(s, c) for c in codes.values()],
                                                      F.size(found) - F.length(s))).alias("common"))

    counted = docs.select(
        "doc_id", "lang", F.length(text).alias("n_chars"), let(F.filter(F.split(text, GAP), lambda w: w != ""), rows)
        .alias("w"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array(*[F.regexp_count(text, F.lit(p)) for p in CLASSES.values()]).alias("classes"))
    others = F.col("w.word_chars") - F.aggregate("classes", F.lit(0), lambda a, b: a + b)
    return counted.select("doc_id", "lang", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines",
                          "w.n_repeat_words", F.array_append(F.col("classes").cast("array<long>"), others)
                          .alias("classes"), "w.common")


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms of counts; null if either is empty."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    p_total, q_total = total(counts), total(reference)
    return let(F.struct(p_total.alias("p"), q_total.alias("q")), lambda t: F.when((t["p"] > 0) & (t["q"] > 0), F.sqrt(
        F.greatest(F.lit(0.0), total(F.zip_with(counts, reference, lambda a, b: let(
            F.struct((a / t["p"]).alias("a"), (b / t["q"]).alias("b")),
            lambda x: 0.5 * (part(x["a"], (x["a"] + x["b"]) / 2) + part(x["b"], (x["a"] + x["b"]) / 2)))))))))


def references(known: DataFrame) -> DataFrame:
    """of (the language), all_classes and all_common: the sums over `known`."""
    width = {"classes": len(CLASSES) + 1, "common": len(set(COMMON_WORDS)) + 1}
    return known.groupBy(F.col("lang").alias("of")).agg(
        *[F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(f"all_{c}") for c, n in width.items()])


def distances(counts: DataFrame, known: DataFrame, least_words: int) -> DataFrame:
    """`counts` with class_distance and common_distance from the references `known` of the same language."""
    enough = F.col("n_words") >= least_words
    return counts.join(known, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        counts["*"], F.when(enough, divergence(F.col("classes"), F.col("all_classes"))).alias("class_distance"),
        F.when(enough, divergence(F.col("common"), F.col("all_common"))).alias("common_distance"))


def judge(docs: DataFrame, most_class: float = 0.15, most_common: float = 0.35, least_words: int = 50) -> DataFrame:
    """The counts of every document, base_failed, both distances (null for short texts) and kept.

    The references are taken twice: over all documents, then over those near the first references, so that much junk
    in a language doesn't pass for its normal text. A language without texts near its first reference keeps that one.
    """
    counts = keep(text_counts(docs), "divergence")
    first = keep(references(counts), "divergence")
    near = references(distances(counts, first, least_words).filter(F.col("class_distance") <= most_class))
    second = keep(first.alias("f").join(near.alias("n"), F.col("f.of").eqNullSafe(F.col("n.of")), "left").select(
        "f.of", *[F.coalesce(f"n.{c}", f"f.{c}").alias(c) for c in ("all_classes", "all_common")]), "divergence")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near_class = F.coalesce("class_distance", F.lit(0.0)) <= most_class
    near_common = F.coalesce("common_distance", F.lit(0.0)) <= most_common
    return (distances(counts, second, least_words)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & near_class & near_common)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "class_distance", "common_distance"))
