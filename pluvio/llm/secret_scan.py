"""Secret scan: a random forest tells credentials from strings that only look like them.

Every run of 16 or more letters, digits and `+/=_-.~` within a word is a candidate. So is a value of four or more
characters of any kind that is assigned to a name like `password`, or stands behind the user in a URL. The forest sees
the length of a candidate, its mix of characters and how often their kind changes, how much of it a dictionary covers,
whether it looks like a path, and the words around it. It learns from labelled findings: texts with one string each, labelled 1 if that is a secret.
`made_up_findings` builds such texts from the corpus where no reviewed ones exist.

Null and empty texts have no candidates; long texts are searched whole. Rows that repeat a doc_id are searched each, and
lose each other's secrets too. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import GAP, keep, let, text_of, with_text

CANDIDATE = r"[A-Za-z0-9+/=_.~-]{16,}"
# Words next to secrets, and words next to strings that look alike.
NAMING = r"(?i)token|secret|passw|pwd|credential|auth|bearer|private|(api|access|client)[_-]?(key|id)"
# The value within a word: in a URL behind the user, or behind a name; and a whole word without what encloses it.
IN_URL = r"://[^\s/:@]*:([^\s/@]{4,})@"
NAMED = f"(?:{NAMING})" + r"""[\w.-]*["']?[=:]+["'`]?([^"'`\s,;]{4,})"""
NAME_BEFORE = f"(?:{NAMING})" + r"""[\w.-]*["']?\s*[=:]+$"""
BARE = r"""^["'`(<\[]*(.{4,}?)["'`)>\],;.]*$"""
HARMLESS = r"(?i)commit|sha|md5|hash|digest|checksum|uuid|guid|version|build|etag|revision|integrity|example|sample"
# Parts of names, paths and placeholders.
DICTIONARY = """
the and for you your here api key token secret password example sample test demo change replace insert value default
config index image images static assets lib usr share local home main src com org net www http https html json xml
user name file data list item node page view model service manager factory handler controller request response
version release build number string object ing tion ment ness able ous ent ers est ver lich keit heit ung ein sch
""".split()
FEATURES = ["length", "digits", "capitals", "changes", "variety", "vowels", "covered", "path", "named", "harmless",
            "assigned", "quoted", "in_url", "marks"]


def assigned_value(word: Column, before: Column, earlier: Column) -> Column:
    """The value that a word gives to a name like `password`, in the word itself or before it; empty if there is none."""
    named = (before.endswith("=") | before.endswith(":")) & F.concat_ws(" ", earlier, before).rlike(NAME_BEFORE)
    return F.when(word.contains("://") & word.contains("@"), F.regexp_extract(word, IN_URL, 1)).when(
        named, F.regexp_extract(word, BARE, 1)).when(
        word.contains("=") | word.contains(":"), F.regexp_extract(word, NAMED, 3)).otherwise("")


def candidates(texts: DataFrame, *carried: str) -> DataFrame:
    """One row for each candidate: the columns `carried`, place (number of its word), value and the features."""
    rows = texts.select(*carried, F.split(text_of(), GAP).alias("words"))
    near = lambda w, i, step: F.coalesce(F.get(w, i + step), F.lit(""))
    found = let(F.col("words"), lambda w: F.filter(F.transform(w, lambda x, i: let(
        assigned_value(x, near(w, i, -1), near(w, i, -2)), lambda value: F.when(
            (value != "") | ((F.length(x) >= 16) & x.rlike(CANDIDATE)), F.struct(
                i.alias("place"), x.alias("word"), F.concat_ws(" ", near(w, i, -3), near(w, i, -2), near(w, i, -1))
                .alias("before"), value.alias("assigned"))))), F.isnotnull))
    # Runs are looked for in what an assigned value leaves of the word.
    runs = lambda word: F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0))
    values = F.when(F.col("assigned") == "", runs(F.col("word"))).otherwise(
        F.concat(F.array("assigned"), runs(F.replace(F.col("word"), F.col("assigned"), F.lit(" ")))))
    rows = rows.select(*carried, F.inline(found)).select(*carried, "place", "word", "before", F.explode(values).alias("value"))
    length = F.length("value")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / length
    lead = F.concat_ws(" ", "before", F.call_function("substring_index", "word", "value", F.lit(1)))
    # Where name and value share a word, the name is part of the value: api_key=...
    context = F.concat_ws(" ", lead, F.regexp_extract("value", r"^([A-Za-z_.-]+)=.", 1))
    return rows.select(
        *carried, "place", "value", length.cast("double").alias("length"), share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share("(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]").alias("changes"),
        (F.size(F.array_distinct(F.split("value", ""))) / length).alias("variety"), share("(?i)[aeiou]").alias("vowels"),
        (1 - F.length(F.regexp_replace("value", f"(?i){'|'.join(DICTIONARY)}", "")) / length).alias("covered"),
        share("[/._~-]").alias("path"), context.rlike(NAMING).cast("double").alias("named"),
        context.rlike(HARMLESS).cast("double").alias("harmless"),
        context.rlike(r"[=:]\s*[\"']?\s*$|^[^=]+=").cast("double").alias("assigned"),
        F.col("word").rlike("[\"'`]").cast("double").alias("quoted"),
        lead.rlike("://[^/]*:$").cast("double").alias("in_url"),
        share("[^A-Za-z0-9/._~-]").alias("marks"))


def made_up_findings(docs: DataFrame, most: int = 2000) -> DataFrame:
    """text and label: strings made up for training, each between words of the corpus.

    Each of at most `most` documents (the first by a hash) lends ten words to every kind of secret and of look-alike.
    Some plain words do so too, for a corpus without texts.
    """
    ids = docs.filter(F.length("text") > 0).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    words = F.filter(F.split("text", GAP), lambda w: F.length(w).between(1, 15))
    some = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.size("w") - 10)).cast("int") + 1
    context = docs.join(ids, "doc_id").select("doc_id", words.alias("w")).select("doc_id", F.slice("w", some, 10)
                                                                                .alias("w")).filter(F.size("w") > 3)
    plain_words = F.array(*map(F.lit, "some plain words that stand around it in any text".split()))
    context = context.union(docs.sparkSession.range(1).select("id", plain_words))
    hexadecimal = lambda salt, n=64: F.substring(F.sha2(F.concat(F.lit(salt), F.col("doc_id").cast("string")), 256), 1, n)
    mixed = lambda salt, n: F.substring(F.regexp_replace(F.base64(F.unhex(hexadecimal(salt))), "[+/=]", "x"), 1, n)
    plain = F.regexp_replace(F.array_join(F.slice("w", 1, 4), ""), "[^A-Za-z]", "")
    camel = F.regexp_replace(F.initcap(F.array_join(F.slice("w", 1, 4), " ")), "[^A-Za-z]", "")
    path = F.concat(F.lit("/usr/share/"), F.lower(F.regexp_replace(F.array_join(F.slice("w", 1, 4), "/"), "[^A-Za-z/]", "")))
    uuid = F.regexp_replace(hexadecimal("u", 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    name = F.lower(F.regexp_replace(F.element_at("w", -1), "[^A-Za-z]", ""))
    word, year = F.initcap(name), (1950 + F.pmod(F.xxhash64("doc_id"), F.lit(99))).cast("string")
    text = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    secrets = [text('token = "', hexadecimal("a", 40), '"'), text("api_key: ", hexadecimal("b", 32)),
               text("API_KEY=", mixed("c", 40)), text('secret = "', mixed("d", 32), '"'),
               text("password: ", mixed("e", 20)), text("Authorization: Bearer ", mixed("f", 40)),
               text("ghp_", mixed("g", 36)), text("AKIA", F.upper(mixed("h", 16))), text("sk_live_", mixed("i", 24)),
               text('TOKEN = "', F.upper(hexadecimal("j", 40)), '"!!'), text("client_secret='", hexadecimal("k"), "'"),
               text('password = "', word, year, '!"'), text("pwd: ", mixed("p", 8)), text("db_password=", word, "_", year, "#"),
               text("postgres://", name, ":", mixed("q", 10), "@db.example.com/main"), text("passwd='", mixed("r", 12), "'"),
               text("https://", name, ":", name, year, "@host/main.git"), text("secret: ", name, "-", year, "$x")]
    others = [text("commit ", hexadecimal("l", 40)), text("sha256: ", hexadecimal("m")), text("id ", uuid),
              text("version = ", hexadecimal("n", 32)), plain, camel, path, text("https://www.example.com", path),
              text('token = "your_api_token_here"'), text("api_key: ", F.repeat(F.lit("x"), F.lit(24))), F.upper(plain),
              text("password = ", F.lit("change-me-please-now")), text("no ", F.translate(hexadecimal("o", 16), "abcdef", "123456")),
              text(F.lower(F.get("w", F.lit(2))), ".34@mail7.example.com"), text('secret = "', camel, '"'),
              text("password: ", name), text("token = ", "null"), text("password: ", "required"), text("auth: ", "basic"),
              text("the secret: ", word), text("token=", name), text('password = "', "password", '"'), text("author: ", word),
              text("password = ", "getPassword()"), text("PASSWORD=", "${PASSWORD}"), text("ftp://user:", "password@host/file")]
    case = lambda value, label: F.struct(value.alias("value"), F.lit(label).alias("label"))
    kinds = F.array(*[case(s, 1.0) for s in secrets], *[case(s, 0.0) for s in others])
    return context.select("w", F.inline(kinds)).select(
        F.concat_ws(" ", F.array_join(F.slice("w", 1, 5), " "), "value", F.array_join(F.slice("w", 6, 5), " "))
        .alias("text"), "label")


def train(findings: DataFrame, trees: int = 30, depth: int = 8, seed: int = 1) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings (text, label), which are stored first, as the fit reads them several times."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        candidates(keep(findings, "findings"), "label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(
        rows.select("features", "label"))


def scan(docs: DataFrame, forest: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, place, value, score and secret for every candidate of every document."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates(docs, "doc_id"))
    score = vector_to_array("probability")[1]
    return forest.transform(rows).select("doc_id", "place", "value", score.alias("score"),
                                         (score >= threshold).alias("secret"))


def report(found: DataFrame) -> DataFrame:
    """Findings that can be passed on: the value is only hinted at, by its first characters, its length and a hash."""
    return found.select("doc_id", "place", F.substring("value", 1, 4).alias("begins"), F.length("value").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), "score", "secret")


def without_secrets(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """All documents, with `mark` in place of every secret."""
    values = found.filter("secret").groupBy("doc_id").agg(F.collect_set("value").alias("values"))
    longest_first = F.reverse(F.array_sort(F.transform("values", lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    text = F.aggregate(longest_first, F.col("row.text"), lambda t, v: F.replace(t, v["v"], F.lit(mark)))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(values, "doc_id", "left")
    return with_text(rows, F.when(F.col("values").isNull(), F.col("row.text")).otherwise(text), docs)
