"""Secrets in text: candidates by shape and by name, false positives removed by a random forest.

Candidates are runs of at least 16 key characters with a digit, and whatever is
assigned to a name like ``password`` or ``api_key``, with or without digits.  The
forest (Spark ML) sees a candidate's length, its changes between letters and digits
and between cases, how much of it is dictionary words, whether it stands in a path
or an address, and the words beside it.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_LENGTH = 16
MIN_ASSIGNED = 4  # shorter values of a credential name are words or numbers
MASK = "[SECRET]"
_KEY = rf"([A-Za-z0-9+/_.-]{{{MIN_LENGTH - 1},}}[A-Za-z0-9+/_-]={{0,2}})"
_URL_PART = rf"([A-Za-z0-9+_-]{{{MIN_LENGTH},}}={{0,2}})"  # in addresses, slashes and dots separate
_CREDENTIAL = r"(?i)token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
_NAME = r"(?i)(?:token|secret|passw|pwd|api.?key|access.?key|private.?key|credential)[\w.-]{0,60}[\"'`\]]*"
_VALUE = rf"([^\s\"'`,;&()<>]{{{MIN_ASSIGNED - 1},}}[^\s\"'`,;&()<>.])"
_LOOKALIKE = r"(?i)sha\d|md5|commit|checksum|digest|uuid|isbn|order|invoice|version|revision|etag|phone|card|build"
_DICTIONARY = (r"(?i)please|required|enter|expired|must|should|optional|string|reset|field|forgot|null|none|true|false|environ|getenv|"
               r"password|secret|token|example|sample|test|dummy|placeholder|change|your|user|name|file|image|index|page|version|"
               r"release|license|report|backup|photo|screenshot|https?|html|json|config|document|chapter|january|"
               r"february|march|april|june|july|august|september|october|november|december")
_ISSUED = r"^(AKIA|ASIA|gh[pousr]_|xox[abp]-|sk-|AIza|glpat-|npm_)"  # prefixes that issuers put before their keys
FEATURES = ["length", "issued", "digits", "letter_digit_changes", "case_changes", "distinct", "dictionary", "plain_words", "symbols",
            "hex", "path", "credential_near", "lookalike_near", "assigned", "quoted"]


def find_candidates(docs: DataFrame, *keys: str) -> DataFrame:
    """(doc_id, position, candidate, before, word, after): every candidate with the words around it.

    ``position`` counts words from 0.  Null and empty texts have none.  ``keys`` are further columns to keep.
    """
    near = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    ends = lambda w: w.endswith("=") | w.endswith(":")

    def likely(x: Column) -> Column:
        shaped = (F.length(x.w) >= MIN_LENGTH) & x.w.rlike(r"\d") & x.w.rlike(_KEY)
        within = (F.contains(x.w, F.lit("=")) | F.contains(x.w, F.lit(":"))) & x.w.rlike(_NAME + "[:=]+" + "[\"'`]*" + _VALUE)
        behind = ends(near(x.i - 1)) & F.concat_ws(" ", near(x.i - 2), near(x.i - 1)).rlike(_NAME + r" ?[:=]+$")
        return shaped | within | behind

    words = F.split("text", "[ \t\n\x0b\f\r]+")
    found = (docs.select("doc_id", *keys, words.alias("words"))
             .select("doc_id", *keys, "words", F.explode(F.filter(
                 F.transform("words", lambda w, i: F.struct(i.alias("i"), w.alias("w"))), likely)).alias("x"))
             .select("doc_id", *keys, F.col("x.i").alias("position"), F.col("x.w").alias("word"),
                     F.concat_ws(" ", near(F.col("x.i") - 3), near(F.col("x.i") - 2), near(F.col("x.i") - 1)).alias("before"),
                     near(F.col("x.i") + 1).alias("after")))
    extract = lambda pattern: F.regexp_extract_all("word", F.lit(pattern), F.lit(1))
    behind = F.col("before").rlike(_NAME + r" ?[:=]+$")
    values = F.concat(extract(_NAME + "[:=]+[\"'`]*" + _VALUE), F.when(behind, extract("^[\"'`(]*" + _VALUE)).otherwise(F.array().cast("array<string>")))
    keys_found = F.when(F.col("word").rlike("://|@|^www"), extract(_URL_PART)).otherwise(extract(_KEY))
    # A key inside a value that was taken whole is no candidate of its own.
    others = F.filter(keys_found, lambda k: k.rlike(r"\d") & ~F.exists("_values", lambda v: F.contains(v, k)))
    return (found.withColumn("_values", values)
            .withColumn("candidate", F.explode(F.array_distinct(F.concat("_values", others)))).drop("_values"))


def _features(found: DataFrame) -> DataFrame:
    c, size = F.col("candidate"), F.length("candidate")
    count = lambda pattern: F.regexp_count(c, F.lit(pattern)).cast("double")
    lead = F.concat_ws(" ", "before", F.expr("substring(word, 1, instr(word, candidate) - 1)"))
    flag = lambda condition: condition.cast("double")
    return found.withColumns({
        "length": size.cast("double"),
        "digits": count(r"\d") / size,
        "letter_digit_changes": (count(r"[A-Za-z](?=\d)") + count(r"\d(?=[A-Za-z])")) / size,
        "case_changes": (count(r"[a-z](?=[A-Z])") + count(r"[A-Z](?=[a-z])")) / size,
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(c, _DICTIONARY, "")) / size,
        "plain_words": 1 - F.length(F.regexp_replace(c, r"(?<![A-Za-z0-9])[A-Z]?[a-z]{2,9}(?![A-Za-z0-9])", "")) / size,
        "symbols": count(r"[^A-Za-z0-9]") / size,
        "issued": flag(c.rlike(_ISSUED)),
        "hex": flag(c.rlike(r"^[0-9a-fA-F]+$")),
        "path": flag(F.col("word").rlike(r"://|\\|\.[a-z]{2,4}\b|^www|(^|/)[a-z]{2,}/")),
        "credential_near": flag(lead.rlike(_CREDENTIAL)),
        "lookalike_near": flag(lead.rlike(_LOOKALIKE)),
        "assigned": flag(lead.rlike(r"[:=]\W*$")),
        "quoted": flag(F.col("word").rlike("[\"'`]")),
    })


def example_findings(spark: SparkSession, n: int = 4000) -> DataFrame:
    """Labelled findings (before, word, after, candidate, is_secret) made from common formats.

    They stand in where a team has no audited findings of its own.  All keys are
    hashes of row numbers, not real ones.
    """
    h = lambda salt: F.sha1(F.concat(F.col("id").cast("string"), F.lit(salt)))
    pick = lambda *words: F.element_at(F.array(*map(F.lit, words)), (F.crc32(h("pick")) % len(words) + 1).cast("int"))
    size = (8 + F.crc32(h("size")) % 18).cast("int")
    key64 = F.regexp_replace(F.base64(F.unhex(h("k"))), "[/=]", "x")
    with_slash = F.concat(F.substring(key64, 1, 9), F.lit("/"), F.substring(key64, 10, 12), F.lit("/"), F.substring(F.base64(F.unhex(h("l"))), 1, 18))
    letters = F.translate(h("w"), "0123456789abcdef", "aeioustrnlmkdpbg").substr(F.lit(1), size)
    number = F.lpad(F.conv(F.substring(h("n"), 1, 13), 16, 10), 16, "4")
    name = pick("token", "api_key", "secret", "password", "access_key", "auth_token", "db_password", "pwd")
    check = pick("commit", "sha1", "checksum", "digest", "revision", "etag:")
    word = pick("please", "required", "enter", "expired", "must", "optional", "string", "reset", "field", "your", "this", "when", "null", "None", "true")
    folder = pick("src/main/", "usr/share/", "docs/", "static/img/", "var/log/")
    s = lambda before, candidate, secret, left="", right="": F.struct(
        before.alias("before"), F.concat(left if isinstance(left, Column) else F.lit(left), candidate, F.lit(right)).alias("word"),
        F.lit("").alias("after"), candidate.alias("candidate"), F.lit(secret).alias("is_secret"))
    assign, colon, prose = F.concat(name, F.lit(" =")), F.concat(name, F.lit(":")), pick("in the", "and of", "one of", "see the")
    aws = lambda start: F.concat(F.lit("AKIA"), F.upper(F.substring(key64, start, 16)))
    forms = [
        s(assign, h("a"), 1, '"', '"'), s(colon, key64, 1), s(F.lit("Authorization: Bearer"), key64, 1),
        s(assign, aws(1), 1, "'", "'"), s(prose, aws(3), 1), s(prose, F.concat(F.lit("ghp_"), F.substring(h("g"), 1, 36)), 1),
        s(assign, letters, 1, '"', '"'), s(colon, F.concat(letters, F.substring(number, 5, 2)), 1), s(assign, with_slash, 1, '"', '"'),
        s(colon, with_slash, 1), s(prose, key64.substr(F.lit(1), size), 1, F.concat(name, F.lit("="))),
        s(assign, F.concat(F.substring(key64, 1, 5), F.lit("!"), F.substring(key64, 6, 5)), 1, "'", "'"), s(colon, F.concat(letters, F.lit("xu")), 1),
        s(check, h("b"), 0), s(prose, h("c"), 0), s(F.concat(check, F.lit(" =")), h("d"), 0, '"', '"'),
        s(prose, F.concat(F.lit("report-version-"), F.substring(number, 1, 8)), 0, "https://example.com/", ".html"),
        s(F.lit("card"), number, 0), s(F.lit('= "0a1b2c"'), number, 0), s(assign, F.concat(F.lit("your-example-"), name, F.lit("-123")), 0, '"', '"'),
        s(colon, word, 0), s(colon, word, 0), s(assign, word, 0), s(assign, F.concat(F.lit("os.environ["), name), 0),
        s(prose, F.concat(folder, pick("module", "parser", "photo", "readme"), F.substring(number, 1, 3), F.lit("/index.txt")), 0),
        s(prose, F.concat(pick("package", "linux", "release", "tool"), F.lit("-1."), F.substring(number, 1, 2), F.lit(".3-x86_64")), 0)]
    return (spark.range(n).select(F.element_at(F.array(*forms), (F.col("id") % len(forms) + 1).cast("int")).alias("f"))
            .select("f.*"))


def _vector(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_features(found))


def train_secret_filter(findings: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings (before, word, after, candidate, is_secret)."""
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=5)
    return forest.fit(_vector(findings))


def judge_candidates(found: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Append ``score`` and ``is_secret`` to candidates."""
    judged = model.transform(_vector(found)).withColumn("score", vector_to_array("probability")[1])
    return judged.select(*found.columns, "score", (F.col("score") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """All rows of ``docs`` (doc_id, text, ...) with every secret in their texts replaced by a mark.

    Secrets return to their rows by id and text, so rows without an id, or with a
    repeated one, are masked as well.  Null and empty texts stay.
    """
    digest = F.sha2("text", 256)
    secrets = (judge_candidates(find_candidates(docs.select("doc_id", "text", digest.alias("_digest")), "_digest"), model)
               .filter("is_secret").groupBy(F.col("doc_id").alias("_id"), "_digest").agg(F.collect_set("candidate").alias("_secrets")))
    # Longer secrets first, as one may hold another.
    ordered: Column = F.transform(F.array_sort(F.transform("_secrets", lambda s: F.struct(-F.length(s), s.alias("s")))),
                                  lambda x: x.s)
    clean = F.aggregate(ordered, F.col("text"), lambda text, s: F.replace(text, s, F.lit(MASK)))
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_digest"))
    return docs.join(secrets, same, "left").withColumn("text", text).select(docs.columns)
