"""Secret scans: long mixed character runs and values under a secret's name, sorted into secrets and false alarms by a random forest.

Candidates, features, labels and redaction are SQL functions, and the forest is
Spark's own, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.sources.workspace import reliable_checkpoint

#: What a name of a secret is followed by when a value is assigned to it.
_ASSIGNED = (
    r"(?i:token|secret|passw(?:or)?d|passphrase|pwd|(?:api|access|private|secret)[_ -]?key|bearer|credentials?)"
    r"[\"']?\s{0,3}[:=]{1,2}>?\s{0,3}"
)
#: A value assigned to a secret's name: all between quotes, or up to a blank, bracket or separator and no call.
#: Else a whole run of at least 16 key characters with a digit in it that is no name with a value of its own.
CANDIDATE = (
    rf"(?<=[:=>\s]\")(?<={_ASSIGNED}\")[^\"\n]++(?=\")"
    rf"|(?<=[:=>\s]')(?<={_ASSIGNED}')[^'\n]++(?=')"
    rf"|(?<=[:=>\s])(?<={_ASSIGNED})(?![:=>])(?>[^\s\"'`,;()<>\[\]{{}}]*[^\s\"'`,;()<>\[\]{{}}.])(?![(\[])"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+(?!\s{0,3}=\s{0,3}[\"']?[A-Za-z0-9+/_-])={0,2}"
)
#: How much text before and after a candidate is looked at.
CONTEXT = 48
SECRET_NAME = r"(?i)(token|secret|passw(or)?d|passphrase|pwd|api.?key|key|auth|bearer|credentials?)[\"']?\s*([:=]+>?\s*)?[\"']?$"
HARMLESS_NAME = r"(?i)(commit|sha-?\d*|md5|checksum|digest|uuid|isbn|etag|build|revision|order|card|phone|tel)[\"']?\W{0,3}$"
#: Shapes that issuers document for their keys.
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{24,}|xox[abprs]-[A-Za-z0-9-]{20,})$"

_CLASS_CHANGE = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"


def _share(count: Column) -> Column:
    return count / F.length("value")


FEATURES = (
    "n_chars", "transitions", "digits", "variety", "covered", "in_path", "assigned", "secret_name", "harmless_name"
)


def _features() -> dict[str, Column]:
    """What the forest sees of a candidate, under the names of :data:`FEATURES`."""
    return {
        "n_chars": F.length("value"),
        "transitions": _share(F.regexp_count("value", F.lit(_CLASS_CHANGE))),
        "digits": _share(F.regexp_count("value", F.lit("[0-9]"))),
        "variety": _share(F.size(F.array_distinct(F.split("value", "")))),
        "covered": _share(F.col("covered")),
        "in_path": F.col("value").like("%/%/%") | F.col("before").rlike("[./@]$") | F.col("after").rlike("^([/@]|[.][A-Za-z])"),
        "assigned": F.col("before").rlike("[:=]\\s*[\"']?$"),
        "secret_name": F.col("before").rlike(SECRET_NAME),
        "harmless_name": F.col("before").rlike(HARMLESS_NAME),
    }


def secret_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, start, value, before, after)``: every candidate with the text around it; ``start`` counts from 0."""
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike(CANDIDATE))
    parts = found.withColumn("row", F.monotonically_increasing_id()).select(
        "key",
        "row",
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("values"),
        F.split("text", CANDIDATE, -1).alias("between"),
    )
    each = parts.select(
        "key", "row", F.posexplode(F.arrays_zip("values", F.expr("slice(between, 1, size(values))").alias("before"),
                                                F.expr("slice(between, 2, size(values))").alias("after")))
    ).select("key", "row", "pos", "col.*")
    earlier = Window.partitionBy("row").orderBy("pos")
    ends = F.sum(F.length("before") + F.length("values")).over(earlier)
    return each.select(
        "key",
        (ends - F.length("values")).alias("start"),
        F.col("values").alias("value"),
        F.right("before", F.lit(CONTEXT)).alias("before"),
        F.left("after", F.lit(CONTEXT)).alias("after"),
    )


def _dictionary_cover(candidates: DataFrame, docs: DataFrame, text: str, least_share: float) -> DataFrame:
    """``(value, covered)``: characters of each distinct value that lie in words of the texts' dictionary.

    Those are the words that at least ``least_share`` of the distinct texts,
    and two of them, use outside candidates: no secret vouches for itself,
    however often its text is copied.
    """
    runs = reliable_checkpoint(
        candidates.select("value").distinct().select(
            "value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), 0)).alias("word")
        )
    )
    texts = docs.select(F.col(text).alias("text")).where("text IS NOT NULL").distinct()
    plain = F.lower(F.regexp_replace("text", CANDIDATE, " "))
    # the empty word stands in every text and so counts them
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(plain, r"[^\p{L}]+")))
    counts = texts.select(F.explode(words).alias("word")).where("word = '' OR length(word) >= 3").groupBy("word").agg(F.count("*").alias("n"))
    wanted = runs.select("word").union(docs.sparkSession.createDataFrame([("",)], "word string")).distinct()
    counts = reliable_checkpoint(counts.join(wanted, "word"))
    total = counts.where("word = ''").agg(F.max("n")).first()[0] or 0
    used = counts.where(F.col("n") >= max(2, least_share * total))
    return runs.join(used, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))


def format_labels(findings: DataFrame) -> DataFrame:
    """Adds ``label`` where format alone decides: 1 for a secret, 0 for a false alarm, else NULL.

    Secrets have an issuer's documented shape, or are a random-looking value
    assigned to a secret's name; a short one may hold a word. False alarms are plain numbers, parts of
    paths and addresses, values under a harmless name, and strings of words.
    """
    return findings.withColumn(
        "label",
        F.when(F.col("value").rlike(ISSUED), 1.0)
        .when(F.expr("secret_name = 1 AND assigned = 1 AND covered < 0.3 AND digits BETWEEN 0.05 AND 0.95 AND n_chars >= 20"), 1.0)
        .when(F.expr("secret_name = 1 AND assigned = 1 AND covered <= 0.6 AND digits BETWEEN 0.05 AND 0.95 AND n_chars < 16"), 1.0)
        .when(F.expr("digits > 0.95 OR harmless_name = 1 OR covered > 0.6 OR (in_path = 1 AND assigned = 0)"), 0.0),
    )


def scan_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    labelled: DataFrame | None = None,
    most_labelled: int = 20_000,
    least_share: float = 0.001,
    threshold: float = 0.5,
    seed: int = 3,
) -> DataFrame:
    """``(key, start, value, score, is_secret)``: one row for every candidate in the texts.

    The forest learns from ``labelled`` findings, which have the columns of
    :data:`FEATURES` and ``label``; without them, from those of the texts that
    :func:`format_labels` can decide. It is fitted to at most
    ``most_labelled`` of them, half of each kind, chosen by a hash of their
    place so that equal findings do not come together. If they are all of one kind,
    candidates score by their own label, and as secrets where they have none.
    NULL and empty texts have no candidates; repeated rows report theirs each.
    """
    candidates = reliable_checkpoint(secret_candidates(docs, key, text))
    cover = reliable_checkpoint(_dictionary_cover(candidates, docs, text, least_share))
    findings = candidates.join(cover, "value", "left").fillna(0, ["covered"])
    findings = findings.select("key", "start", "value", *[feature.cast("double").alias(n) for n, feature in _features().items()])
    findings = reliable_checkpoint(format_labels(findings))
    order = F.xxhash64(F.lit(seed), "key", "start") if labelled is None else F.rand(seed)
    known = (findings if labelled is None else labelled).withColumn("order", order)
    shares = [known.where(F.col("label") == label).orderBy("order").limit(most_labelled // 2) for label in (0, 1)]
    known = reliable_checkpoint(shares[0].union(shares[1]).select(*FEATURES, "label"))
    if known.select("label").distinct().count() < 2:
        scored = findings.withColumn("score", F.coalesce("label", F.lit(1.0)))
    else:
        gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=seed).fit(gather.transform(known))
        scored = forest.transform(gather.transform(findings.drop("label"))).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select(F.col("key").alias(key), "start", "value", "score", (F.col("score") >= threshold).alias("is_secret"))


def redact_secrets(docs: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mark``, wherever in its text it stands; all columns and rows stay.

    Secrets of fewer than 16 characters are replaced only where they are no part of a longer word.
    """
    secrets = findings.where("is_secret").groupBy(F.col(key).alias("_key")).agg(F.collect_set("value").alias("_secrets"))

    def hide(t: Column, secret: Column) -> Column:
        alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), secret, F.lit(r"\E(?![\p{L}\p{N}])"))
        whole = F.regexp_replace(t, alone, F.lit(mark.replace("\\", r"\\").replace("$", r"\$")))
        return F.when(F.length(secret) < 16, whole).otherwise(F.replace(t, secret, F.lit(mark)))

    # the longest first, so that no secret is cut by another inside it
    ordered = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(ordered, F.col(text), hide)
    joined = docs.join(secrets, docs[key] == F.col("_key"), "left")
    return joined.withColumn(text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(clean)).drop("_key", "_secrets")
