"""Find secrets in documents: propose opaque strings and assigned values, drop false ones with a random forest.

Any long run of key characters is a candidate, and so is every value assigned to the name of a credential,
whatever its length and characters. What tells a key from an identifier, a number or a foreign
word is how it is written and where it stands: its length, how often neighbouring characters change class,
how much of it common words cover, what its path says and which words precede it. A random forest learns
this from labelled findings. Everything is DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.rows import packed, unpacked
from martkit.session import cut_lineage

BLANKS = r"[\x20\x09-\x0D]+"
MIN_LENGTH = 16
_KEY = rf"[A-Za-z0-9_/+-]{{{MIN_LENGTH},}}=*"
#: Words that name a credential when it is assigned.
CREDENTIAL = r"(?i)(password|passwd|pwd|secret|token|api_?-?key|access_?-?key|auth|credential|bearer)"
_NAMED = CREDENTIAL + r"(s|[0-9]+|[_-][A-Za-z0-9_-]*)?[\"'`]?[\x20\x09]*[=:]+>?[\x20\x09]*"
_ASSIGNED = _NAMED + r"""("[^"\n]+"|'[^'\n]+'|`[^`\n]+`|["'`]?[^\x20\x09-\x0D"'`]+)"""
#: Formats that issuers reserve for keys.
ISSUED = r"^(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-.+|AIza[A-Za-z0-9_-]{35}|sk_live_.+)$"
FEATURES = ("length", "changes", "digits", "upper", "dictionary", "named", "assigned", "quoted", "sample_path")


def secret_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, path, text_key, secret, before, word`` for each candidate in each text.

    A long run has at least 16 key characters with a digit or inner capitals; ``word`` is the text between
    blanks that holds it and ``before`` the two words in front. For other assigned values ``word`` is the
    whole assignment and ``before`` is empty. NULL texts have none.
    """
    words = docs.filter(F.col("text").rlike(_KEY)).select(
        "doc_id", F.col("source").alias("path"), F.xxhash64("text").alias("text_key"), F.split("text", BLANKS).alias("_w"))
    places = F.expr(f"""filter(transform(_w, (w, i) -> named_struct('word', w, 'before',
        concat_ws(' ', get(_w, i - 2), get(_w, i - 1)))), s -> length(s.word) >= {MIN_LENGTH}
        and s.word rlike '{_KEY}')""")
    held = words.select("doc_id", "path", "text_key", F.explode(places).alias("_s")) \
        .select("doc_id", "path", "text_key", "_s.word", "_s.before")
    runs = held.withColumn("secret", F.explode(F.regexp_extract_all("word", F.lit(f"({_KEY})")))) \
        .filter(F.col("secret").rlike("[0-9]|[a-z][A-Z]|[A-Z]{8}"))
    value = F.regexp_replace(F.regexp_replace("word", "^" + _NAMED, ""), "^[\"'`]|[\"'`]$", "")
    assigned = docs.filter(F.col("text").rlike(_ASSIGNED)).select(
        "doc_id", F.col("source").alias("path"), F.xxhash64("text").alias("text_key"),
        F.explode(F.regexp_extract_all("text", F.lit(_ASSIGNED), F.lit(0))).alias("word"), F.lit("").alias("before")) \
        .withColumn("secret", value).filter((F.col("secret") != "") & ~F.col("secret").rlike(f"^{_KEY}$"))
    return runs.unionByName(assigned)


def _features(path: Column, before: Column, word: Column, secret: Column, dictionary: Sequence[str]) -> Column:
    share = lambda pattern: F.regexp_count(secret, F.lit(pattern)) / F.length(secret)
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    context = F.concat_ws(" ", before, F.regexp_extract(word, r"^([^=:]*[=:]?)", 1))
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    known = "|".join(dictionary) or "(?!)"
    return F.array(
        F.length(secret).cast("double"), F.regexp_count(secret, F.lit(changes)) / F.length(secret),
        share("[0-9]"), share("[A-Z]"),
        1 - F.length(F.regexp_replace(F.lower(secret), known, "")) / F.length(secret),
        flag(context.rlike(CREDENTIAL)), flag(F.concat_ws(" ", before, word).rlike("[=:]")), flag(word.rlike("[\"'`]")),
        flag(path.rlike("(?i)(test|example|sample|mock|fixture|docs?/)")))


def label_findings(candidates: DataFrame) -> DataFrame:
    """``candidates`` with the ``label`` that rules can give for certain; the others are left out.

    1: an issuer's key format, or a value assigned to the name of a credential. 0: plain numbers and
    strings that read as capitalised or hyphenated words, unless they are assigned in quotes.
    """
    label = F.when(F.col("secret").rlike(ISSUED), 1) \
        .when(F.concat_ws(" ", "before", "word").rlike(CREDENTIAL.replace("(?i)", "(?i)(^|[^a-z])") + r"[\"']?\s*[=:]")
              & F.col("secret").rlike("[0-9]"), 1) \
        .when(F.col("secret").rlike("^[0-9_/+-]+=*$") | ~F.col("secret").rlike("[0-9]") & ~F.col("word").rlike("^" + _NAMED + "[\"'`]"), 0)
    return candidates.withColumn("label", label).filter("label is not null")


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, *, accept: float = 0.5, max_findings: int = 20_000,
                 dictionary_words: int = 300) -> DataFrame:
    """Secrets in ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id, text_key, secret, score``.

    ``findings`` are candidates with a ``label`` (1 secret, 0 not); by default those that rules can label
    are learnt from. At most ``max_findings`` of them, chosen by hash, and the ``dictionary_words`` most
    frequent words around candidates go into the forest. ``score`` is its probability; rows from
    ``accept`` on are returned, one for each distinct secret of a text. If all findings have one label,
    every candidate gets it; without findings every candidate is returned. Further columns are ignored.
    """
    candidates = cut_lineage(secret_candidates(docs.select("doc_id", "source", "text")).distinct())
    findings = label_findings(candidates) if findings is None else findings
    common = candidates.select(F.explode(F.split(F.lower("before"), r"[^\p{L}]+")).alias("w")).filter("length(w) > 1") \
        .groupBy("w").count().orderBy(F.desc("count"), "w").limit(dictionary_words).collect()
    words = sorted((r["w"] for r in common), key=lambda w: (-len(w), w))
    features = array_to_vector(_features(*map(F.col, ("path", "before", "word", "secret")), words)).alias("features")
    train = cut_lineage(findings.orderBy(F.xxhash64("secret", "before")).limit(max_findings)
                        .select(features, F.col("label").cast("double").alias("label")))
    labels = [r["label"] for r in train.select("label").distinct().collect()]
    if len(labels) == 2:
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=5, subsamplingRate=0.8).fit(train)
        scored = forest.transform(candidates.select("doc_id", "text_key", "secret", features)) \
            .withColumn("score", vector_to_array("probability")[1])
    else:
        scored = candidates.withColumn("score", F.lit(labels[0] if labels else 1.0))
    return scored.groupBy("doc_id", "text_key", "secret").agg(F.max("score").alias("score")).filter(F.col("score") >= accept)


def without_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every secret that ``find_secrets`` reports replaced by ``<secret>``; all rows stay.

    Secrets shorter than a long run are replaced only where no letter or digit adjoins them."""
    found = find_secrets(docs, **options).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")) \
        .agg(F.expr("array_sort(collect_set(secret), (a, b) -> length(b) - length(a))").alias("_secrets"))
    rows = packed(docs)
    masked = F.expr(rf"""aggregate(_secrets, text, (t, s) -> if(length(s) >= {MIN_LENGTH}, replace(t, s, '<secret>'),
        regexp_replace(t, concat(r'(?<![A-Za-z0-9])\Q', replace(s, r'\E', r'\E\\E\Q'), r'\E(?![A-Za-z0-9])'), '<secret>')))""")
    rows = rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]) & (rows["text_key"] == found["_key"]), "left") \
        .withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked))
    return unpacked(rows, docs.columns)


def secret_findings_job(spark: SparkSession, source: str) -> DataFrame:
    """Every secret in the texts of ``documents``."""
    return find_secrets(spark.read.parquet(f"{source}/documents.parquet")).drop("text_key")
