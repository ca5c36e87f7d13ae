"""Secrets in texts: long tokens and all values that are assigned to a secret's name.

A random forest removes those that only look like secrets.

Findings in published key formats or in an assignment to a secret's name are labelled as secrets,
plain words and numbers as harmless. The forest learns from a bounded sample of them, or from the
findings that a caller has labelled, and scores every candidate.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.spans import matches
from carelake.llm.tables import read, settled

MOST_EXAMPLES = 5000  # of each class
MOST_WORDS = 200
TREES = 20
ACCEPT_FROM = 0.5

_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
# Access keys of cloud, code hosting, chat and payment services.
_FORMATS = r"^(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]+|[sr]k_live_[A-Za-z0-9]+)$"
_SECRET = r"(?i:password|passwd|secret|token|api_?key|credential)s?[\"']?\s{0,9}(?:=>|:=|[=:])\s{0,9}"
_ASSIGNED = _SECRET + r"[\"']?$"
# A quoted value goes on to its closing quote, another one to white space. Punctuation at its end is cut afterwards.
_VALUE = (
    rf"(?<=[=:>\s]\")(?<={_SECRET}\")(?:[^\"\\\n]|\\.)++"
    rf"|(?<=[=:>\s]')(?<={_SECRET}')(?:[^'\\\n]|\\.)++"
    rf"|(?<=[=:>\s])(?<={_SECRET})(?![=>\"'])(?:[^\s\"'&]|&(?!\w{{1,40}}=)|[\"'](?=\w))++"
)
_PUNCTUATION = ".,;:)]}"
_HARMLESS = r"^([A-Z]?[a-z]+|[0-9]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
_NUMBER = r"^[0-9.,]{1,7}$"  # such as a number of tokens
_NAMES = r"(?i)(password|passwd|secret|token|key|credential|auth|login)"
_SAMPLES = r"(?i)(test|example|sample|mock|fixture|doc)"

FEATURES = ("length", "switches", "digits", "upper", "distinct", "covered", "named", "quoted", "sample_path")


def candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str | None) -> DataFrame:
    """Every long token and every value of a secret's name with its place, the text around it and its path."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = F.col(path_col) if path_col else F.lit("")

    def cut(s: Column) -> Column:
        before = F.substring(s["before"], -30, 30)
        value = F.when(before.rlike("[\"']$"), s["value"]).otherwise(F.rtrim(s["value"], F.lit(_PUNCTUATION)))
        after = F.when(value == s["value"], s["after"]).otherwise("")
        return F.struct(s["start"].alias("start"), (s["start"] + F.length(value)).alias("end"), value.alias("value"), before.alias("before"), after.alias("after"))

    found = F.filter(F.transform(matches(text, f"{_VALUE}|{_TOKEN}"), cut), lambda s: s["value"] != "")
    return docs.select(F.col(id_col).alias("id"), path.cast("string").alias("path"), F.explode(found).alias("s")).select("id", "path", "s.*")


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Numbers that the forest reads. ``words`` is the dictionary that tokens are covered with."""
    value, size = F.col("value"), F.length("value")
    rest = F.regexp_replace(F.lower(value), "|".join(words) if words else r"(?!)", "")
    columns: dict[str, Column] = {
        "length": size,
        "switches": F.regexp_count(value, F.lit("[a-z][^a-z]|[A-Z][^A-Z]|[0-9][^0-9]")) / size,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "upper": F.regexp_count(value, F.lit("[A-Z]")) / size,
        "distinct": F.size(F.filter(F.array(*map(F.lit, map(chr, range(0x21, 0x7F)))), value.contains)) / size,
        "covered": 1 - F.length(rest) / size,
        "named": F.col("before").rlike(_NAMES),
        "quoted": F.col("before").rlike("[\"'=]$") | F.col("after").rlike("^[\"']"),
        "sample_path": F.coalesce(F.col("path").rlike(_SAMPLES), F.lit(False)),
    }
    return found.withColumns({name: c.cast("double") for name, c in columns.items()})


def label_by_format(found: DataFrame) -> DataFrame:
    """Add ``label``: 1 for certain secrets, 0 for plain words, numbers and UUIDs, null for the rest."""
    secret = F.col("value").rlike(_FORMATS) | (F.col("before").rlike(_ASSIGNED) & F.col("value").rlike("[0-9]") & ~F.col("value").rlike(_NUMBER))
    return found.withColumn("label", F.when(secret, 1.0).when(F.col("value").rlike(_HARMLESS), 0.0))


def _dictionary(found: DataFrame) -> list[str]:
    """Common letter groups of tokens that are plain words."""
    parts = F.regexp_extract_all("value", F.lit("([a-z]{4})"), F.lit(1))
    words = found.where("label = 0").select(F.explode(parts).alias("word")).groupBy("word").count()
    return [r["word"] for r in words.orderBy(F.desc("count"), "word").limit(MOST_WORDS).collect()]


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """One row per secret: id, ``start``, ``end`` (exclusive, in characters), ``value_sha256``, ``score``.

    ``labelled`` holds findings (value, before, after, path, label) that were judged by hand; without
    it, published formats label the findings of ``docs`` themselves. If only one class is known, the
    labels decide alone. Null and empty texts hold no secrets. Repeated rows repeat their findings.
    """
    found = settled(label_by_format(candidates(docs, id_col, text_col, path_col)))
    examples = found if labelled is None else labelled
    picked = [examples.where(F.col("label") == c).orderBy(F.xxhash64("value", "before"), "value", "before").limit(MOST_EXAMPLES) for c in (0, 1)]
    words = _dictionary(found)
    sample = settled(with_features(picked[0].union(picked[1]), words))
    if sample.select("label").distinct().count() == 2:
        gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=7).fit(gather.transform(sample))
        scored = forest.transform(gather.transform(with_features(found, words)))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    else:
        scored = found.withColumn("score", F.coalesce("label", F.lit(0.0)))
    return scored.where(F.col("score") >= ACCEPT_FROM).select(
        F.col("id").alias(id_col), "start", "end", F.sha2("value", 256).alias("value_sha256"), "score"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read(spark, sf_dir, "documents"))
