"""Secret scanning: candidate strings filtered by a random forest, in DataFrame operations only.

A wide pattern finds every long unbroken string of key characters, and a value of any length just
after a word that names a credential or in the place of a password in an address. A forest then
removes false positives by the candidate's length, the changes between kinds of characters, how much
of it dictionary words cover, whether it belongs to a path, and the words around it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import stored

#: Words that name a credential when they stand just before a value, in English, German, Spanish, French and Portuguese.
SECRET_WORD = r"(?i)(api|access|auth|bearer|credential|key|passwd|password|private|pwd|secret|token|passwort|kennwort|contrase(?:ñ|n)a|clave|mot de passe|senha)"
LONG = 16
#: Put before each value that a credential name precedes; a noncharacter, which no text should hold.
_MARK = "\uffff"
_VALUE = rf"""(?![:=])[^\s"'`<>,;{_MARK}]*[^\s"'`<>,;.:)\]}}{_MARK}]"""
_NAME = rf"""(?i)(?=[abckmpst]){SECRET_WORD}[A-Za-z0-9_-]{{0,20}}["'`]?[\s:=>]{{1,5}}["'`]?(?={_VALUE})"""
#: The password of an address such as scheme://user:password@host, with a mark of its own, as it ends at the @.
_LOGIN_MARK = "\ufffe"
_LOGIN = r"://[^\s:/@]{1,60}:(?=[^\s@/]+@)"
CANDIDATE = f"{_LOGIN_MARK}[^\\s@/]+|(?:{_MARK}|(?<![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{{{LONG},}}+|{_MARK}{_VALUE}"
FEATURES = ["length", "changes", "kinds", "digits", "covered", "path", "named", "assigned", "quoted", "prose"]
GRAM = 4
WORD = r"(?<![A-Za-z0-9+/_=])(?:[A-Z]?[a-z]{3,}+|[A-Z]{4,}+)(?![A-Za-z0-9+/_=])"
MASK = "[secret]"
MOST_SENT = 64 << 20  # bytes of patterns that may be broadcast


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per candidate: ``doc_id``, ``nth`` in its text (from 0), ``value``, and the text ``before`` and ``after`` it."""
    marked = F.regexp_replace(F.regexp_replace(F.col(text_col).cast("string"), _LOGIN, f"$0{_LOGIN_MARK}"), _NAME, f"$0{_MARK}")
    rows = docs.select(F.col(id_col).alias("doc_id"), marked.alias("text")).where(F.col("text").rlike(CANDIDATE))
    ends = lambda parts: F.transform(parts, lambda part: F.struct(F.substring(part, -60, 60).alias("end"), F.left(part, F.lit(40)).alias("start")))
    values = F.transform(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), lambda value: F.ltrim(value, F.lit(_MARK + _LOGIN_MARK)))
    rows = rows.select("doc_id", values.alias("values"), ends(F.split("text", CANDIDATE, -1)).alias("gaps")).withColumn("ends", ends(F.col("values")))
    rows = rows.select("doc_id", F.posexplode("values").alias("nth", "value"), "gaps", "ends")
    # A neighbouring candidate is part of the words around a value.
    near = lambda parts, step, side: F.get(parts, F.col("nth") + step)[side]
    before = F.concat_ws("", near("gaps", -1, "end"), near("ends", -1, "end"), near("gaps", 0, "end"))
    after = F.concat_ws("", near("gaps", 1, "start"), near("ends", 1, "start"), near("gaps", 2, "start"))
    return rows.select("doc_id", "nth", "value", F.substring(before, -60, 60).alias("before"), F.left(after, F.lit(40)).alias("after"))


def word_grams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All four-letter parts of the words of all texts, but for those found only once.

    Only letters that stand alone and in one case count as a word, so that keys add no parts. There
    are at most 26 ** 4 parts, however many texts.
    """
    words = F.array_distinct(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(WORD), F.lit(0)))
    parts = docs.select(F.explode(words).alias("word")).select(F.explode(_grams(F.lower("word"))).alias("gram"))
    return parts.groupBy("gram").count().where("count > 1").select("gram")


def _grams(word: Column) -> Column:
    return F.regexp_extract_all(word, F.lit(f"(?=(.{{{GRAM}}}))"), F.lit(1))


def describe(candidates: DataFrame, grams: DataFrame) -> DataFrame:
    """Add the features of the forest; ``grams`` (a bounded table) is the dictionary."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    known = F.broadcast(grams.select("gram", F.lit(1).alias("known")))
    # Parts of a value go with its digest, as a value may be as long as a text.
    candidates = candidates.withColumn("_digest", F.sha2("value", 256))
    covered = (
        candidates.select("_digest", "value").distinct().select("_digest", F.explode_outer(_grams(F.lower("value"))).alias("gram"))
        .join(known, "gram", "left").groupBy("_digest").agg((F.count("known") / F.count("*")).alias("covered"))
    )
    kinds = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0"), "+/_=-", "-----")
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    # Stored before it is joined, so that Spark can split a value that many texts repeat.
    covered = stored(covered, "secret-coverage")
    login = before.rlike(r"://[^\s:/@]+:$") & after.startswith("@")
    return candidates.join(covered, "_digest").drop("_digest").withColumns({
        "length": F.length(value).cast("double"),
        "changes": (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / F.length(value),
        "kinds": sum(flag(kinds.contains(k)) for k in "aB0-"),
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value),
        "path": flag(~login & (before.rlike(r"(://\S*|[/\\.~@])$") | after.rlike(r"^[/\\@]|^\.[a-z]"))),
        "named": flag(login | before.rlike(SECRET_WORD + r"[A-Za-z0-9_-]{0,20}[\"'`]?[\s:=>]{0,5}[\"'`]?$")),
        "assigned": flag(before.rlike("[=:]\\s*[\"'`]?$") | value.rlike("^[A-Za-z_]+=[^=]")),
        "quoted": flag(before.rlike("[\"'`]$") & after.rlike("^[\"'`]")),
        "prose": flag(before.rlike(r"(^|[\s,.])[a-zA-Z]+[,.]?\s$") & after.rlike(r"^[,.]?(\s+[a-zA-Z]|$)")),
    })


def weak_labels(found: DataFrame) -> DataFrame:
    """Label the findings that two strict rules settle; drop the rest.

    1: a value of mixed characters that is assigned to the name of a credential. 0: a value
    without digits that dictionary words cover, a plain number, or a part of a path.
    """
    random = (F.col("digits") > 0.1) & (F.col("digits") < 1) & (F.col("changes") > 0.2) & (F.col("covered") < 0.3)
    label = F.when((F.col("named") == 1) & (F.col("assigned") == 1) & random, 1).when(
        (F.col("digits") == 1) | (F.col("digits") == 0) & (F.col("covered") > 0.5) | (F.col("path") == 1) & (F.col("named") == 0), 0)
    return found.withColumn("label", label).where("label is not null")


@dataclass
class SecretFilter:
    """The dictionary and the fitted forest; without a forest every candidate counts as a secret."""

    grams: DataFrame
    forest: PipelineModel | None

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (0 to 1) and ``secret`` to candidates."""
        found = describe(candidates, self.grams)
        if self.forest is None:
            found = found.withColumn("score", F.lit(1.0))
        else:
            found = self.forest.transform(found).withColumn("score", vector_to_array("probability")[1])
        return found.select("doc_id", "nth", "value", "score", (F.col("score") >= threshold).alias("secret"))


def train_filter(labelled: DataFrame, grams: DataFrame, per_label: int = 5000, trees: int = 30, depth: int = 6) -> SecretFilter:
    """Fit the forest to labelled findings: the features and ``label`` (1 secret, 0 false positive).

    About ``per_label`` findings of each label are used, picked by a hash of their value. Where one
    label is missing no forest is fitted.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if set(counts) != {0, 1}:
        return SecretFilter(grams, None)
    pick = F.pmod(F.xxhash64("value", "doc_id", "nth"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, min(1.0, per_label / counts[1])).otherwise(min(1.0, per_label / counts[0]))
    # Each label weighs as much as the other, however many findings it has.
    used = labelled.where(pick < share).withColumn("weight", F.when(F.col("label") == 1, 1 / min(per_label, counts[1])).otherwise(1 / min(per_label, counts[0])) * 1000)
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, seed=11)
    return SecretFilter(grams, Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(stored(used, "secret-labels")))


def scan_secrets(docs: DataFrame, model: SecretFilter | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``nth``, ``value``, ``score`` and ``secret`` for every candidate in the whole texts.

    Without a ``model`` one is trained on the findings that :func:`weak_labels` settles. Null, empty
    and clean texts give no row; repeated rows give repeated findings.
    """
    found = stored(find_candidates(docs, id_col, text_col), "secret-candidates")
    if model is None:
        grams = stored(word_grams(docs, text_col), "word-grams")
        model = train_filter(weak_labels(describe(found, grams)), grams)
    return model.judge(found)


def redact_secrets(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each secret of ``findings`` replaced by ``[secret]``; all columns and rows stay.

    A secret is replaced wherever its text repeats it, a short one only where it is not part of a longer word.
    Findings belong to rows by ``id_col``, so rows without an id need another key for scan and redaction.
    """
    quoted = lambda value: F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = lambda value: F.concat(F.lit(r"(?<![\p{L}\p{N}+/_-])"), quoted(value), F.lit(r"(?![\p{L}\p{N}+/_-])"))
    values = F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a))
    pattern = F.array_join(F.transform(values, lambda value: F.when(F.length(value) < LONG, whole(value)).otherwise(quoted(value))), "|")
    secrets = stored(findings.where("secret").groupBy("doc_id").agg(pattern.alias("pattern")).select(F.struct(F.col("doc_id").alias("doc"), "pattern").alias("_secrets")), "secret-patterns")
    # Few secrets go to every task, so that the texts stay where they are.
    size = secrets.agg(F.sum(F.octet_length("_secrets.pattern") + 50)).first()[0] or 0
    secrets = F.broadcast(secrets) if size <= MOST_SENT else secrets
    clean = F.regexp_replace(F.col(f"_text.{text_col}"), F.col("_secrets.pattern"), F.lit(MASK))
    masked = F.when(F.col("_secrets.pattern").isNull(), F.col(f"_text.{text_col}")).otherwise(clean)
    columns = [masked.alias(c) if c == text_col else F.col(f"_text.{c}").alias(c) for c in docs.columns]
    return docs.select(F.struct("*").alias("_text")).join(secrets, F.col(f"_text.{id_col}") == F.col("_secrets.doc"), "left").select(columns)
