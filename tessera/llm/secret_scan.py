"""Find credentials in texts: cheap patterns propose, a random forest throws out the false alarms.

A candidate is an unbroken run of 16 or more key characters with a digit in it, a key of a known format, a bearer token, or
any value of four characters or more that is assigned to a name for secrets.  The forest looks at its
length, how often it changes between small letters, capitals and digits, how much of it is
words from a dictionary, whether it starts like a known key or is part of a path, and the words around it.  It is trained on findings that are
labelled (:func:`label_findings` labels those whose surroundings leave no doubt) and judges every finding; :func:`held_back_results` measures
it on labelled findings that it has not seen.  Everything is built from DataFrame functions and Spark's own random forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

KNOWN_KEY = (r"(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+"
             r"|sk[-_](?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9])")
# The short look back comes first: it spares most places the long one.
_NAMED = (r"""(?<=[=:>"'\s])(?<=[=:>]["'\s]{0,4})(?<=(?i:token|secret|passw(?:or)?d|passphrase|pwd|(?:api|access|private)[ _-]?key|credential)s?"""
          r"""(?:[_-]\w{1,12})?["']?\s{0,3}(?:[=:]{1,2}|=>)\s{0,3}""")
CANDIDATE = "|".join([
    _NAMED + r'''")[^"\r\n]{4,}+(?=")''',
    _NAMED + r"""')[^'\r\n]{4,}+(?=')""",
    _NAMED + r""")(?!//|[=:])[^\s"'`,;<>(){}\[\]$]{4,}+(?![(\[{])""",
    r"(?<=\s)(?<=(?i:bearer)\s{1,3})[A-Za-z0-9._~+/-]{16,}+={0,2}",
    r"(?<![A-Za-z0-9+/_-])" + KNOWN_KEY,
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"])
SECRET_WORDS = r"(?i)(token|secret|passw|passphrase|pwd|api.?key|access.?key|auth|credential|private.?key)"
ASSIGNED = r"""(?:[=:]|=>)\s*["']?$"""
IN_A_PATH = r"""(://\S*|[./@\\]|[?&]\w+=)$"""
BEARER = r"(?i)bearer\s+$"
DICTIONARY_WORDS = 2_000
TRAINING_FINDINGS = 20_000
MASK = "[SECRET]"


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, ``version`` of the text, ``place`` in it, the ``candidate``, and 64 characters around it."""
    parts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where(
        F.col("text").rlike(CANDIDATE)).select("doc_id", F.xxhash64("text").alias("version"),
                                              F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
                                              F.transform(F.split("text", CANDIDATE, -1), lambda p: F.struct(
                                                  F.right(p, F.lit(64)).alias("end"), F.left(p, F.lit(64)).alias("start"))).alias("around"))
    return parts.select("doc_id", "version", "around", F.posexplode("found").alias("place", "candidate")).select(
        "doc_id", "version", "place", "candidate", F.col("around")[F.col("place")]["end"].alias("before"),
        F.col("around")[F.col("place") + 1]["start"].alias("after"))


def frequent_words(findings: DataFrame) -> list[str]:
    """The most frequent words around candidates, ``DICTIONARY_WORDS`` at most."""
    words = findings.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [r["word"] for r in top.collect()]


def features(dictionary: list[str]) -> Column:
    """What the forest sees of a finding, as an array of doubles."""
    found, before, after = F.col("candidate"), F.col("before"), F.col("after")
    size = F.length(found)
    share = lambda pattern: F.regexp_count(found, F.lit(pattern)) / size
    words = F.split(F.lit(" ".join(dictionary)), " ")
    in_words = F.aggregate(F.regexp_extract_all(F.lower(found), F.lit("[a-z]{3,}"), F.lit(0)), F.lit(0),
                           lambda total, w: total + F.when(F.array_contains(words, w), F.length(w)).otherwise(0))
    values = [size, share("[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"), share("[0-9]"), share("[A-Z]"),
              F.size(F.array_distinct(F.split(found, ""))) / size, in_words / size, share("[/_-]"), before.rlike(IN_A_PATH),
              before.rlike(ASSIGNED), F.right(before, F.lit(24)).rlike(SECRET_WORDS), before.rlike(BEARER), found.rlike("^" + KNOWN_KEY),
              found.rlike("[^0-9+/_=-]"), after.rlike("""^["']""")]
    return F.array(*[v.cast("double") for v in values])


def evidence() -> Column:
    """What settles a finding by its surroundings, else null.

    ``format`` (a key of a known format), ``bearer`` (a bearer token) and ``named`` (a value that is assigned to a name for secrets and is no plain
    number) speak for a secret; ``path`` (part of a path) and ``number`` (any other plain number) against it.
    """
    named = F.col("before").rlike(ASSIGNED) & F.right("before", F.lit(24)).rlike(SECRET_WORDS)
    number = ~F.col("candidate").rlike("[^0-9+/_=-]")
    return (F.when(F.col("candidate").rlike("^" + KNOWN_KEY), "format").when(F.col("before").rlike(BEARER), "bearer").when(named & ~number, "named")
            .when(F.col("before").rlike(IN_A_PATH), "path").when(number & ~named, "number"))


def label_findings(findings: DataFrame) -> DataFrame:
    """Add ``evidence`` and the ``label`` that follows from it, and leave out findings without any."""
    return findings.withColumn("evidence", evidence()).where("evidence is not null").withColumn(
        "label", F.col("evidence").isin("format", "bearer", "named").cast("double"))


def _training_findings(findings: DataFrame, labelled: DataFrame | None, seen: Column) -> DataFrame:
    """At most ``TRAINING_FINDINGS`` labelled findings with their features.  Equal findings, as in copies of a text, count once."""
    known = labelled if labelled is not None else label_findings(findings)
    kind = F.col("evidence") if "evidence" in known.columns else F.col("label").cast("string")
    return stored(known.select(array_to_vector(seen).alias("features"), F.col("label").cast("double").alias("label"), kind.alias("evidence"),
                               F.xxhash64("candidate", "before").alias("draw"))
                  .dropDuplicates(["draw", "label"]).orderBy("draw", "label").limit(TRAINING_FINDINGS), "training")


def _forest(sample: DataFrame) -> RandomForestClassificationModel | float:
    """A forest in which every kind of evidence weighs the same, or the only label if all are alike (0 without any)."""
    kinds = sample.groupBy("evidence", "label").count().collect()
    if len({k["label"] for k in kinds}) < 2:
        return float(sum({k["label"] for k in kinds}))
    weight = F.lit(0.0)
    for k in kinds:
        weight = F.when((F.col("evidence") == k["evidence"]) & (F.col("label") == k["label"]), 1_000 / k["count"]).otherwise(weight)
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=11, featuresCol="features", labelCol="label", weightCol="weight").fit(
        sample.withColumn("weight", weight))


def _judged(findings: DataFrame, forest: RandomForestClassificationModel | float) -> DataFrame:
    if isinstance(forest, float):
        judged = findings.withColumn("probability", F.lit(forest))
    else:
        judged = forest.transform(findings).withColumn("probability", vector_to_array("probability")[1])
    return judged.withColumn("is_secret", F.col("probability") > 0.5)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """One row per candidate with its ``probability`` and ``is_secret``, as the forest judges it.

    ``labelled`` holds findings with a ``label`` to train on; without it :func:`label_findings` labels those of ``docs``.  At most
    ``TRAINING_FINDINGS`` are used.  If they are all alike, that label stands for every candidate; if
    there are none, no candidate is a secret.  Null and empty texts have no candidates; each repeated row has its own.
    """
    findings = stored(find_candidates(docs), "findings")
    seen = features(frequent_words(findings))
    forest = _forest(_training_findings(findings, labelled, seen))
    return _judged(findings.withColumn("features", array_to_vector(seen)), forest).select(*findings.columns, "probability", "is_secret")


def held_back_results(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """How a forest trained on four fifths of the labelled findings judges the last fifth: ``evidence``, ``label``, ``is_secret``, ``findings``."""
    findings = stored(find_candidates(docs), "findings")
    sample = _training_findings(findings, labelled, features(frequent_words(findings)))
    held_back = F.pmod("draw", F.lit(5)) == 0
    judged = _judged(sample.where(held_back), _forest(sample.where(~held_back)))
    return judged.groupBy("evidence", "label", "is_secret").agg(F.count(F.lit(1)).alias("findings"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK`` and ``n_chars`` brought up to date; nothing else changes."""
    secrets = scan_secrets(docs).where("is_secret").groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        "row", F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64("row.text").alias("version"))
    found = F.regexp_extract_all("row.text", F.lit(CANDIDATE), F.lit(0))
    masked = F.array_join(F.transform(F.split("row.text", CANDIDATE, -1), lambda part, i: F.concat(part, F.when(
        i == F.size(found), "").when(F.array_contains("places", i), MASK).otherwise(F.get(found, i)))), "")
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(masked)
    joined = rows.join(secrets, ["doc_id", "version"], "left").select("row", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return joined.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
