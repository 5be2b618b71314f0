"""From a crawl's fetch log to typed records and the four normalised catalog tables.

The crawl log holds one row per HTTP attempt.  Each entity URL id gets one *selected payload*:
the non-null body of its status-200 attempt with the latest ``fetched_at`` (ties to the larger
``fetch_id``).  The selection is a ``max_by`` aggregate, so map-side partial aggregation
collapses a hot URL (a monitor polling one entity) before the shuffle; exact copies of a row
cannot change a maximum, so no separate de-duplication pass is needed.

Payload JSON is parsed once with a declared schema; unlisted fields (a long ``moves`` array)
are skipped by the parser.  Child arrays are read as ``array<variant>`` so that a mistyped
element only nulls its own fields instead of the whole array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.urls import url_id

# Declared payload schema: five scalars and three child arrays; other fields are ignored.
PAYLOAD_SCHEMA = ("id bigint, name variant, height int, weight int, base_experience int, "
                  "types array<variant>, stats array<variant>, abilities array<variant>")


def successful_fetches(fetches: DataFrame) -> DataFrame:
    """Status-200 attempts with a body, keyed by the URL id (URLs without one are skipped)."""
    return (fetches.where((F.col("status") == 200) & F.col("payload").isNotNull())
            .withColumn("url_id", url_id(F.col("url")))
            .where(F.col("url_id").isNotNull()))


def latest_payloads(fetches: DataFrame, by_run: bool = False) -> DataFrame:
    """One selected payload per URL id (per crawl run and URL id with ``by_run``)."""
    keys = ["crawl_run", "url_id"] if by_run else ["url_id"]
    best = (successful_fetches(fetches)
            .groupBy(*keys)
            .agg(F.max_by(F.struct("url", "fetch_id", "crawl_run", "fetched_at", "payload"),
                          F.struct("fetched_at", "fetch_id")).alias("best")))
    return best.select("url_id", "best.url", "best.fetch_id", "best.crawl_run",
                       "best.fetched_at", "best.payload")


def json_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def json_int32(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "int"))


def json_bool(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def variant_path(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


# Follows a text inside brackets; a text that closes the brackets itself keeps it from being read.
_END = "tessera:end"


def json_object(text: Column, fields: str) -> Column:
    """``fields`` of a text that is one JSON object and nothing else, else NULL.

    Spark stops reading at the end of the first value.  So the text is read as the first of two array elements; whatever
    follows its value makes the array invalid, or the second element is not the expected one.
    """
    schema = ", ".join(":".join(f.split(" ", 1)) for f in fields.split(", "))
    inside = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), f"array<struct<{schema}, `{_END}`:boolean>>",
                         {"allowSingleQuotes": "false"})
    return F.when((F.size(inside) == 2) & inside[1][_END] & inside[0][_END].isNull(), inside[0])


def json_array(text: Column) -> Column:
    """The elements of a text that is one JSON array and nothing else, as variants, else NULL."""
    inside = F.from_json(F.concat(F.lit("["), text, F.lit(f',["{_END}"]]')), "array<array<variant>>", {"allowSingleQuotes": "false"})
    return F.when((F.size(inside) == 2) & (json_string(F.get(inside[1], F.lit(0))) == _END), inside[0])


def typed_fields(j: Column) -> dict[str, Column]:
    """The columns of a typed record from a payload read with ``PAYLOAD_SCHEMA``.

    ``entity_id`` is the payload's ``id`` when it is a JSON integer; ``name`` only when it is a
    JSON string; height, weight and base experience only when they are integers within 32 bits.
    Array order and repeats are kept; a missing or NULL array is NULL.
    """
    return {
        "entity_id": j["id"], "name": json_string(j["name"]), "height": j["height"], "weight": j["weight"],
        "base_experience": j["base_experience"],
        "categories": F.transform(j["types"], lambda e: json_string(variant_path(e, "$.type.name"))),
        "metrics": F.transform(j["stats"], lambda e: F.struct(
            json_string(variant_path(e, "$.stat.name")).alias("name"),
            json_int32(variant_path(e, "$.base_stat")).alias("value"))),
        "traits": F.transform(j["abilities"], lambda e: F.struct(
            json_string(variant_path(e, "$.ability.name")).alias("name"),
            json_bool(variant_path(e, "$.is_hidden")).alias("is_hidden"))),
    }


def parse_payloads(selected: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Typed nested record per payload (see :func:`typed_fields`); a payload that is not a JSON object gives all-NULL fields."""
    parsed = selected.select("url_id", json_object(F.col(payload_col), PAYLOAD_SCHEMA).alias("j"))
    return parsed.select("url_id", *[c.alias(name) for name, c in typed_fields(F.col("j")).items()])


def entity_table(parsed: DataFrame) -> DataFrame:
    """Parent table: one row of scalar attributes per parsed record, all-NULL rows included."""
    return parsed.select("entity_id", "name", "height", "weight", "base_experience")


def category_table(parsed: DataFrame) -> DataFrame:
    """One row per listed category; empty or NULL arrays give no row, repeats are kept."""
    return parsed.select("entity_id", F.explode("categories").alias("category"))


def metric_table(parsed: DataFrame) -> DataFrame:
    """Long form: one row per listed metric with its integer value."""
    return (parsed.select("entity_id", F.explode("metrics").alias("m"))
            .select("entity_id", F.col("m.name").alias("metric"), F.col("m.value").alias("value")))


def trait_table(parsed: DataFrame) -> DataFrame:
    """One row per listed trait with its hidden flag; repeats are kept."""
    return (parsed.select("entity_id", F.explode("traits").alias("t"))
            .select("entity_id", F.col("t.name").alias("trait"), F.col("t.is_hidden").alias("is_hidden")))


def catalog_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """The four normalised tables by name."""
    return {"entity": entity_table(parsed), "category": category_table(parsed),
            "metric": metric_table(parsed), "trait": trait_table(parsed)}


# Strict normalisation ------------------------------------------------------------------------

_STRICT_SCHEMA = "types array<variant>, stats array<variant>, abilities array<variant>"
_REQUIRED_KEYS = ("name", "height", "weight")
_ARRAY_PATHS = {
    "types": ("$.type.name",),
    "stats": ("$.stat.name", "$.base_stat"),
    "abilities": ("$.ability.name", "$.is_hidden"),
}


def normalize_strict(selected: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Accept each payload or give the first reason it is rejected; never fails the job.

    Reasons, in order: ``invalid_json`` (not a JSON object), ``missing_field`` (no name,
    height or weight key; a null value is allowed) and ``bad_array`` (types, stats or
    abilities present but not an array, or an element lacking a required path).  A missing
    array counts as empty.  Valid rows carry the element counts.
    """
    arrays = json_object(F.col(payload_col), _STRICT_SCHEMA)
    keys = F.when(arrays.isNotNull(), F.json_object_keys(F.col(payload_col)))
    df = selected.select("url_id", "crawl_run", "fetch_id", F.col(payload_col).alias("payload"),
                         keys.alias("keys"), arrays.alias("a"))
    missing = F.lit(False)
    for k in _REQUIRED_KEYS:
        missing = missing | ~F.array_contains("keys", k)
    bad = F.lit(False)
    for name, paths in _ARRAY_PATHS.items():
        present = F.array_contains("keys", name)
        arr = F.col(f"a.{name}")
        ok_elements = F.forall(arr, _all_present(paths))
        bad = bad | (present & (arr.isNull() | ~ok_elements))
    reason = (F.when(F.col("keys").isNull(), F.lit("invalid_json"))
              .when(missing, F.lit("missing_field"))
              .when(bad, F.lit("bad_array")))
    out = df.withColumn("reason", reason)
    valid = F.col("reason").isNull()

    def count(name):
        arr = F.col(f"a.{name}")
        return F.when(valid, F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0)))

    return out.select(
        "url_id", valid.alias("valid"), "reason",
        count("types").cast("int").alias("categories"),
        count("stats").cast("int").alias("metrics"),
        count("abilities").cast("int").alias("traits"),
        "payload")


def _all_present(paths):
    """A predicate on one array element: every path is present (a JSON null counts)."""
    def check(e: Column) -> Column:
        cond = F.lit(True)
        for p in paths:
            cond = cond & F.variant_get(e, p, "variant").isNotNull()
        return cond
    return check
