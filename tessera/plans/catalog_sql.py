"""Reference SQL (DuckDB dialect) for the catalog queries, used to test the Spark plans.

Each constant is a standalone query over views named after the tables (``catalog_fetches``).
They restate what each query returns in plain SQL -- windows and joins over exploded tables --
independently of the one-pass Spark plans.
"""

from __future__ import annotations


def _capitalise_runs(expr: str) -> str:
    """SQL that upper-cases the first letter of every letter run of ``expr`` and lower-cases the rest."""
    letter = "regexp_matches(substr({s}, {i}, 1), '^\\p{{L}}$')"
    cur = letter.format(s=expr, i="i")
    prev = letter.format(s=expr, i="i - 1")
    return (f"CASE WHEN {expr} IS NOT NULL THEN array_to_string(list_transform(generate_series(1, length({expr})), "
            f"lambda i: CASE WHEN {cur} THEN CASE WHEN i = 1 OR NOT {prev} THEN upper(substr({expr}, i, 1)) "
            f"ELSE lower(substr({expr}, i, 1)) END ELSE substr({expr}, i, 1) END), '') END")


_INT = "('UBIGINT', 'BIGINT')"

SELECTED_CTE = """
WITH k AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_extract(url, '([^/]*)/*$', 1), '[0-9]+')
                 THEN TRY_CAST(regexp_extract(url, '([^/]*)/*$', 1) AS BIGINT) END AS url_id
  FROM catalog_fetches WHERE status = 200 AND payload IS NOT NULL
), selected AS (
  SELECT url_id, url, fetch_id, crawl_run, fetched_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY url_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM k WHERE url_id IS NOT NULL) WHERE rn = 1
)"""

PARSED_CTE = SELECTED_CTE + f""", js AS (
  SELECT url_id, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j
  FROM selected
), parsed AS (
  SELECT url_id,
    CASE WHEN json_type(j, '$.id') IN {_INT} THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS entity_id,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN json_type(j, '$.height') IN {_INT} THEN TRY_CAST(json_extract(j, '$.height') AS INTEGER) END AS height,
    CASE WHEN json_type(j, '$.weight') IN {_INT} THEN TRY_CAST(json_extract(j, '$.weight') AS INTEGER) END AS weight,
    CASE WHEN json_type(j, '$.base_experience') IN {_INT}
         THEN TRY_CAST(json_extract(j, '$.base_experience') AS INTEGER) END AS base_experience,
    CASE WHEN json_type(j, '$.types') = 'ARRAY' THEN list_transform(json_extract(j, '$.types[*]'),
      lambda e: CASE WHEN json_type(e, '$.type.name') = 'VARCHAR' THEN json_extract_string(e, '$.type.name') END) END AS categories,
    CASE WHEN json_type(j, '$.stats') = 'ARRAY' THEN list_transform(json_extract(j, '$.stats[*]'),
      lambda e: {{'name': CASE WHEN json_type(e, '$.stat.name') = 'VARCHAR' THEN json_extract_string(e, '$.stat.name') END,
             'value': CASE WHEN json_type(e, '$.base_stat') IN {_INT} THEN TRY_CAST(json_extract(e, '$.base_stat') AS INTEGER) END}}) END AS metrics,
    CASE WHEN json_type(j, '$.abilities') = 'ARRAY' THEN list_transform(json_extract(j, '$.abilities[*]'),
      lambda e: {{'name': CASE WHEN json_type(e, '$.ability.name') = 'VARCHAR' THEN json_extract_string(e, '$.ability.name') END,
             'is_hidden': CASE WHEN json_type(e, '$.is_hidden') = 'BOOLEAN' THEN CAST(json_extract(e, '$.is_hidden') AS BOOLEAN) END}}) END AS traits
  FROM js
), entity_table AS (
  SELECT entity_id, name, height, weight, base_experience FROM parsed
), category_table AS (
  SELECT entity_id, unnest(categories) AS category FROM parsed
), metric_table AS (
  SELECT entity_id, m.name AS metric, m.value AS value FROM (SELECT entity_id, unnest(metrics) AS m FROM parsed)
), trait_table AS (
  SELECT entity_id, t.name AS trait, t.is_hidden AS is_hidden FROM (SELECT entity_id, unnest(traits) AS t FROM parsed)
), totals AS (
  SELECT entity_id, CAST(SUM(value) AS BIGINT) AS metric_total FROM metric_table
  WHERE entity_id IS NOT NULL GROUP BY entity_id
), cat_counts AS (
  SELECT entity_id, COUNT(category) AS category_count FROM category_table
  WHERE entity_id IS NOT NULL GROUP BY entity_id
), trait_counts AS (
  SELECT entity_id, COUNT(trait) AS trait_count FROM trait_table
  WHERE entity_id IS NOT NULL GROUP BY entity_id
), names AS (
  SELECT entity_id, MIN(name) AS name FROM entity_table WHERE entity_id IS NOT NULL GROUP BY entity_id
), q1 AS (
  SELECT t.entity_id, t.metric_total, c.category_count, (SELECT AVG(metric_total) FROM totals) AS mean_total
  FROM totals t JOIN cat_counts c USING (entity_id)
  WHERE c.category_count > 1 AND t.metric_total > (SELECT AVG(metric_total) FROM totals)
), exclusive AS (
  SELECT t.trait FROM trait_table t JOIN cat_counts c USING (entity_id)
  WHERE t.trait IS NOT NULL AND c.category_count >= 1
  GROUP BY t.trait HAVING MIN(c.category_count) > 1
), profile AS (
  SELECT e.entity_id, COALESCE(c.category_count, 0) AS category_count, COALESCE(t.trait_count, 0) AS trait_count,
         COALESCE(m.metric_total, 0) AS metric_total
  FROM (SELECT DISTINCT entity_id FROM entity_table WHERE entity_id IS NOT NULL) e
  LEFT JOIN cat_counts c USING (entity_id) LEFT JOIN trait_counts t USING (entity_id) LEFT JOIN totals m USING (entity_id)
), top5 AS (
  SELECT CAST(row_number() OVER (ORDER BY 200 * category_count + 100 * trait_count + metric_total DESC, entity_id) AS INTEGER) AS rank,
         p.entity_id, n.name, (200 * category_count + 100 * trait_count + metric_total) / 100 AS score,
         category_count, trait_count, metric_total
  FROM profile p LEFT JOIN names n USING (entity_id)
  ORDER BY 200 * category_count + 100 * trait_count + metric_total DESC, p.entity_id LIMIT 5
)"""

LATEST_PAYLOADS_SQL = SELECTED_CTE + "\nSELECT url_id, url, fetch_id, crawl_run, fetched_at, payload FROM selected"

ID_FROM_URL_SQL = """
SELECT url, CASE WHEN regexp_full_match(regexp_extract(url, '([^/]*)/*$', 1), '[0-9]+')
                 THEN TRY_CAST(regexp_extract(url, '([^/]*)/*$', 1) AS BIGINT) END AS url_id
FROM (SELECT DISTINCT url FROM catalog_fetches)"""

FETCH_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM catalog_fetches),
last AS (
  SELECT crawl_run, url, status, error FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_run, url ORDER BY attempt DESC, fetched_at DESC, fetch_id DESC) AS rn
    FROM d) WHERE rn = 1)
SELECT d.crawl_run, d.url, COUNT(DISTINCT fetch_id) AS attempts, MIN(l.status) AS final_status, MIN(l.error) AS final_error,
       COALESCE(bool_or(d.status = 200 AND d.payload IS NOT NULL), false) AS succeeded, MIN(fetched_at) AS first_at, MAX(fetched_at) AS last_at
FROM d JOIN last l ON d.crawl_run = l.crawl_run AND d.url = l.url
GROUP BY d.crawl_run, d.url"""

CRAWL_RETRY_DELAYS_SQL = """
WITH d AS (SELECT DISTINCT crawl_run, url, fetch_id, attempt, status, fetched_at FROM catalog_fetches),
r AS (SELECT n.crawl_run, n.fetch_id, n.status AS outcome, n.fetched_at AS retried_at,
             arg_max(struct_pack(status := f.status, at := f.fetched_at), (f.fetched_at, f.fetch_id)) AS f
      FROM d n JOIN d f ON f.crawl_run = n.crawl_run AND f.url = n.url AND f.attempt = n.attempt - 1
       AND (f.fetched_at < n.fetched_at OR (f.fetched_at = n.fetched_at AND f.fetch_id < n.fetch_id))
       AND (f.status IS NULL OR f.status NOT IN (200, 404))
      WHERE n.attempt > 1 GROUP BY ALL),
s AS (SELECT crawl_run, f.status AS status, outcome, (epoch_us(retried_at) - epoch_us(f.at)) / 1e6 AS seconds FROM r)
SELECT crawl_run, status, COUNT(*) AS retries, COUNT(*) FILTER (WHERE outcome = 200) AS recovered, MIN(seconds) AS min_seconds,
       median(seconds) AS median_seconds, AVG(seconds) AS mean_seconds, MAX(seconds) AS max_seconds
FROM s GROUP BY crawl_run, status"""

CRAWL_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM catalog_fetches),
u AS (SELECT crawl_run, url, COUNT(DISTINCT fetch_id) AS n,
             COALESCE(bool_or(status = 200 AND payload IS NOT NULL), false) AS ok FROM d GROUP BY crawl_run, url)
SELECT u.crawl_run, COUNT(*) AS urls, COUNT(*) FILTER (WHERE ok) AS fetched, COUNT(*) FILTER (WHERE NOT ok) AS failed,
       COUNT(*) FILTER (WHERE n > 1) AS retried,
       (SELECT COUNT(DISTINCT fetch_id) FROM d WHERE d.crawl_run = u.crawl_run) AS attempts,
       (SELECT COUNT(DISTINCT fetch_id) FROM d WHERE d.crawl_run = u.crawl_run AND status = 200) AS status_200,
       (SELECT COUNT(DISTINCT fetch_id) FROM d WHERE d.crawl_run = u.crawl_run AND status = 404) AS status_404,
       (SELECT COUNT(DISTINCT fetch_id) FROM d WHERE d.crawl_run = u.crawl_run AND status NOT IN (200, 404)) AS status_other,
       (SELECT COUNT(DISTINCT fetch_id) FROM d WHERE d.crawl_run = u.crawl_run AND status IS NULL) AS no_status
FROM u GROUP BY u.crawl_run"""

METRIC_CHANGE_AUDIT_SQL = """
WITH k AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_extract(url, '([^/]*)/*$', 1), '[0-9]+')
                 THEN TRY_CAST(regexp_extract(url, '([^/]*)/*$', 1) AS BIGINT) END AS url_id
  FROM catalog_fetches WHERE status = 200 AND payload IS NOT NULL
), sel AS (
  SELECT url_id, crawl_run, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_run, url_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM k WHERE url_id IS NOT NULL) WHERE rn = 1
), obj AS (
  SELECT url_id, crawl_run, TRY_CAST(payload AS JSON) AS j FROM sel WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
), runs AS (
  SELECT url_id, crawl_run, lag(crawl_run) OVER (PARTITION BY url_id ORDER BY crawl_run) AS previous_run FROM obj
), m AS (
  SELECT url_id, crawl_run, e.name AS metric, e.value AS value FROM (
    SELECT url_id, crawl_run, unnest(CASE WHEN json_type(j, '$.stats') = 'ARRAY' THEN list_transform(json_extract(j, '$.stats[*]'),
      lambda x: {'name': CASE WHEN json_type(x, '$.stat.name') = 'VARCHAR' THEN json_extract_string(x, '$.stat.name') END,
            'value': CASE WHEN json_type(x, '$.base_stat') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(x, '$.base_stat') AS INTEGER) END}) END) AS e
    FROM obj)
), once AS (
  SELECT url_id, crawl_run, metric, MIN(value) AS value FROM m WHERE metric IS NOT NULL
  GROUP BY url_id, crawl_run, metric HAVING COUNT(*) = 1
)
SELECT r.url_id, r.crawl_run, r.previous_run, n.metric, o.value AS old_value, n.value AS new_value
FROM runs r JOIN once n ON n.url_id = r.url_id AND n.crawl_run = r.crawl_run
JOIN once o ON o.url_id = r.url_id AND o.crawl_run = r.previous_run AND o.metric = n.metric
WHERE o.value IS DISTINCT FROM n.value"""

PARSE_PAYLOADS_SQL = PARSED_CTE + """
SELECT url_id, entity_id, name, height, weight, base_experience, categories, metrics, traits FROM parsed"""

ENTITY_TABLE_SQL = PARSED_CTE + "\nSELECT * FROM entity_table"
CATEGORY_TABLE_SQL = PARSED_CTE + "\nSELECT * FROM category_table"
METRIC_TABLE_SQL = PARSED_CTE + "\nSELECT * FROM metric_table"
TRAIT_TABLE_SQL = PARSED_CTE + "\nSELECT * FROM trait_table"

METRIC_TOTALS_SQL = PARSED_CTE + "\nSELECT entity_id, metric_total FROM totals"

CATEGORY_COUNTS_SQL = PARSED_CTE + """
SELECT 'category' AS kind, entity_id, COUNT(category) AS count FROM category_table WHERE entity_id IS NOT NULL GROUP BY entity_id
UNION ALL
SELECT 'trait' AS kind, entity_id, COUNT(trait) AS count FROM trait_table WHERE entity_id IS NOT NULL GROUP BY entity_id"""

MEAN_METRIC_TOTAL_SQL = PARSED_CTE + """
SELECT CAST(AVG(metric_total) AS DOUBLE) AS mean_total, COUNT(metric_total) AS entities FROM totals"""

TRAIT_HOLDERS_SQL = PARSED_CTE + """
SELECT trait, COUNT(DISTINCT entity_id) AS holders, COUNT(*) AS rows
FROM trait_table WHERE entity_id IS NOT NULL AND trait IS NOT NULL GROUP BY trait"""

ABOVE_AVERAGE_MULTI_CATEGORY_SQL = PARSED_CTE + "\nSELECT entity_id, metric_total, category_count, mean_total FROM q1"

ABOVE_AVERAGE_LEADERS_SQL = PARSED_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY metric_total DESC, entity_id) AS INTEGER) AS rank, q1.entity_id, n.name,
       {_capitalise_runs('n.name')} AS label, metric_total, category_count
FROM q1 LEFT JOIN names n USING (entity_id)
ORDER BY metric_total DESC, entity_id LIMIT 15"""

EXCLUSIVE_TRAITS_SQL = PARSED_CTE + "\nSELECT trait FROM exclusive"

EXCLUSIVE_TRAIT_POPULARITY_SQL = PARSED_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY holders DESC, trait) AS INTEGER) AS rank, trait,
       {_capitalise_runs("replace(trait, '-', ' ')")} AS label, holders
FROM (SELECT x.trait, COUNT(DISTINCT t.entity_id) AS holders FROM exclusive x
      JOIN trait_table t ON t.trait = x.trait AND t.entity_id IS NOT NULL GROUP BY x.trait)
ORDER BY holders DESC, trait LIMIT 15"""

WEIGHTED_TOP_K_SQL = PARSED_CTE + "\nSELECT * FROM top5"

SCORE_BREAKDOWN_SQL = PARSED_CTE + f"""
SELECT rank, entity_id, {_capitalise_runs('name')} AS label, part, points FROM (
  SELECT rank, entity_id, name, 'category_points' AS part, CAST(2 * category_count AS DOUBLE) AS points FROM top5
  UNION ALL SELECT rank, entity_id, name, 'trait_points', CAST(trait_count AS DOUBLE) FROM top5
  UNION ALL SELECT rank, entity_id, name, 'metric_points', metric_total / 100 FROM top5)"""

ENTITY_PROFILE_SQL = PARSED_CTE + "\nSELECT * FROM profile"

CATEGORY_COMBINATIONS_SQL = PARSED_CTE + """
SELECT categories, COUNT(*) AS entities FROM (
  SELECT entity_id, list_sort(list(DISTINCT category)) AS categories FROM category_table
  WHERE entity_id IS NOT NULL AND category IS NOT NULL GROUP BY entity_id)
GROUP BY categories"""

METRIC_MEANS_BY_CATEGORY_SQL = PARSED_CTE + """
SELECT c.category, m.metric, CAST(AVG(m.value) AS DOUBLE) AS mean_value, COUNT(DISTINCT m.entity_id) AS entities
FROM (SELECT DISTINCT entity_id, category FROM category_table WHERE entity_id IS NOT NULL AND category IS NOT NULL) c
JOIN metric_table m ON m.entity_id = c.entity_id AND m.value IS NOT NULL
GROUP BY c.category, m.metric"""

DISPLAY_LABEL_SQL = PARSED_CTE + f"""
SELECT kind, name, CASE WHEN kind = 'trait' THEN {_capitalise_runs("replace(name, '-', ' ')")}
                        ELSE {_capitalise_runs('name')} END AS label FROM (
  SELECT DISTINCT 'entity' AS kind, name FROM entity_table WHERE name IS NOT NULL
  UNION SELECT DISTINCT 'trait' AS kind, trait FROM trait_table WHERE trait IS NOT NULL)"""

CHECK_NOT_NULL_SQL = PARSED_CTE + """
SELECT 'entity' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE entity_id IS NULL) AS violations,
       COUNT(*) FILTER (WHERE entity_id IS NULL) = 0 AS passed FROM entity_table
UNION ALL SELECT 'category', COUNT(*), COUNT(*) FILTER (WHERE entity_id IS NULL OR category IS NULL),
       COUNT(*) FILTER (WHERE entity_id IS NULL OR category IS NULL) = 0 FROM category_table
UNION ALL SELECT 'metric', COUNT(*), COUNT(*) FILTER (WHERE entity_id IS NULL OR metric IS NULL),
       COUNT(*) FILTER (WHERE entity_id IS NULL OR metric IS NULL) = 0 FROM metric_table
UNION ALL SELECT 'trait', COUNT(*), COUNT(*) FILTER (WHERE entity_id IS NULL OR trait IS NULL),
       COUNT(*) FILTER (WHERE entity_id IS NULL OR trait IS NULL) = 0 FROM trait_table"""

CHECK_FOREIGN_KEY_SQL = PARSED_CTE + """, parents AS (SELECT DISTINCT entity_id FROM entity_table WHERE entity_id IS NOT NULL)
SELECT 'category' AS table_name, entity_id FROM (SELECT DISTINCT entity_id FROM category_table) c
  WHERE entity_id IS NULL OR entity_id NOT IN (SELECT entity_id FROM parents)
UNION ALL SELECT 'metric', entity_id FROM (SELECT DISTINCT entity_id FROM metric_table) c
  WHERE entity_id IS NULL OR entity_id NOT IN (SELECT entity_id FROM parents)
UNION ALL SELECT 'trait', entity_id FROM (SELECT DISTINCT entity_id FROM trait_table) c
  WHERE entity_id IS NULL OR entity_id NOT IN (SELECT entity_id FROM parents)"""

CHECK_CARDINALITY_SQL = PARSED_CTE + """, m AS (SELECT entity_id, COUNT(*) AS n FROM metric_table GROUP BY entity_id)
SELECT COALESCE(p.entity_id, m.entity_id) AS entity_id, COALESCE(m.n, 0) AS metric_rows
FROM (SELECT DISTINCT entity_id FROM entity_table) p FULL OUTER JOIN m ON p.entity_id IS NOT DISTINCT FROM m.entity_id
WHERE COALESCE(m.n, 0) <> 6"""

NORMALIZE_STRICT_SQL = SELECTED_CTE + """, j AS (
  SELECT url_id, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j FROM selected
), r AS (
  SELECT url_id, j, CASE
    WHEN j IS NULL THEN 'invalid_json'
    WHEN NOT (list_contains(json_keys(j), 'name') AND list_contains(json_keys(j), 'height')
              AND list_contains(json_keys(j), 'weight')) THEN 'missing_field'
    WHEN (list_contains(json_keys(j), 'types') AND (json_type(j, '$.types') <> 'ARRAY' OR NOT COALESCE(list_bool_and(
            list_transform(json_extract(j, '$.types[*]'), lambda e: json_extract(e, '$.type.name') IS NOT NULL)), true)))
      OR (list_contains(json_keys(j), 'stats') AND (json_type(j, '$.stats') <> 'ARRAY' OR NOT COALESCE(list_bool_and(
            list_transform(json_extract(j, '$.stats[*]'), lambda e: json_extract(e, '$.stat.name') IS NOT NULL
                                                              AND json_extract(e, '$.base_stat') IS NOT NULL)), true)))
      OR (list_contains(json_keys(j), 'abilities') AND (json_type(j, '$.abilities') <> 'ARRAY' OR NOT COALESCE(list_bool_and(
            list_transform(json_extract(j, '$.abilities[*]'), lambda e: json_extract(e, '$.ability.name') IS NOT NULL
                                                                  AND json_extract(e, '$.is_hidden') IS NOT NULL)), true)))
      THEN 'bad_array' END AS reason
  FROM j)
SELECT url_id, reason IS NULL AS valid, reason,
  CASE WHEN reason IS NULL THEN CAST(COALESCE(json_array_length(j, '$.types'), 0) AS INTEGER) END AS categories,
  CASE WHEN reason IS NULL THEN CAST(COALESCE(json_array_length(j, '$.stats'), 0) AS INTEGER) END AS metrics,
  CASE WHEN reason IS NULL THEN CAST(COALESCE(json_array_length(j, '$.abilities'), 0) AS INTEGER) END AS traits
FROM r"""

CATALOG_RUN_UPSERT_SQL = SELECTED_CTE + "\nSELECT url_id, fetch_id, crawl_run, fetched_at, payload FROM selected"

CATALOG_INGEST_SQL = PARSED_CTE + """
SELECT 'entity_id_not_null' AS "check", COUNT(*) FILTER (WHERE entity_id IS NULL) AS violations FROM entity_table
UNION ALL SELECT 'category_keys_not_null', COUNT(*) FILTER (WHERE entity_id IS NULL OR category IS NULL) FROM category_table
UNION ALL SELECT 'category_entity_exists', COUNT(*) FROM (SELECT DISTINCT entity_id FROM category_table) c
  WHERE entity_id IS NULL OR entity_id NOT IN (SELECT entity_id FROM entity_table WHERE entity_id IS NOT NULL)
UNION ALL SELECT 'metric_count_is_6', COUNT(*) FROM (SELECT entity_id FROM metric_table GROUP BY entity_id HAVING COUNT(*) <> 6)"""
CATALOG_INGEST_SQL = "SELECT \"check\", violations, violations = 0 AS passed FROM (" + CATALOG_INGEST_SQL + "\n)"

METRIC_OUTLIERS_SQL = PARSED_CTE + """, ev AS (
  SELECT entity_id, metric, AVG(value) AS value FROM metric_table
  WHERE entity_id IS NOT NULL AND value IS NOT NULL GROUP BY entity_id, metric
), st AS (SELECT metric, AVG(value) AS mean_value, STDDEV_POP(value) AS stddev FROM ev GROUP BY metric)
SELECT ev.entity_id, ev.metric, ev.value, st.mean_value, st.stddev, (ev.value - st.mean_value) / st.stddev AS z_score
FROM ev JOIN st ON ev.metric IS NOT DISTINCT FROM st.metric
WHERE st.stddev > 0 AND abs((ev.value - st.mean_value) / st.stddev) > 3"""

_METRIC_NAMES = ("vigor", "power", "guard", "focus", "resolve", "agility")

_POINTS_CTE = PARSED_CTE + f""", points AS (
  SELECT e.entity_id, e.name, {", ".join(f"COALESCE(MAX(m.value) FILTER (WHERE m.metric = '{m}'), 0) AS {m}" for m in _METRIC_NAMES)}
  FROM names e LEFT JOIN metric_table m ON m.entity_id = e.entity_id GROUP BY e.entity_id, e.name
)"""

UNDOMINATED_ENTITIES_SQL = _POINTS_CTE + f"""
SELECT * FROM points p WHERE NOT EXISTS (
  SELECT 1 FROM points o WHERE {" AND ".join(f"o.{m} >= p.{m}" for m in _METRIC_NAMES)}
    AND ({" OR ".join(f"o.{m} > p.{m}" for m in _METRIC_NAMES)}))"""

SIMILAR_ENTITIES_SQL = PARSED_CTE + f""", points AS (
  SELECT entity_id, {", ".join(f"MAX(value) FILTER (WHERE metric = '{m}') AS {m}" for m in _METRIC_NAMES)}
  FROM metric_table WHERE entity_id IS NOT NULL GROUP BY entity_id
), whole AS (SELECT * FROM points WHERE {" AND ".join(f"{m} IS NOT NULL" for m in _METRIC_NAMES)}),
pairs AS (
  SELECT a.entity_id, b.entity_id AS similar_id, sqrt({" + ".join(f"(a.{m} - b.{m}) ** 2" for m in _METRIC_NAMES)}) AS distance
  FROM whole a JOIN whole b ON a.entity_id <> b.entity_id)
SELECT entity_id, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY distance, similar_id) AS INTEGER) AS rank, similar_id, distance
FROM pairs QUALIFY rank <= 5"""
