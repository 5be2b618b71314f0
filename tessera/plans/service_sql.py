"""Reference SQL (DuckDB dialect) for the service queries, used to test the Spark plans.

Versions in force are restated as correlated subqueries (count the loads at or before a time,
take the last event at or before it) rather than as the interval join the Spark plans use.
"""

from __future__ import annotations

from tessera.functions.text import WHITESPACE_CODE_POINTS

_WS = " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS)
_ALLOWED = "('ner_web_sm', 'ner_web_md', 'ner_web_lg', 'ner_web_trf')"
_DAY_MICROS = 86_400_000_000

EVENTS_CTE = """
WITH e AS (SELECT DISTINCT event_id, ts, model, action FROM model_lifecycle)"""

REQUESTS_CTE = EVENTS_CTE + f""", r AS (
  SELECT DISTINCT request_id, ts, received_at, model, text FROM ner_requests
), a AS (
  SELECT r.*, trim(r.text, {_WS}) AS stripped,
    (SELECT COUNT(*) FROM e WHERE e.model = r.model AND e.action = 'load' AND e.ts <= r.ts) AS loads,
    (SELECT action FROM e WHERE e.model = r.model AND e.ts <= r.ts ORDER BY e.ts DESC, e.event_id DESC LIMIT 1) AS last_action
  FROM r
), v AS (
  SELECT *,
    CASE WHEN text IS NULL OR model IS NULL THEN 'invalid'
         WHEN stripped = '' THEN 'empty'
         WHEN model NOT IN {_ALLOWED} THEN 'unsupported'
         WHEN last_action = 'delete' THEN 'deleted'
         WHEN last_action IS NULL THEN 'not_available'
         ELSE 'ok' END AS outcome,
    CASE WHEN model IN {_ALLOWED} AND loads > 0 THEN CAST(loads AS VARCHAR) ELSE 'unknown' END AS model_version,
    COALESCE(model IN {_ALLOWED} AND last_action = 'load', false) AS available
  FROM a
)"""

MODEL_VERSIONS_SQL = EVENTS_CTE + """
SELECT l.model, CAST((SELECT COUNT(*) FROM e x WHERE x.model = l.model AND x.action = 'load'
                      AND (x.ts < l.ts OR (x.ts = l.ts AND x.event_id <= l.event_id))) AS VARCHAR) AS version,
       CASE WHEN NOT EXISTS (SELECT 1 FROM e x WHERE x.model = l.model
                             AND (x.ts > l.ts OR (x.ts = l.ts AND x.event_id > l.event_id)))
            THEN 'Production' ELSE 'Archived' END AS stage,
       CAST(l.event_id AS VARCHAR) AS run_id, l.ts AS created_at
FROM e l WHERE l.action = 'load'"""

ACTIVE_MODELS_SQL = MODEL_VERSIONS_SQL.replace("SELECT l.model,", "SELECT l.event_id, l.model,", 1).replace(
    EVENTS_CTE, EVENTS_CTE + ", mv AS (", 1) + """
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY stage = 'Production' DESC,
                                              CAST(version AS INTEGER) DESC) AS rn FROM mv) WHERE rn = 1
)
SELECT model, version, stage, run_id, created_at,
       strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN microsecond(created_at) % 1000000 <> 0
               THEN '.' || lpad(CAST(microsecond(created_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       || '+00:00' AS created_at_iso,
       (SELECT action FROM e WHERE e.model = best.model ORDER BY ts DESC, event_id DESC LIMIT 1) = 'load' AS loaded
FROM best"""

VERSION_AT_REQUEST_SQL = REQUESTS_CTE + "\nSELECT request_id, model, model_version, available FROM v"

VALIDATE_REQUESTS_SQL = REQUESTS_CTE + "\nSELECT request_id, outcome, CAST(length(stripped) AS INTEGER) AS text_length FROM v"

STRIP_TEXT_SQL = f"""
SELECT request_id, trim(text, {_WS}) AS stripped, CAST(length(trim(text, {_WS})) AS INTEGER) AS length
FROM (SELECT DISTINCT request_id, text FROM ner_requests) WHERE text IS NOT NULL"""

REQUEST_OUTCOMES_DAILY_SQL = REQUESTS_CTE + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, model, outcome, COUNT(*) AS requests FROM v GROUP BY ALL"""

VERSION_USAGE_SQL = REQUESTS_CTE + """
SELECT model, model_version, COUNT(*) AS requests, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM v WHERE outcome = 'ok' GROUP BY model, model_version"""

LATE_REQUESTS_SQL = """
SELECT request_id, MIN(ts) AS ts, MIN(received_at) AS received_at,
       (epoch_us(MIN(received_at)) - epoch_us(MIN(ts))) / 1e6 AS delay_seconds, COUNT(*) AS deliveries
FROM ner_requests GROUP BY request_id
HAVING (epoch_us(MIN(received_at)) - epoch_us(MIN(ts))) / 1e6 > 3600 OR COUNT(*) > 1"""

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_PATTERN = r"\$[0-9,.]*[0-9]|(?:" + _MONTHS + ") [0-9]+"

EXTRACT_PATTERN_SPANS_SQL = f"""
WITH t AS (
  SELECT request_id, trim(text, {_WS}) AS s FROM (SELECT DISTINCT request_id, text FROM ner_requests)
  WHERE text IS NOT NULL AND trim(text, {_WS}) <> ''
), m AS (
  SELECT request_id, regexp_extract_all(s, '{_PATTERN}') AS ms, regexp_split_to_array(s, '{_PATTERN}') AS gaps FROM t
), spans AS (
  SELECT request_id, unnest(list_transform(generate_series(1, len(ms)), lambda i: {{
      'text': ms[i],
      'start': list_sum(list_transform(gaps[1:i], lambda g: length(g)))
               + COALESCE(list_sum(list_transform(ms[1:i - 1], lambda x: length(x))), 0)}})) AS sp
  FROM m WHERE len(ms) > 0
)
SELECT request_id, CASE WHEN starts_with(sp.text, '$') THEN 'MONEY' ELSE 'DATE' END AS label, sp.text AS text,
       CAST(sp.start AS INTEGER) AS start, CAST(sp.start + length(sp.text) AS INTEGER) AS "end"
FROM spans"""

HISTORY_LIST_SQL = """
SELECT row_number() OVER (ORDER BY ts DESC, seq DESC) AS position, seq, id, model, ts, COUNT(*) OVER () AS total
FROM prediction_history"""

_LIVE = f"epoch_us(ts) + 7 * {_DAY_MICROS} > epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00')"

HISTORY_RETENTION_SQL = f"SELECT seq, id, model, ts FROM prediction_history WHERE {_LIVE}"

HISTORY_SUMMARY_SQL = EVENTS_CTE + f""", last AS (
  SELECT model, action FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY ts DESC, event_id DESC) AS rn FROM e)
  WHERE rn = 1
)
SELECT COUNT(*) AS lifetime, COUNT(*) FILTER (WHERE {_LIVE}) AS live,
       (SELECT COALESCE(list_sort(list(model)), []) FROM last WHERE action = 'load') AS loaded_models
FROM prediction_history"""

HISTORY_DECODE_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_dump),
j AS (SELECT *, TRY_CAST(output AS JSON) AS oj FROM d),
ok AS (
  SELECT * FROM j
  WHERE regexp_full_match(id, '[0-9]+') AND input_text IS NOT NULL AND model IS NOT NULL
    AND json_type(oj) = 'ARRAY'
    AND COALESCE(list_bool_and(list_transform(json_extract(oj, '$[*]'), lambda e: COALESCE(
          json_type(e, '$.label') = 'VARCHAR' AND json_type(e, '$.text') = 'VARCHAR'
          AND json_type(e, '$.start') IN ('UBIGINT', 'BIGINT') AND json_type(e, '$.end') IN ('UBIGINT', 'BIGINT'), false))), true)
    AND regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})')
    AND TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL
)
SELECT CAST(id AS BIGINT) AS seq, id, input_text, model, CAST(timestamp AS TIMESTAMPTZ) AS ts,
       list_transform(json_extract(oj, '$[*]'), lambda e: {'label': json_extract_string(e, '$.label'),
         'text': json_extract_string(e, '$.text'), 'start': CAST(json_extract(e, '$.start') AS INTEGER),
         'end': CAST(json_extract(e, '$.end') AS INTEGER)}) AS output
FROM ok"""

HISTORY_SPAN_AUDIT_SQL = """
SELECT seq, CAST(len(output) AS INTEGER) AS spans, CAST(bad AS INTEGER) AS bad FROM (
  SELECT seq, output, len(list_filter(output, lambda s: s.label IS NULL OR s.text IS NULL OR s.start IS NULL OR s."end" IS NULL
      OR s.start < 0 OR s."end" < s.start OR s."end" > length(input_text)
      OR substr(input_text, s.start + 1, s."end" - s.start) <> s.text)) AS bad
  FROM prediction_history)
WHERE bad > 0"""

TOP_SPAN_TEXTS_SQL = """
SELECT label, CAST(rank AS INTEGER) AS rank, text, occurrences FROM (
  SELECT label, text, COUNT(*) AS occurrences,
         row_number() OVER (PARTITION BY label ORDER BY COUNT(*) DESC, text) AS rank
  FROM (SELECT unnest(output, recursive := true) FROM prediction_history)
  WHERE label IS NOT NULL AND text IS NOT NULL GROUP BY label, text)
WHERE rank <= 10"""

LABEL_DISTRIBUTION_SQL = """
SELECT model, label, COUNT(*) AS spans, COUNT(DISTINCT seq) AS predictions
FROM (SELECT seq, model, unnest(output).label AS label FROM prediction_history) GROUP BY model, label"""

_VERSIONED = EVENTS_CTE + """, hv AS (
  SELECT h.*, (SELECT COUNT(*) FROM e WHERE e.model = h.model AND e.action = 'load' AND e.ts <= h.ts) AS loads
  FROM prediction_history h
), hv2 AS (SELECT *, CASE WHEN loads > 0 THEN CAST(loads AS VARCHAR) ELSE 'unknown' END AS model_version FROM hv)"""

LABEL_DISTRIBUTION_BY_VERSION_SQL = _VERSIONED + """
SELECT model, model_version, label, COUNT(*) AS spans
FROM (SELECT model, model_version, unnest(output).label AS label FROM hv2) GROUP BY ALL"""

LABEL_VOLUME_DAILY_SQL = _VERSIONED + """,
p AS (SELECT CAST(ts AS DATE) AS day, model, model_version, COUNT(*) AS predictions FROM hv2 GROUP BY ALL),
s AS (SELECT day, model, model_version, label, COUNT(*) AS spans
      FROM (SELECT CAST(ts AS DATE) AS day, model, model_version, unnest(output).label AS label FROM hv2) GROUP BY ALL)
SELECT day, model, model_version, label, spans, predictions FROM s JOIN p USING (day, model, model_version)"""

PREDICTION_METRICS_SQL = _VERSIONED + """
SELECT seq, model AS model_name, model_version,
       CASE WHEN len(output) = 0 THEN 'none' ELSE array_to_string(list_transform(output, lambda s: s.label), ',') END AS entity_labels,
       CAST(len(output) AS INTEGER) AS num_entities, CAST(length(input_text) AS INTEGER) AS input_length,
       'prediction' AS event
FROM hv2"""

HISTORY_APPEND_SQL = REQUESTS_CTE + """
SELECT (SELECT COALESCE(MAX(seq), 0) FROM prediction_history) + row_number() OVER (ORDER BY ts, request_id) AS seq,
       CAST((SELECT COALESCE(MAX(seq), 0) FROM prediction_history) + row_number() OVER (ORDER BY ts, request_id) AS VARCHAR) AS id,
       request_id, stripped AS input_text, model, ts
FROM v WHERE outcome = 'ok'"""

REQUEST_RATE_STREAM_SQL = REQUESTS_CTE + """
SELECT model, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start, COUNT(*) AS requests
FROM v WHERE outcome = 'ok' GROUP BY ALL"""

HISTORY_DECODE_FAULTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_dump),
j AS (SELECT *, TRY_CAST(output AS JSON) AS oj FROM d),
f AS (
  SELECT CASE
    WHEN NOT COALESCE(regexp_full_match(id, '[0-9]+'), false) THEN 'id'
    WHEN input_text IS NULL THEN 'input_text'
    WHEN model IS NULL THEN 'model'
    WHEN COALESCE(json_type(oj), '') <> 'ARRAY' OR NOT COALESCE(list_bool_and(list_transform(json_extract(oj, '$[*]'),
           lambda e: COALESCE(json_type(e, '$.label') = 'VARCHAR' AND json_type(e, '$.text') = 'VARCHAR'
             AND json_type(e, '$.start') IN ('UBIGINT', 'BIGINT') AND json_type(e, '$.end') IN ('UBIGINT', 'BIGINT'), false))), true)
      THEN 'output'
    WHEN NOT regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})')
      OR TRY_CAST(timestamp AS TIMESTAMPTZ) IS NULL THEN 'timestamp'
  END AS "column" FROM j)
SELECT "column", COUNT(*) AS records FROM f WHERE "column" IS NOT NULL GROUP BY 1"""

EXTRACTION_REUSE_SQL = REQUESTS_CTE + """, w AS (
  SELECT request_id, first_value(request_id) OVER (PARTITION BY stripped, model, model_version ORDER BY ts, request_id) AS first_id,
         (SELECT MIN(h.seq) FROM prediction_history h WHERE h.input_text = v.stripped AND h.model = v.model
          AND CAST((SELECT COUNT(*) FROM e WHERE e.model = h.model AND e.action = 'load' AND e.ts <= h.ts) AS VARCHAR) = v.model_version) AS seq
  FROM v WHERE outcome = 'ok')
SELECT request_id, CASE WHEN seq IS NOT NULL THEN 'history' WHEN first_id = request_id THEN 'new' ELSE 'request' END AS source,
       CASE WHEN seq IS NOT NULL THEN seq WHEN first_id <> request_id THEN first_id END AS source_id
FROM w"""

REFERENCE_SPANS_SQL = """
WITH p AS (SELECT input_text, COUNT(*) AS predictions FROM prediction_history GROUP BY input_text HAVING COUNT(*) > 1),
s AS (SELECT DISTINCT seq, input_text, s.label AS label, s.text AS text, s.start AS start, s."end" AS "end"
      FROM (SELECT seq, input_text, unnest(output) AS s FROM prediction_history)
      WHERE s.label IS NOT NULL AND s.text IS NOT NULL AND s.start IS NOT NULL AND s."end" IS NOT NULL)
SELECT s.input_text, s.label, s.text, s.start, s."end", COUNT(*) AS votes, p.predictions
FROM s JOIN p USING (input_text) GROUP BY s.input_text, s.label, s.text, s.start, s."end", p.predictions
HAVING 2 * COUNT(*) > p.predictions"""
