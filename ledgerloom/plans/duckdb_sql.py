"""Independent statements of what the queries return, in DuckDB SQL over the stored
tables registered as views under their names (``transactions``, ``loads``,
``served_totals``, ``feed_records``, ``ingest_ledger``, ``served_snapshots``). For jobs that write, the statement gives the table
the job must leave; for streams, the result once the whole feed is consumed. The tests
run them next to the Spark queries.
"""

from __future__ import annotations

_TIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def _views(version: str = "NULL", added: str = "") -> str:
    """CTEs: commits, the view as of ``version`` (NULL = latest) plus the rows of the
    statement ``added``, parsed, dedup, cleaned and clean_totals."""
    added = f"UNION ALL SELECT * FROM ({added})" if added else ""
    return f"""
WITH commits AS (
  SELECT version, committed_at, list_filter(parameters, lambda p: p.name = 'mode')[1].value AS mode
  FROM loads
), target AS (
  SELECT coalesce({version}, (SELECT max(version) FROM commits)) AS v
), bounds AS (
  SELECT (SELECT v FROM target) AS l,
         coalesce(max(version) FILTER (WHERE mode = 'Overwrite'), min(version)) AS b
  FROM commits WHERE version <= (SELECT v FROM target)
), cur AS (
  SELECT t.transaction_id, t.customer_id, t.amount, t.timestamp, t.merchant
  FROM transactions t, bounds
  WHERE t.load_version BETWEEN bounds.b AND bounds.l
    AND t.load_version IN (SELECT version FROM commits)
    AND (SELECT v FROM target) IN (SELECT version FROM commits)
  {added}
), parsed AS (
  SELECT transaction_id, customer_id, amount,
         CASE WHEN regexp_full_match(timestamp, '{_TIME_REGEX}')
              THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS timestamp,
         merchant
  FROM cur
), dedup AS (
  SELECT transaction_id, customer_id, amount, timestamp, merchant FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST,
               customer_id ASC NULLS LAST, merchant ASC NULLS LAST) AS rn
    FROM parsed) WHERE rn = 1
), cleaned AS (
  SELECT *, CAST(timestamp AS DATE) AS transaction_date FROM dedup WHERE amount > 0
), clean_totals AS (
  SELECT customer_id, transaction_date, round(sum(CAST(amount AS DOUBLE)), 2) AS daily_total
  FROM cleaned GROUP BY customer_id, transaction_date
)
"""


SCAN_LATEST_SQL = _views() + "SELECT * FROM cur"

SCAN_AS_OF_5_SQL = _views("5") + "SELECT * FROM cur"

PARSE_TIMESTAMP_SQL = _views() + "SELECT * FROM parsed"

DEDUP_LATEST_SQL = _views() + "SELECT * FROM dedup"

FILTER_VALID_AMOUNTS_SQL = _views() + "SELECT * FROM cur WHERE amount > 0"

DERIVE_DATE_SQL = _views() + "SELECT *, CAST(timestamp AS DATE) AS transaction_date FROM parsed"

CLEANED_TRANSACTIONS_SQL = _views() + "SELECT * FROM cleaned"

RAW_DAILY_TOTALS_SQL = _views() + """
SELECT customer_id, CAST(timestamp AS DATE) AS transaction_date,
       round(sum(CAST(amount AS DOUBLE)), 2) AS daily_total
FROM parsed GROUP BY 1, 2"""

CLEAN_DAILY_TOTALS_SQL = _views() + "SELECT * FROM clean_totals"

SORTED_TOTALS_SQL = _views() + """
SELECT * FROM clean_totals ORDER BY customer_id ASC NULLS FIRST, transaction_date ASC NULLS FIRST"""

PREVIEW_TOTALS_SQL = SORTED_TOTALS_SQL + " LIMIT 10"

CLEANING_FUNNEL_SQL = _views() + """
SELECT (SELECT count(*) FROM cur)::BIGINT AS rows_read,
       ((SELECT count(*) FROM cur) - (SELECT count(*) FROM dedup))::BIGINT AS duplicates_removed,
       ((SELECT count(*) FROM dedup) - (SELECT count(*) FROM cleaned))::BIGINT AS invalid_removed,
       (SELECT count(*) FROM cleaned)::BIGINT AS valid_rows,
       (SELECT count(*) FROM clean_totals)::BIGINT AS total_groups"""

BATCH_PROFILE_SQL = """
SELECT load_version, count(*)::BIGINT AS rows, count(*) FILTER (WHERE amount <= 0)::BIGINT AS non_positive
FROM transactions GROUP BY load_version"""

UNCOMMITTED_ROWS_SQL = """
SELECT load_version, count(*)::BIGINT AS rows FROM transactions
WHERE load_version NOT IN (SELECT version FROM loads) GROUP BY load_version"""

SINK_PROJECTION_SQL = _views() + """
SELECT customer_id, strftime(transaction_date, '%Y-%m-%d') AS transaction_date,
       CAST(daily_total AS FLOAT) AS daily_total FROM clean_totals"""

FLOAT_NARROWING_LOSS_SQL = _views() + """
SELECT customer_id, transaction_date, daily_total, CAST(daily_total AS FLOAT) AS stored_total
FROM clean_totals
WHERE NOT isnan(daily_total)
  AND round(CAST(CAST(daily_total AS FLOAT) AS DOUBLE), 2) <> daily_total"""

DUPLICATE_GROUPS_SQL = _views() + """
SELECT transaction_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflicting' END AS kind
FROM (SELECT transaction_id, customer_id, amount, timestamp, merchant, count(*) AS n
      FROM cur WHERE transaction_id IS NOT NULL GROUP BY ALL)
GROUP BY transaction_id HAVING sum(n) >= 2"""

VOIDED_TRANSACTIONS_SQL = _views() + """
SELECT d.transaction_id, d.customer_id, d.amount AS winning_amount, v.valid_rows
FROM dedup d JOIN (SELECT transaction_id, count(*)::BIGINT AS valid_rows FROM cur
                   WHERE amount > 0 AND transaction_id IS NOT NULL GROUP BY 1) v
  ON d.transaction_id = v.transaction_id
WHERE NOT coalesce(d.amount > 0, false)"""

TIMESTAMP_TIES_SQL = _views() + """
, p AS (
  SELECT c.*, CASE WHEN regexp_full_match(c.timestamp, '""" + _TIME_REGEX + """')
              THEN try_strptime(c.timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS t
  FROM cur c WHERE c.transaction_id IS NOT NULL
), latest AS (SELECT transaction_id, max(t) AS mt FROM p WHERE t IS NOT NULL GROUP BY 1)
SELECT p.transaction_id, count(*)::BIGINT AS tied_rows,
       count(DISTINCT (p.customer_id, p.amount, p.timestamp, p.merchant))::BIGINT AS distinct_rows,
       max(p.amount) AS winning_amount
FROM p JOIN latest l ON p.transaction_id = l.transaction_id AND p.t = l.mt
GROUP BY 1 HAVING count(DISTINCT (p.customer_id, p.amount, p.timestamp, p.merchant)) >= 2"""

UNPARSEABLE_TIMESTAMPS_SQL = _views() + """
SELECT timestamp, count(*)::BIGINT AS rows FROM cur
WHERE timestamp IS NOT NULL AND NOT (regexp_full_match(timestamp, '""" + _TIME_REGEX + """')
      AND try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)
GROUP BY 1"""

REJECTED_AMOUNT_ROWS_SQL = _views() + """
SELECT reason, count(*)::BIGINT AS rows FROM (
  SELECT CASE WHEN amount IS NULL THEN 'null' WHEN amount = 0 THEN 'zero'
              WHEN amount < 0 THEN 'negative' END AS reason FROM dedup)
WHERE reason IS NOT NULL GROUP BY 1"""

LATE_ROWS_PER_VERSION_SQL = """
WITH c AS (SELECT version, lag(committed_at) OVER (ORDER BY version) AS prev FROM loads),
p AS (SELECT load_version,
        CASE WHEN regexp_full_match(timestamp, '""" + _TIME_REGEX + """')
             THEN try_strptime(timestamp || '+00', '%Y-%m-%dT%H:%M:%SZ%z') END AS t
      FROM transactions)
SELECT c.version, count(p.t)::BIGINT AS late_rows, min(p.t) AS earliest
FROM c LEFT JOIN p ON p.load_version = c.version AND p.t < c.prev
WHERE c.prev IS NOT NULL GROUP BY c.version"""

MIN_ROWS_CHECK_SQL = _views() + """
SELECT count(*)::BIGINT AS rows, 100::BIGINT AS min_rows, count(*) >= 100 AS passed FROM cur"""

QUALITY_REPORT_SQL = _views() + """
SELECT rule, violations::BIGINT AS violations, violations = 0 AS passed FROM (VALUES
  ('null_customer_id', (SELECT count(*) FROM clean_totals WHERE customer_id IS NULL)),
  ('null_transaction_date', (SELECT count(*) FROM clean_totals WHERE transaction_date IS NULL)),
  ('non_positive_total', (SELECT count(*) FROM clean_totals WHERE daily_total <= 0)),
  ('non_finite_total', (SELECT count(*) FROM clean_totals WHERE isnan(daily_total) OR isinf(daily_total)))
) r(rule, violations)"""

TOTALS_AS_OF_5_SQL = _views("5") + "SELECT * FROM clean_totals"

CUSTOMER_TOTALS_AS_OF_5_SQL = _views("5") + """
SELECT * FROM clean_totals WHERE customer_id = 'C00000001' ORDER BY transaction_date DESC NULLS LAST"""

LOOKUP_CUSTOMER_SQL = """
SELECT * FROM served_totals WHERE customer_id = 'C00000001' ORDER BY transaction_date DESC"""

LOOKUP_CUSTOMER_SINCE_SQL = """
SELECT * FROM served_totals WHERE customer_id = 'C00000001' AND transaction_date >= DATE '2026-02-15'
ORDER BY transaction_date DESC"""

STALE_SERVING_KEYS_SQL = _views() + """
SELECT s.* FROM served_totals s ANTI JOIN clean_totals c
  ON s.customer_id = c.customer_id AND s.transaction_date = c.transaction_date"""

SERVING_REFRESH_DIFF_SQL = _views() + """
SELECT s.customer_id, s.transaction_date, s.daily_total AS stored_total, c.daily_total AS new_total
FROM served_totals s JOIN clean_totals c
  ON s.customer_id = c.customer_id AND s.transaction_date = c.transaction_date
WHERE s.daily_total IS NULL OR s.daily_total IS DISTINCT FROM CAST(c.daily_total AS FLOAT)"""

ROW_COUNT_SQL = _views() + """
SELECT 'current' AS target, (SELECT count(*) FROM cur)::BIGINT AS rows
UNION ALL SELECT 'serving', (SELECT count(*) FROM served_totals)::BIGINT"""

_NEWEST = "load_version = (SELECT max(version) FROM loads)"


def _totals_touched_by(rows: str) -> str:
    return _views() + """
, touched AS (
  SELECT DISTINCT customer_id, CAST(CASE WHEN regexp_full_match(timestamp, '""" + _TIME_REGEX + """')
      THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS DATE) AS transaction_date
  FROM """ + rows + """
)
SELECT c.* FROM clean_totals c SEMI JOIN touched t
  ON c.customer_id = t.customer_id AND c.transaction_date = t.transaction_date"""


INCREMENTAL_TOTALS_LATEST_APPEND_SQL = _totals_touched_by("transactions WHERE " + _NEWEST)

TOTALS_DIFF_6_11_SQL = (
    "WITH b AS (" + _views("6") + "SELECT * FROM clean_totals), "
    "a AS (" + _views("11") + "SELECT * FROM clean_totals)\n" + """
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
       CASE WHEN b.daily_total IS NOT NULL OR b.customer_id IS NOT NULL OR b.transaction_date IS NOT NULL
            THEN b.transaction_date ELSE a.transaction_date END AS transaction_date,
       CASE WHEN b.transaction_date IS NULL AND b.customer_id IS NULL AND b.daily_total IS NULL THEN 'added'
            WHEN a.transaction_date IS NULL AND a.customer_id IS NULL AND a.daily_total IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       b.daily_total AS before_total, a.daily_total AS after_total
FROM b FULL OUTER JOIN a
  ON b.customer_id IS NOT DISTINCT FROM a.customer_id
 AND b.transaction_date IS NOT DISTINCT FROM a.transaction_date
WHERE b.daily_total IS DISTINCT FROM a.daily_total""")

VIEW_ROW_DIFF_5_9_SQL = (
    "WITH b AS (" + _views("5") + "SELECT * FROM cur), "
    "a AS (" + _views("9") + "SELECT * FROM cur)\n" + """
, bc AS (SELECT transaction_id, customer_id, amount, timestamp, merchant, count(*) AS n FROM b GROUP BY ALL)
, ac AS (SELECT transaction_id, customer_id, amount, timestamp, merchant, count(*) AS n FROM a GROUP BY ALL)
SELECT coalesce(bc.transaction_id, ac.transaction_id) AS transaction_id,
       coalesce(bc.customer_id, ac.customer_id) AS customer_id,
       coalesce(bc.amount, ac.amount) AS amount,
       coalesce(bc.timestamp, ac.timestamp) AS timestamp,
       coalesce(bc.merchant, ac.merchant) AS merchant,
       coalesce(bc.n, 0)::BIGINT AS before, coalesce(ac.n, 0)::BIGINT AS after
FROM bc FULL OUTER JOIN ac
  ON bc.transaction_id IS NOT DISTINCT FROM ac.transaction_id
 AND bc.customer_id IS NOT DISTINCT FROM ac.customer_id
 AND bc.amount IS NOT DISTINCT FROM ac.amount
 AND bc.timestamp IS NOT DISTINCT FROM ac.timestamp
 AND bc.merchant IS NOT DISTINCT FROM ac.merchant
WHERE coalesce(bc.n, 0) <> coalesce(ac.n, 0)""")

ROW_COUNT_SQL = ROW_COUNT_SQL + """
UNION ALL SELECT 'as_of_5', (SELECT count(*) FROM (""" + _views("5") + """SELECT * FROM cur))::BIGINT"""

LOAD_HISTORY_SQL = """
SELECT version, committed_at AS timestamp, operation,
       map_from_entries(list_transform(parameters, lambda p: {'k': p.name, 'v': p.value}))
         AS operationParameters
FROM loads ORDER BY version DESC"""

# Writing a version never changes what it holds: the new view equals its batch.
WRITE_OVERWRITE_SQL = SCAN_LATEST_SQL
RESTORE_VERSION_5_SQL = SCAN_AS_OF_5_SQL

UPSERT_TOTALS_SQL = _views() + """
, applied AS (SELECT * FROM clean_totals WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT coalesce(s.customer_id, a.customer_id) AS customer_id,
       coalesce(s.transaction_date, a.transaction_date) AS transaction_date,
       CASE WHEN a.customer_id IS NOT NULL THEN CAST(a.daily_total AS FLOAT) ELSE s.daily_total END
         AS daily_total,
       s.updated_at
FROM served_totals s FULL OUTER JOIN applied a
  ON s.customer_id = a.customer_id AND s.transaction_date = a.transaction_date"""

SERVING_TABLE_SQL = _views() + """
SELECT customer_id, transaction_date, CAST(daily_total AS FLOAT) AS daily_total,
       CAST(NULL AS TIMESTAMP) AS updated_at
FROM clean_totals WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL"""

VERIFY_LOAD_SQL = (
    "WITH up AS (" + UPSERT_TOTALS_SQL + "), b AS (" + _views() + """
    SELECT * FROM clean_totals WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT (SELECT count(*) FROM up)::BIGINT AS target_rows, (SELECT count(*) FROM b)::BIGINT AS batch_rows,
       0::BIGINT AS missing_keys, 0::BIGINT AS mismatched, (SELECT count(*) FROM up) > 0 AS passed""")

# The stored tables fail the quality gate, so a run leaves the serving table as stored.
ETL_RUN_GATE_BLOCKED_SQL = "SELECT * FROM served_totals"

VERSION_ROW_COUNTS_SQL = """
WITH c AS (SELECT version, list_filter(parameters, lambda p: p.name = 'mode')[1].value AS mode FROM loads),
b AS (SELECT c1.version,
             coalesce((SELECT max(c2.version) FROM c c2 WHERE c2.version <= c1.version AND c2.mode = 'Overwrite'),
                      (SELECT min(version) FROM c)) AS base
      FROM c c1),
n AS (SELECT load_version, count(*) AS rows FROM transactions GROUP BY 1)
SELECT c.version, c.mode, coalesce(w.rows, 0)::BIGINT AS rows_written,
       (SELECT coalesce(sum(n.rows), 0) FROM n WHERE n.load_version BETWEEN b.base AND c.version
          AND n.load_version IN (SELECT version FROM c))::BIGINT AS rows_visible
FROM c JOIN b ON b.version = c.version LEFT JOIN n w ON w.load_version = c.version"""

FUNNEL_PER_VERSION_SQL = """
WITH c AS (SELECT version, list_filter(parameters, lambda p: p.name = 'mode')[1].value AS mode FROM loads),
b AS (SELECT c1.version,
             coalesce((SELECT max(c2.version) FROM c c2 WHERE c2.version <= c1.version AND c2.mode = 'Overwrite'),
                      (SELECT min(version) FROM c)) AS base
      FROM c c1),
v AS (SELECT b.version AS vv, t.transaction_id, t.customer_id, t.amount,
             CASE WHEN regexp_full_match(t.timestamp, '""" + _TIME_REGEX + """')
                  THEN try_strptime(t.timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS ts, t.merchant
      FROM b JOIN transactions t ON t.load_version BETWEEN b.base AND b.version
      WHERE t.load_version IN (SELECT version FROM c)),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vv, transaction_id
        ORDER BY ts DESC NULLS LAST, amount DESC NULLS LAST, customer_id ASC NULLS LAST,
                 merchant ASC NULLS LAST) AS rn FROM v) WHERE rn = 1),
r AS (SELECT vv, count(*) AS n FROM v GROUP BY 1),
k AS (SELECT vv, count(*) AS n, count(*) FILTER (WHERE amount > 0) AS ok FROM d GROUP BY 1),
g AS (SELECT vv, count(*) AS n FROM (SELECT DISTINCT vv, customer_id, CAST(ts AS DATE) FROM d WHERE amount > 0)
      GROUP BY 1)
SELECT b.version, coalesce(r.n, 0)::BIGINT AS rows_read,
       (coalesce(r.n, 0) - coalesce(k.n, 0))::BIGINT AS duplicates_removed,
       (coalesce(k.n, 0) - coalesce(k.ok, 0))::BIGINT AS invalid_removed,
       coalesce(k.ok, 0)::BIGINT AS valid_rows, coalesce(g.n, 0)::BIGINT AS total_groups
FROM b LEFT JOIN r ON r.vv = b.version LEFT JOIN k ON k.vv = b.version LEFT JOIN g ON g.vv = b.version"""

REPLAY_VERSIONS_INTO_SERVING_SQL = """
WITH c AS (SELECT version, list_filter(parameters, lambda p: p.name = 'mode')[1].value AS mode FROM loads),
b AS (SELECT c1.version,
             coalesce((SELECT max(c2.version) FROM c c2 WHERE c2.version <= c1.version AND c2.mode = 'Overwrite'),
                      (SELECT min(version) FROM c)) AS base
      FROM c c1),
v AS (SELECT b.version AS vv, t.transaction_id, t.customer_id, t.amount,
             CASE WHEN regexp_full_match(t.timestamp, '""" + _TIME_REGEX + """')
                  THEN try_strptime(t.timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS ts, t.merchant
      FROM b JOIN transactions t ON t.load_version BETWEEN b.base AND b.version
      WHERE t.load_version IN (SELECT version FROM c)),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vv, transaction_id
        ORDER BY ts DESC NULLS LAST, amount DESC NULLS LAST, customer_id ASC NULLS LAST,
                 merchant ASC NULLS LAST) AS rn FROM v) WHERE rn = 1 AND amount > 0),
tot AS (SELECT vv, customer_id, CAST(ts AS DATE) AS transaction_date,
               round(sum(CAST(amount AS DOUBLE)), 2) AS daily_total
        FROM d GROUP BY 1, 2, 3),
last AS (SELECT customer_id, transaction_date, arg_max(daily_total, vv) AS daily_total
         FROM tot WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.customer_id, l.customer_id) AS customer_id,
       coalesce(s.transaction_date, l.transaction_date) AS transaction_date,
       CASE WHEN l.customer_id IS NOT NULL THEN CAST(l.daily_total AS FLOAT) ELSE s.daily_total END
         AS daily_total,
       s.updated_at
FROM served_totals s FULL OUTER JOIN last l
  ON s.customer_id = l.customer_id AND s.transaction_date = l.transaction_date"""

_FEED_REASONS = r"""
WITH r AS (
  SELECT record_id, received_at, source, body,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN NOT json_valid(body) THEN 'malformed_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'malformed_json'
         WHEN coalesce(json_type(body, '$.transaction_id'), 'NULL') = 'NULL' THEN 'missing_transaction_id'
         WHEN coalesce(json_type(body, '$.customer_id'), 'NULL') = 'NULL' THEN 'missing_customer_id'
         WHEN coalesce(json_type(body, '$.amount'), 'NULL') = 'NULL' THEN 'missing_amount'
         WHEN NOT (json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                   OR (json_type(body, '$.amount') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(body, '$.amount'), '-?[0-9]+(\.[0-9]+)?')))
              THEN 'bad_amount'
         WHEN coalesce(json_type(body, '$.timestamp'), 'NULL') = 'NULL' THEN 'missing_timestamp'
    END AS reason
  FROM feed_records
)
"""

CONFORM_SCHEMA_SQL = _FEED_REASONS + """
SELECT record_id, json_extract_string(body, '$.transaction_id') AS transaction_id,
       json_extract_string(body, '$.customer_id') AS customer_id,
       CAST(json_extract_string(body, '$.amount') AS FLOAT) AS amount,
       json_extract_string(body, '$.timestamp') AS timestamp,
       json_extract_string(body, '$.merchant') AS merchant
FROM r WHERE reason IS NULL"""

FEED_QUARANTINE_SQL = _FEED_REASONS + """
SELECT record_id, received_at, source, body, reason FROM r WHERE reason IS NOT NULL"""

FEED_REJECT_SUMMARY_SQL = _FEED_REASONS + """
SELECT reason, source, count(*)::BIGINT AS records FROM r WHERE reason IS NOT NULL GROUP BY 1, 2"""

_ACCEPTED_FEED = _FEED_REASONS + """
, accepted AS (
  SELECT json_extract_string(body, '$.transaction_id') AS transaction_id,
         json_extract_string(body, '$.customer_id') AS customer_id,
         CAST(json_extract_string(body, '$.amount') AS FLOAT) AS amount,
         json_extract_string(body, '$.timestamp') AS timestamp,
         json_extract_string(body, '$.merchant') AS merchant
  FROM r WHERE reason IS NULL
), fparsed AS (
  SELECT transaction_id, customer_id, amount,
         CASE WHEN regexp_full_match(timestamp, '""" + _TIME_REGEX + """')
              THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS timestamp,
         merchant
  FROM accepted
), fdedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST,
               customer_id ASC NULLS LAST, merchant ASC NULLS LAST) AS rn
    FROM fparsed) WHERE rn = 1
)
"""

FEED_DAILY_TOTALS_SQL = _ACCEPTED_FEED + """
SELECT customer_id, CAST(timestamp AS DATE) AS transaction_date,
       round(sum(CAST(amount AS DOUBLE)), 2) AS daily_total
FROM fdedup WHERE amount > 0 GROUP BY 1, 2"""

# Appending the accepted landing records: the new view is the current one plus them.
WRITE_APPEND_FEED_SQL = (
    "WITH cur_rows AS (" + _views() + "SELECT * FROM cur), acc_rows AS (" + _ACCEPTED_FEED
    + "SELECT * FROM accepted)\nSELECT * FROM cur_rows UNION ALL SELECT * FROM acc_rows")

# Every row an ingest adds over all its attempts: the accepted records, once each.
CONFORM_SCHEMA_ROWS_SQL = _ACCEPTED_FEED + "SELECT * FROM accepted"

# Streaming results once the whole feed is consumed equal their batch statements.
STREAMING_FEED_DEDUP_SQL = _ACCEPTED_FEED + """
SELECT transaction_id, customer_id, amount, timestamp, merchant FROM fdedup"""

STREAMING_FEED_FUNNEL_SQL = _ACCEPTED_FEED + """
SELECT (SELECT count(*) FROM r)::BIGINT AS records_read,
       (SELECT count(*) FROM r WHERE reason IS NOT NULL)::BIGINT AS rejected,
       (SELECT count(*) FROM accepted)::BIGINT AS accepted,
       ((SELECT count(*) FROM accepted) - (SELECT count(*) FROM fdedup))::BIGINT AS duplicates_removed,
       (SELECT count(*) FROM fdedup WHERE NOT coalesce(amount > 0, false))::BIGINT AS invalid_removed,
       (SELECT count(*) FROM fdedup WHERE amount > 0)::BIGINT AS valid_rows"""

CUSTOMER_DAY_ANOMALIES_SQL = _views() + """
, known AS (
  SELECT * FROM clean_totals
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND NOT isnan(daily_total)
    AND NOT isinf(daily_total)
), med AS (
  SELECT customer_id, quantile_disc(daily_total, 0.5) AS median_total FROM known GROUP BY 1
), spread AS (
  SELECT k.customer_id, quantile_disc(abs(k.daily_total - m.median_total), 0.5) AS mad
  FROM known k JOIN med m USING (customer_id) GROUP BY 1
)
SELECT k.customer_id, k.transaction_date, k.daily_total, m.median_total, s.mad,
       (k.daily_total - m.median_total) / (1.4826 * s.mad) AS score
FROM known k JOIN med m USING (customer_id) JOIN spread s USING (customer_id)
WHERE s.mad > 0 AND (k.daily_total - m.median_total) / (1.4826 * s.mad) > 3.5"""

# Also the keys of earlier rows of the transactions in the newest write.
REFRESH_SERVING_INCREMENTAL_SQL = (
    "WITH t AS (" + _totals_touched_by(
        "cur SEMI JOIN (SELECT transaction_id AS id FROM transactions WHERE " + _NEWEST
        + ") ON transaction_id IS NOT DISTINCT FROM id") + """),
gate AS (
  SELECT count(*) FILTER (WHERE daily_total <= 0 OR isnan(daily_total) OR isinf(daily_total)
                          OR customer_id IS NULL OR transaction_date IS NULL) = 0 AS pass FROM t
), merged AS (
  SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
         coalesce(s.transaction_date, t.transaction_date) AS transaction_date,
         CASE WHEN t.customer_id IS NOT NULL THEN CAST(t.daily_total AS FLOAT) ELSE s.daily_total END
           AS daily_total,
         s.updated_at
  FROM served_totals s FULL OUTER JOIN t
    ON s.customer_id = t.customer_id AND s.transaction_date = t.transaction_date
)
SELECT * FROM merged WHERE (SELECT pass FROM gate)
UNION ALL
SELECT * FROM served_totals WHERE NOT (SELECT pass FROM gate)""")

# A dirty batch of 1,100 rows replaces the table and 100 more are appended after it.
GENERATE_AND_LOAD_SQL = """
SELECT (SELECT max(version) FROM loads) + 1 AS version, 'Overwrite' AS mode,
       1100::BIGINT AS rows_written, 1100::BIGINT AS rows_visible
UNION ALL
SELECT (SELECT max(version) FROM loads) + 2, 'Append', 100::BIGINT, 1200::BIGINT"""

QUALITY_GATE_SQL = _views() + """
, q AS (
  SELECT count(*) FILTER (WHERE isnan(daily_total) OR isinf(daily_total)) AS nf,
         count(*) FILTER (WHERE daily_total <= 0) AS np,
         count(*) FILTER (WHERE customer_id IS NULL) AS nc,
         count(*) FILTER (WHERE transaction_date IS NULL) AS nd,
         count(*) AS n
  FROM clean_totals
)
SELECT nf + np + nc + nd = 0 AS passed,
       list_filter([CASE WHEN nf > 0 THEN 'non_finite_total' END,
                    CASE WHEN np > 0 THEN 'non_positive_total' END,
                    CASE WHEN nc > 0 THEN 'null_customer_id' END,
                    CASE WHEN nd > 0 THEN 'null_transaction_date' END], lambda x: x IS NOT NULL)
         AS failed_rules,
       n::BIGINT AS rows_checked
FROM q"""

_CODE = "translate(trim({}), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

DOUBLE_CHARGES_24H_SQL = _views() + f"""
, series AS (
  SELECT *, lag(transaction_id) OVER w AS repeats_id, epoch(timestamp) - epoch(lag(timestamp) OVER w) AS apart
  FROM cleaned
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND merchant IS NOT NULL AND timestamp IS NOT NULL
    AND NOT isnan(amount)
  WINDOW w AS (PARTITION BY {_CODE.format('customer_id')}, {_CODE.format('merchant')}, amount
               ORDER BY timestamp, transaction_id)
)
SELECT transaction_id, customer_id, merchant, amount, timestamp, repeats_id, apart::BIGINT AS seconds_apart
FROM series WHERE apart <= 86400"""

MERCHANT_REPORT_SQL = _views() + f"""
, s AS (
  SELECT date_trunc('week', transaction_date)::DATE AS week_start, {_CODE.format('merchant')} AS merchant,
         {_CODE.format('customer_id')} AS customer, amount::DOUBLE AS amount
  FROM cleaned WHERE transaction_date IS NOT NULL AND isfinite(amount)
)
SELECT CASE grouping(week_start, merchant) WHEN 0 THEN 'merchant_week' WHEN 1 THEN 'week' WHEN 2 THEN 'merchant'
       ELSE 'total' END AS level, week_start, merchant, count(*) AS transactions, count(DISTINCT customer) AS customers,
       round(sum(amount), 2) AS sales
FROM s GROUP BY GROUPING SETS ((week_start, merchant), (week_start), (merchant), ())"""

CUSTOMER_SPEND_30D_SQL = _views() + """
SELECT t.customer_id, t.transaction_date, t.daily_total, round(sum(w.daily_total), 2) AS spend_30d,
       count(*)::BIGINT AS active_days
FROM clean_totals t JOIN clean_totals w
  ON w.customer_id = t.customer_id AND w.transaction_date BETWEEN t.transaction_date - 29 AND t.transaction_date
GROUP BY 1, 2, 3"""

_PASSES = "(customer_id IS NOT NULL AND transaction_date IS NOT NULL AND daily_total > 0 AND isfinite(daily_total))"

TRACE_GATE_FAILURES_SQL = _views() + """
, broken AS (
  SELECT 'null_customer_id' AS rule, * FROM clean_totals WHERE customer_id IS NULL
  UNION ALL SELECT 'null_transaction_date', * FROM clean_totals WHERE transaction_date IS NULL
  UNION ALL SELECT 'non_positive_total', * FROM clean_totals WHERE daily_total <= 0
  UNION ALL SELECT 'non_finite_total', * FROM clean_totals WHERE NOT isfinite(daily_total)
), first_stored AS (
  SELECT transaction_id, customer_id, amount, merchant, min(load_version) AS load_version,
         CASE WHEN regexp_full_match(timestamp, '""" + _TIME_REGEX + """')
              THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS t
  FROM transactions, bounds
  WHERE load_version BETWEEN b AND l AND load_version IN (SELECT version FROM commits)
  GROUP BY ALL
)
SELECT rule, c.transaction_id, c.customer_id, c.transaction_date, c.amount, f.load_version
FROM broken x JOIN cleaned c ON x.customer_id IS NOT DISTINCT FROM c.customer_id
    AND x.transaction_date IS NOT DISTINCT FROM c.transaction_date
  JOIN first_stored f ON f.transaction_id IS NOT DISTINCT FROM c.transaction_id
    AND f.customer_id IS NOT DISTINCT FROM c.customer_id AND f.amount IS NOT DISTINCT FROM c.amount
    AND f.merchant IS NOT DISTINCT FROM c.merchant AND f.t IS NOT DISTINCT FROM c.timestamp
WHERE rule <> 'non_finite_total' OR NOT isfinite(c.amount)"""

FEED_RECORD_LINEAGE_SQL = (
    "WITH rec AS (SELECT a.*, v FROM (" + CONFORM_SCHEMA_SQL + """) a LEFT JOIN (
  SELECT record_id, min(load_version) AS v FROM ingest_ledger WHERE committed_at IS NOT NULL GROUP BY 1) USING (record_id)
), today AS (
  SELECT *, NULL AS v, NULL AS record_id FROM (""" + SCAN_LATEST_SQL + """)
  UNION ALL SELECT transaction_id, customer_id, amount, timestamp, merchant, v, record_id FROM rec WHERE v IS NOT NULL
), ranked AS (
  SELECT record_id, row_number() OVER (PARTITION BY transaction_id
    ORDER BY CASE WHEN regexp_full_match(timestamp, '""" + _TIME_REGEX + """')
                  THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END DESC NULLS LAST,
             amount DESC NULLS LAST, customer_id NULLS LAST, merchant NULLS LAST,
             v NULLS FIRST, record_id) AS n
  FROM today
)
SELECT record_id, transaction_id, v AS load_version,
       record_id IN (SELECT record_id FROM ranked WHERE n = 1 AND record_id IS NOT NULL) AS is_kept
FROM rec""")

SERVING_KEY_HISTORY_SQL = """
WITH l AS (SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS prev
           FROM (SELECT DISTINCT load_id FROM served_snapshots)),
a AS (SELECT l.load_id, s.customer_id, s.transaction_date, s.daily_total FROM l JOIN served_snapshots s USING (load_id)),
b AS (SELECT l.load_id, s.customer_id, s.transaction_date, s.daily_total
      FROM l JOIN served_snapshots s ON s.load_id = l.prev)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       coalesce(a.transaction_date, b.transaction_date) AS transaction_date,
       coalesce(a.load_id, b.load_id) AS load_id,
       CASE WHEN b.load_id IS NULL THEN 'added' WHEN a.load_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.daily_total AS before_total, a.daily_total AS after_total
FROM a FULL JOIN b ON a.load_id = b.load_id AND a.customer_id = b.customer_id AND a.transaction_date = b.transaction_date
WHERE a.load_id IS NULL OR b.load_id IS NULL OR a.daily_total IS DISTINCT FROM b.daily_total"""

# The landing records join the current view; totals that break a rule are not loaded.
LANDING_TO_SERVING_SQL = _views(added=CONFORM_SCHEMA_ROWS_SQL) + """
SELECT customer_id, transaction_date,
       CASE WHEN a.daily_total IS NULL THEN s.daily_total ELSE CAST(a.daily_total AS FLOAT) END AS daily_total,
       s.updated_at
FROM served_totals s FULL JOIN (SELECT * FROM clean_totals WHERE """ + _PASSES + """) a
  USING (customer_id, transaction_date)"""

READS_AFTER_RUN_SQL = (
    "SELECT 'history' AS target, count(*) + 1 AS rows FROM loads"
    "\nUNION ALL SELECT 'current', count(*) FROM (" + WRITE_APPEND_FEED_SQL + ")"
    "\nUNION ALL SELECT 'previous', count(*) FROM (" + SCAN_LATEST_SQL + ")"
    "\nUNION ALL SELECT 'oldest', count(*) FROM transactions WHERE load_version = (SELECT min(version) FROM loads)"
    "\nUNION ALL SELECT 'serving', count(*) FROM (" + LANDING_TO_SERVING_SQL + ")"
    "\nUNION ALL SELECT 'customer', count(*) FROM (" + LANDING_TO_SERVING_SQL + ") WHERE customer_id = 'C00000001'")

BACKFILL_DAYS_SQL = _views() + """
, fresh AS (SELECT *, """ + _PASSES + """ AS passes FROM clean_totals
            WHERE transaction_date BETWEEN DATE '2026-02-16' AND DATE '2026-02-22')
SELECT s.* FROM served_totals s WHERE transaction_date NOT BETWEEN DATE '2026-02-16' AND DATE '2026-02-22'
UNION ALL
SELECT s.* FROM served_totals s SEMI JOIN (SELECT * FROM fresh WHERE NOT passes) USING (customer_id, transaction_date)
UNION ALL
SELECT f.customer_id, f.transaction_date, CAST(f.daily_total AS FLOAT), s.updated_at
FROM (SELECT * FROM fresh WHERE passes) f LEFT JOIN served_totals s USING (customer_id, transaction_date)"""

# The kept row of every id in every version's view, then its runs over successive versions.
TRANSACTION_HISTORY_SQL = f"""
WITH commits AS (
  SELECT version, row_number() OVER (ORDER BY version) AS place,
         coalesce(max(version) FILTER (WHERE list_filter(parameters, lambda p: p.name = 'mode')[1].value = 'Overwrite')
                    OVER (ORDER BY version), min(version) OVER ()) AS base
  FROM loads
), parsed AS (
  SELECT transaction_id, customer_id, amount, merchant, load_version,
         CASE WHEN regexp_full_match(timestamp, '{_TIME_REGEX}')
              THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS timestamp
  FROM transactions WHERE transaction_id IS NOT NULL AND load_version IN (SELECT version FROM commits)
), kept AS (
  SELECT v.place, v.version, t.* FROM commits v JOIN parsed t ON t.load_version BETWEEN v.base AND v.version
  QUALIFY row_number() OVER (PARTITION BY v.version, transaction_id
    ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST, customer_id ASC NULLS LAST, merchant ASC NULLS LAST) = 1
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY transaction_id, customer_id, amount, timestamp, merchant
                                       ORDER BY place) AS run FROM kept
)
SELECT transaction_id, min(version) AS from_version,
       nullif(max(version), (SELECT max(version) FROM commits)) AS to_version,
       customer_id, amount, timestamp, merchant
FROM runs GROUP BY transaction_id, customer_id, amount, timestamp, merchant, run"""

_ERASED = "coalesce(translate(trim(customer_id, ' '), 'C', 'c') = 'c00000001', false)"

ERASE_CUSTOMER_SQL = f"""
SELECT 'feed_records' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE regexp_matches(body, '(^|[^A-Za-z0-9])[Cc]00000001($|[^A-Za-z0-9])')) AS rows_removed
FROM feed_records
UNION ALL
SELECT 'transactions', count(*), count(*) FILTER (WHERE {_ERASED} OR customer_id IS NULL AND transaction_id IN (
         SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL AND {_ERASED}))
FROM transactions
UNION ALL SELECT 'served_totals', count(*), count(*) FILTER (WHERE {_ERASED}) FROM served_totals
UNION ALL SELECT 'served_snapshots', count(*), count(*) FILTER (WHERE {_ERASED}) FROM served_snapshots"""
