"""DuckDB SQL stating what the jobs return, over the input tables as views.

The tests run these statements in DuckDB against the same Parquet tables and
compare them with the Spark jobs: an independent engine with independent
string, regex, decimal and date code. Each constant is one self-contained
statement built from the shared CTEs below, with the same run clock as the jobs
(as_of 2025-12-01, run_ts 2025-12-01 00:00:00).
"""

from __future__ import annotations

from tallyspark.schemas import MISSING_TOKENS

AS_OF_SQL = "DATE '2025-12-01'"
RUN_TS_SQL = "TIMESTAMP '2025-12-01 00:00:00'"

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INF = r"[+-]?(?i:inf|infinity)"
_UUID_BODY = "(?:[0-9a-fA-F]{4}-?){7}[0-9a-fA-F]{4}"
_UUID = r"\{" + _UUID_BODY + r"\}|" + _UUID_BODY
_TS = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?"
)
_CLOCK = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?"


def _missing(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _canon(c: str) -> str:
    h = f"lower(regexp_replace({c}, '[{{}}-]', '', 'g'))"
    parts = " || '-' || ".join(f"substr({h}, {a}, {n})" for a, n in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)])
    return f"(CASE WHEN regexp_full_match({c}, '{_UUID}') THEN {parts} END)"


def _time(c: str) -> str:
    day = f"regexp_extract({c}, '^{_TS}$', 1)"
    clock = f"regexp_extract({c}, '^{_TS}$', 2)"
    text = f"(CASE WHEN {clock} = '' THEN {day} ELSE {day} || ' ' || {clock} END)"
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_TS}') AND ({clock} = '' OR regexp_full_match({clock}, '{_CLOCK}'))"
        f" THEN try_cast({text} AS TIMESTAMP) END)"
    )


def _amount_text(c: str) -> str:
    return f"regexp_replace(replace({_missing(c)}, '$', ''), '^[ \\t]+|[ \\t]+$', '', 'g')"


def _too_long(c: str, n: int) -> str:
    return f"coalesce(length(rtrim({c}, ' ')) > {n}, false)"


FILES_CTE = f"""
files AS (
  SELECT delivery_id, file_name, run_id,
    CASE WHEN suffix(file_name, '.csv') THEN
      CASE WHEN contains(file_name, 'stores') THEN 'stores'
           WHEN contains(file_name, 'sales') THEN 'sales' ELSE 'ignored' END END AS kind,
    coalesce(
      CASE WHEN regexp_full_match(replace(string_split(file_name, '_')[2], '.csv', ''), '[0-9]{{8}}')
           THEN try_strptime(replace(string_split(file_name, '_')[2], '.csv', ''), '%Y%m%d')::DATE END,
      {AS_OF_SQL}) AS name_date
  FROM inbox_files)"""

SALE_CTE = f"""
sale_raw AS (
  SELECT s.*, f.file_name, f.run_id, f.name_date AS batch_date
  FROM sale_feed s JOIN files f USING (delivery_id) WHERE f.kind = 'sales'),
sale_clean AS (
  SELECT *,
    {_canon(_missing("store_token"))} AS c_store,
    {_canon(_missing("transaction_id"))} AS c_txn,
    {_time(_missing("transaction_time"))} AS c_time,
    {_amount_text("amount")} AS a_text,
    CASE WHEN regexp_full_match(a_text, '{_NUMBER}') THEN try_cast(a_text AS DECIMAL(12,2)) END AS c_amount,
    CASE WHEN c_amount IS NOT NULL THEN 'ok'
         WHEN regexp_full_match(a_text, '{_NUMBER}') OR regexp_full_match(a_text, '{_INF}') THEN 'overflow'
         ELSE 'not_number' END AS a_status,
    {_missing("receipt_token")} AS c_receipt,
    {_missing("user_role")} AS c_role
  FROM sale_raw),
sale_checked AS (
  SELECT *,
    CASE WHEN a_status = 'not_number' THEN 'amount_not_number'
         WHEN c_store IS NULL THEN 'bad_store_token'
         WHEN c_txn IS NULL THEN 'bad_transaction_id'
         WHEN c_time IS NULL THEN 'bad_time'
         WHEN a_status = 'overflow' THEN 'amount_overflow'
         WHEN {_too_long("c_receipt", 50)} THEN 'long_receipt'
         WHEN {_too_long("c_role", 50)} THEN 'long_role' END AS fault
  FROM sale_clean)"""

STORE_CTE = f"""
store_raw AS (
  SELECT s.*, f.file_name, f.run_id
  FROM store_feed s JOIN files f USING (delivery_id) WHERE f.kind = 'stores'),
store_checked AS (
  SELECT *,
    {_canon(_missing("store_token"))} AS c_store,
    {_missing("store_group")} AS c_group,
    {_missing("store_name")} AS c_name,
    CASE WHEN c_store IS NULL THEN 'bad_store_token'
         WHEN {_too_long("c_group", 50)} THEN 'long_group'
         WHEN {_too_long("c_name", 255)} THEN 'long_name' END AS fault
  FROM store_raw)"""

FACTS_CTE = f"""
fact_versions AS (
  SELECT store_token, transaction_id, receipt_token, transaction_time, amount, user_role, batch_date, loaded_at,
         0 AS src, NULL::BIGINT AS run_id, NULL::VARCHAR AS file_name, NULL::BIGINT AS delivery_id, NULL::BIGINT AS line_no
  FROM fact_history
  UNION ALL
  SELECT c_store, c_txn, c_receipt, c_time, c_amount, c_role, batch_date, {RUN_TS_SQL},
         1, run_id, file_name, delivery_id, line_no
  FROM sale_checked WHERE fault IS NULL),
fact_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY store_token, transaction_id
                       ORDER BY src, run_id, file_name, delivery_id, line_no) AS rn_first,
    row_number() OVER (PARTITION BY store_token, transaction_id
                       ORDER BY src DESC, run_id DESC, file_name DESC, delivery_id DESC, line_no DESC) AS rn_last,
    count(*) OVER (PARTITION BY store_token, transaction_id) AS versions
  FROM fact_versions),
facts AS (
  SELECT f.store_token, f.transaction_id, f.receipt_token, l.transaction_time, l.amount, f.user_role,
         f.batch_date, f.loaded_at
  FROM fact_ranked f JOIN fact_ranked l USING (store_token, transaction_id)
  WHERE f.rn_first = 1 AND l.rn_last = 1)"""

STORES_CTE = f"""
store_versions AS (
  SELECT store_token, store_group, store_name, updated_at,
         0 AS src, NULL::BIGINT AS run_id, NULL::VARCHAR AS file_name, NULL::BIGINT AS delivery_id, NULL::BIGINT AS line_no
  FROM store_history
  UNION ALL
  SELECT c_store, c_group, c_name, {RUN_TS_SQL}, 1, run_id, file_name, delivery_id, line_no
  FROM store_checked WHERE fault IS NULL),
store_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY store_token ORDER BY src, run_id, file_name, delivery_id, line_no) AS rn_first,
    row_number() OVER (PARTITION BY store_token
                       ORDER BY src DESC, run_id DESC, file_name DESC, delivery_id DESC, line_no DESC) AS rn_last
  FROM store_versions),
stores AS (
  SELECT f.store_token, f.store_group, l.store_name, l.updated_at
  FROM store_ranked f JOIN store_ranked l USING (store_token)
  WHERE f.rn_first = 1 AND l.rn_last = 1)"""

COUNTS_CTE = """
sales_files AS (SELECT * FROM files WHERE kind = 'sales'),
file_counts AS (
  SELECT f.delivery_id, f.file_name, f.run_id, f.name_date AS batch_date,
         count(s.line_no)::BIGINT AS total_rows,
         count(s.line_no) FILTER (WHERE s.fault IS NULL)::BIGINT AS valid_rows
  FROM sales_files f LEFT JOIN sale_checked s USING (delivery_id)
  GROUP BY ALL)"""

LOG_CTE = f"""
first_delivery AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY run_id, delivery_id) AS rn FROM file_counts),
log AS (
  SELECT file_name, batch_date, file_type, processed_at, total_rows, valid_rows, invalid_rows FROM batch_history
  UNION ALL
  SELECT file_name, batch_date, 'sales', {RUN_TS_SQL}, total_rows, valid_rows, total_rows - valid_rows
  FROM first_delivery
  WHERE rn = 1 AND file_name NOT IN (SELECT file_name FROM batch_history))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


WAREHOUSE = _with(FILES_CTE, SALE_CTE, STORE_CTE, FACTS_CTE, STORES_CTE, COUNTS_CTE, LOG_CTE)

ROUTE_BY_FILE_NAME_SQL = """
SELECT delivery_id, file_name, suffix(file_name, '.csv') AS picked,
  CASE WHEN suffix(file_name, '.csv') THEN
    CASE WHEN contains(file_name, 'stores') THEN 'stores'
         WHEN contains(file_name, 'sales') THEN 'sales' ELSE 'ignored' END END AS kind
FROM inbox_files"""

BATCH_DATE_FROM_NAME_SQL = _with(FILES_CTE) + """
SELECT delivery_id, file_name, name_date AS batch_date FROM files WHERE kind = 'sales'"""

CLEAN_AMOUNT_SQL = f"""
SELECT delivery_id, line_no, amount,
  CASE WHEN regexp_full_match({_amount_text("amount")}, '{_NUMBER}')
       THEN try_cast({_amount_text("amount")} AS DECIMAL(12,2)) END AS amount_clean
FROM sale_feed"""

NORMALIZE_UUID_SQL = f"""
WITH raw AS (
  SELECT store_token AS raw FROM sale_feed UNION SELECT transaction_id FROM sale_feed
  UNION SELECT store_token FROM store_feed)
SELECT raw, {_canon("raw")} AS canonical FROM raw WHERE raw IS NOT NULL"""

PARSE_TRANSACTION_TIME_SQL = f"""
SELECT DISTINCT transaction_time AS raw, {_time(_missing("transaction_time"))} AS parsed
FROM sale_feed WHERE transaction_time IS NOT NULL"""

VALIDATE_SALE_ROWS_SQL = _with(FILES_CTE, SALE_CTE) + """
SELECT delivery_id, line_no, fault,
  CASE WHEN fault = 'amount_not_number' THEN 'invalid' WHEN fault IS NOT NULL THEN 'fatal' END AS fault_class,
  CASE WHEN fault IS NULL THEN c_store END AS store_token,
  CASE WHEN fault IS NULL THEN c_txn END AS transaction_id,
  CASE WHEN fault IS NULL THEN c_receipt END AS receipt_token,
  CASE WHEN fault IS NULL THEN c_time END AS transaction_time,
  CASE WHEN fault IS NULL THEN c_amount END AS amount,
  CASE WHEN fault IS NULL THEN c_role END AS user_role
FROM sale_checked"""

VALIDATE_STORE_ROWS_SQL = _with(FILES_CTE, STORE_CTE) + """
SELECT delivery_id, line_no, fault,
  CASE WHEN fault IS NULL THEN c_store END AS store_token,
  CASE WHEN fault IS NULL THEN c_group END AS store_group,
  CASE WHEN fault IS NULL THEN c_name END AS store_name
FROM store_checked"""

FILE_ROW_COUNTS_SQL = _with(FILES_CTE, SALE_CTE, COUNTS_CTE) + """
SELECT delivery_id, file_name, batch_date, total_rows, valid_rows, total_rows - valid_rows AS invalid_rows
FROM file_counts"""

UPSERT_SALE_FACTS_SQL = WAREHOUSE + "\nSELECT * FROM facts"
UPSERT_STORE_DIMENSION_SQL = WAREHOUSE + "\nSELECT * FROM stores"
BATCH_LOG_INSERT_ONCE_SQL = WAREHOUSE + "\nSELECT * FROM log"

DAILY_SALES_AGGREGATES_SQL = WAREHOUSE + f"""
, daily AS (
  SELECT CAST(transaction_time AS DATE) AS transaction_date,
         count(DISTINCT store_token)::BIGINT AS active_stores,
         CAST(sum(amount) AS DECIMAL(22,2)) AS total_sales,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_sales
  FROM facts WHERE transaction_time IS NOT NULL GROUP BY 1)
SELECT {AS_OF_SQL} AS snapshot_date, transaction_date, active_stores, total_sales, avg_sales,
  CAST(sum(total_sales) OVER (PARTITION BY date_trunc('month', transaction_date) ORDER BY transaction_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
    AS mtd_sales_accumulated
FROM daily"""

REPORT_DAILY_SALES_SQL = (
    "SELECT * FROM (" + DAILY_SALES_AGGREGATES_SQL + ") ORDER BY transaction_date DESC LIMIT 40"
)

BATCH_SUMMARY_ALL_DATES_SQL = WAREHOUSE + f"""
SELECT {AS_OF_SQL} AS snapshot_date, batch_date,
  sum(total_rows)::BIGINT AS total_processed, sum(valid_rows)::BIGINT AS valid_rows,
  sum(invalid_rows)::BIGINT AS ignored_rows
FROM log GROUP BY batch_date"""

REPORT_BATCH_SUMMARY_SQL = (
    "SELECT * FROM (" + BATCH_SUMMARY_ALL_DATES_SQL + ") ORDER BY batch_date DESC LIMIT 40"
)

STORE_DAILY_DENSE_RANK_SQL = WAREHOUSE + """
, totals AS (
  SELECT CAST(f.transaction_time AS DATE) AS t_date, f.store_token, s.store_name,
         CAST(sum(f.amount) AS DECIMAL(22,2)) AS total
  FROM facts f JOIN stores s USING (store_token)
  WHERE f.transaction_time IS NOT NULL GROUP BY ALL)
SELECT t_date, store_token, store_name, total,
  dense_rank() OVER (PARTITION BY t_date ORDER BY total DESC NULLS FIRST)::BIGINT AS rnk
FROM totals"""

REPORT_TOP_STORES_SQL = (
    f"SELECT {AS_OF_SQL} AS snapshot_date, t_date, rnk, total, store_token, store_name FROM ("
    + STORE_DAILY_DENSE_RANK_SQL
    + ") WHERE rnk <= 5 ORDER BY t_date DESC, rnk, store_token"
)


MISSING_VALUE_TOKENS_SQL = "SELECT delivery_id, line_no, " + ", ".join(
    f"{_missing(c)} AS {c}"
    for c in ["store_token", "transaction_id", "receipt_token", "transaction_time", "amount", "user_role"]
) + " FROM sale_feed"

CLASSIFY_AMOUNT_FAULT_SQL = f"""
WITH t AS (SELECT amount, count(*)::BIGINT AS lines, {_amount_text("amount")} AS a_text FROM sale_feed GROUP BY amount)
SELECT amount,
  CASE WHEN regexp_full_match(a_text, '{_NUMBER}') AND try_cast(a_text AS DECIMAL(12,2)) IS NOT NULL THEN 'ok'
       WHEN regexp_full_match(a_text, '{_NUMBER}') OR regexp_full_match(a_text, '{_INF}') THEN 'overflow'
       ELSE 'not_number' END AS status,
  lines
FROM t"""

TEXT_LENGTH_CHECK_SQL = f"""
SELECT 'sale' AS source, delivery_id, line_no,
  {_too_long(_missing("receipt_token"), 50)} OR {_too_long(_missing("user_role"), 50)} AS too_long
FROM sale_feed
UNION ALL
SELECT 'store', delivery_id, line_no,
  {_too_long(_missing("store_group"), 50)} OR {_too_long(_missing("store_name"), 255)}
FROM store_feed"""

REJECT_BAD_FILES_SQL = _with(FILES_CTE, SALE_CTE, STORE_CTE) + """
, lines AS (
  SELECT delivery_id, line_no, fault,
    CASE WHEN fault = 'amount_not_number' THEN 'invalid' WHEN fault IS NOT NULL THEN 'fatal' END AS fault_class
  FROM sale_checked
  UNION ALL
  SELECT delivery_id, line_no, fault, CASE WHEN fault IS NOT NULL THEN 'fatal' END FROM store_checked),
per AS (
  SELECT delivery_id,
    count(*) FILTER (WHERE fault_class = 'fatal')::BIGINT AS fatal_lines,
    arg_min(fault, line_no) FILTER (WHERE fault_class = 'fatal') AS first_fault,
    count(*) FILTER (WHERE fault_class = 'invalid')::BIGINT AS invalid_lines
  FROM lines GROUP BY delivery_id)
SELECT p.delivery_id, f.file_name, f.kind, p.fatal_lines, p.first_fault, p.invalid_lines
FROM per p JOIN files f USING (delivery_id) WHERE p.fatal_lines > 0"""

QUARANTINE_REJECTED_LINES_SQL = _with(FILES_CTE, SALE_CTE, STORE_CTE) + """
SELECT 'sale' AS source, delivery_id, line_no, file_name, fault,
  CASE WHEN fault = 'amount_not_number' THEN 'invalid' ELSE 'fatal' END AS fault_class,
  [store_token, transaction_id, receipt_token, transaction_time, amount, user_role] AS raw
FROM sale_checked WHERE fault IS NOT NULL
UNION ALL
SELECT 'store', delivery_id, line_no, file_name, fault, 'fatal', [store_group, store_token, store_name]
FROM store_checked WHERE fault IS NOT NULL"""

INGEST_INBOX_SQL = WAREHOUSE + """
, store_counts AS (
  SELECT delivery_id, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE fault IS NULL)::BIGINT AS valid_rows
  FROM store_checked GROUP BY delivery_id)
SELECT f.delivery_id, f.file_name, f.kind,
  CASE WHEN f.kind IS NULL THEN 'not_picked' WHEN f.kind = 'ignored' THEN 'ignored' ELSE 'loaded' END AS status,
  CASE WHEN f.kind = 'sales' THEN f.name_date END AS batch_date,
  CASE WHEN f.kind = 'sales' THEN c.total_rows WHEN f.kind = 'stores' THEN coalesce(s.total_rows, 0) END AS total_rows,
  CASE WHEN f.kind = 'sales' THEN c.valid_rows WHEN f.kind = 'stores' THEN coalesce(s.valid_rows, 0) END AS valid_rows,
  CASE WHEN f.kind = 'sales' THEN c.total_rows - c.valid_rows
       WHEN f.kind = 'stores' THEN coalesce(s.total_rows, 0) - coalesce(s.valid_rows, 0) END AS invalid_rows
FROM files f LEFT JOIN file_counts c USING (delivery_id) LEFT JOIN store_counts s USING (delivery_id)"""

MONTH_TO_DATE_TOTALS_SQL = (
    "SELECT transaction_date, total_sales, mtd_sales_accumulated FROM (" + DAILY_SALES_AGGREGATES_SQL + ")"
)

SALES_WITH_STORE_SQL = WAREHOUSE + """
SELECT f.store_token, f.transaction_id, f.transaction_time, f.amount, s.store_name, s.store_group
FROM facts f JOIN stores s USING (store_token)"""

STORE_DAY_TOTALS_SQL = (
    "SELECT t_date, store_token, store_name, total FROM (" + STORE_DAILY_DENSE_RANK_SQL + ")"
)

UNKNOWN_STORE_SALES_SQL = WAREHOUSE + """
SELECT store_token, count(*)::BIGINT AS sales, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
  min(CAST(transaction_time AS DATE)) AS first_day, max(CAST(transaction_time AS DATE)) AS last_day
FROM facts WHERE store_token NOT IN (SELECT store_token FROM stores) GROUP BY store_token"""

STORES_WITHOUT_SALES_SQL = WAREHOUSE + """
SELECT store_token, store_group, store_name FROM stores
WHERE store_token NOT IN (SELECT store_token FROM facts)"""

MONTHLY_STORE_SALES_SQL = WAREHOUSE + """
SELECT CAST(date_trunc('month', transaction_time) AS DATE) AS month, f.store_token, s.store_name,
  count(*)::BIGINT AS sales, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
  count(*) FILTER (WHERE amount < 0)::BIGINT AS refunds
FROM facts f LEFT JOIN stores s USING (store_token)
WHERE transaction_time IS NOT NULL GROUP BY ALL"""

STORE_DAY_TOTALS_ALL_STORES_SQL = WAREHOUSE + """
SELECT CAST(f.transaction_time AS DATE) AS t_date, f.store_token, any_value(s.store_name) AS store_name,
  CAST(sum(f.amount) AS DECIMAL(22,2)) AS total
FROM facts f LEFT JOIN stores s USING (store_token) WHERE f.transaction_time IS NOT NULL GROUP BY 1, 2"""

STORE_SALES_GAPS_SQL = WAREHOUSE + """
, days AS (SELECT DISTINCT store_token, CAST(transaction_time AS DATE) AS d FROM facts WHERE transaction_time IS NOT NULL),
spans AS (SELECT store_token, min(d) AS a, max(d) AS b FROM days GROUP BY 1),
silent AS (
  SELECT store_token, CAST(u.d AS DATE) AS d FROM spans, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS u(d)
  EXCEPT SELECT store_token, d FROM days),
spells AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY store_token ORDER BY d) AS INTEGER) AS spell FROM silent)
SELECT store_token, min(d) AS gap_start, max(d) AS gap_end, count(*)::BIGINT AS days FROM spells GROUP BY store_token, spell"""

STORE_GROUP_DAILY_SALES_SQL = WAREHOUSE + """
SELECT CAST(f.transaction_time AS DATE) AS t_date, s.store_group, count(DISTINCT f.store_token)::BIGINT AS stores,
  count(*)::BIGINT AS sales, CAST(sum(f.amount) AS DECIMAL(22,2)) AS total_amount
FROM facts f JOIN stores s USING (store_token) WHERE f.transaction_time IS NOT NULL GROUP BY ALL"""

ROLE_DAILY_SALES_SQL = WAREHOUSE + """
, r AS (SELECT *, trim(user_role, ' \t\r\n') AS t FROM facts WHERE transaction_time IS NOT NULL)
SELECT CAST(transaction_time AS DATE) AS t_date, upper(substr(t, 1, 1)) || lower(substr(t, 2)) AS role,
  count(*)::BIGINT AS sales, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM r GROUP BY ALL"""

REFUND_DAILY_SUMMARY_SQL = WAREHOUSE + """
, d AS (
  SELECT CAST(transaction_time AS DATE) AS t_date,
    count(*) FILTER (WHERE amount < 0)::BIGINT AS refunds,
    CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(22,2)) AS refund_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(22,2)) AS gross_amount
  FROM facts WHERE transaction_time IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN gross_amount <> 0 THEN -CAST(refund_amount AS DOUBLE) / CAST(gross_amount AS DOUBLE) END
  AS refund_share FROM d"""

RECONCILE_LOG_WITH_FACTS_SQL = WAREHOUSE + """
, l AS (SELECT batch_date, sum(valid_rows) AS v FROM log GROUP BY 1),
  f AS (SELECT batch_date, count(*) AS n FROM facts GROUP BY 1)
SELECT coalesce(l.batch_date, f.batch_date) AS batch_date, coalesce(l.v, 0)::BIGINT AS logged_valid,
  coalesce(f.n, 0)::BIGINT AS facts, (coalesce(l.v, 0) - coalesce(f.n, 0))::BIGINT AS gap
FROM l FULL OUTER JOIN f ON l.batch_date IS NOT DISTINCT FROM f.batch_date"""

STORE_FIRST_LAST_SALE_SQL = WAREHOUSE + """
SELECT store_token, min(transaction_time) AS first_sale, max(transaction_time) AS last_sale,
  count(*)::BIGINT AS sales, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
  store_token IN (SELECT store_token FROM stores) AS known
FROM facts GROUP BY store_token"""

TRANSACTION_IDS_AT_MANY_STORES_SQL = WAREHOUSE + """
SELECT transaction_id, count(*)::BIGINT AS stores, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM facts GROUP BY transaction_id HAVING count(*) >= 2"""

EXACT_REPEATED_LINES_SQL = """
SELECT delivery_id, store_token, transaction_id, receipt_token, transaction_time, amount, user_role,
  count(*)::BIGINT AS copies, min(line_no) AS first_line
FROM sale_feed GROUP BY ALL HAVING count(*) >= 2"""

LATE_LINE_LAG_BY_BATCH_SQL = _with(FILES_CTE, SALE_CTE) + """
SELECT batch_date, (batch_date - CAST(c_time AS DATE))::BIGINT AS lag_days, count(*)::BIGINT AS lines
FROM sale_checked WHERE fault IS NULL GROUP BY ALL"""

FACT_VERSIONS_PER_KEY_SQL = WAREHOUSE + """
SELECT f.store_token, f.transaction_id, f.versions, f.amount AS first_amount, f.transaction_time AS first_time,
  l.amount AS final_amount, l.transaction_time AS final_time
FROM fact_ranked f JOIN fact_ranked l USING (store_token, transaction_id)
WHERE f.rn_first = 1 AND l.rn_last = 1 AND f.versions >= 2"""

CORRECTIONS_MOVING_DAY_SQL = WAREHOUSE + """
SELECT f.store_token, f.transaction_id, CAST(f.transaction_time AS DATE) AS first_day,
  CAST(l.transaction_time AS DATE) AS final_day, f.batch_date,
  date_trunc('month', f.transaction_time) IS DISTINCT FROM date_trunc('month', l.transaction_time) AS moved_month
FROM fact_ranked f JOIN fact_ranked l USING (store_token, transaction_id)
WHERE f.rn_first = 1 AND l.rn_last = 1 AND f.versions >= 2
  AND CAST(f.transaction_time AS DATE) IS DISTINCT FROM CAST(l.transaction_time AS DATE)"""

STORE_RENAME_HISTORY_SQL = WAREHOUSE + """
, v AS (
  SELECT store_token, delivery_id, line_no, store_name AS new_name,
    lag(store_name) OVER w AS old_name, row_number() OVER w AS n
  FROM store_versions WINDOW w AS (PARTITION BY store_token ORDER BY src, run_id, file_name, delivery_id, line_no))
SELECT store_token, delivery_id, line_no, old_name, new_name FROM v
WHERE n > 1 AND old_name IS DISTINCT FROM new_name"""

STORE_SALES_7DAY_ROLLING_SQL = WAREHOUSE + """
, d AS (
  SELECT CAST(transaction_time AS DATE) AS t_date, store_token, CAST(sum(amount) AS DECIMAL(22,2)) AS day_total
  FROM facts WHERE transaction_time IS NOT NULL GROUP BY ALL)
SELECT t_date, store_token, day_total,
  CAST(sum(day_total) OVER (PARTITION BY store_token ORDER BY t_date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS rolling_7d
FROM d"""

REDELIVERED_FILE_NAMES_SQL = WAREHOUSE + """
, lines AS (SELECT delivery_id, count(*) AS n FROM sale_feed GROUP BY 1),
  d AS (
    SELECT f.file_name, f.delivery_id, f.run_id, coalesce(l.n, 0) AS n,
      row_number() OVER (PARTITION BY f.file_name ORDER BY f.run_id, f.delivery_id) AS rn,
      count(*) OVER (PARTITION BY f.file_name) AS deliveries
    FROM sales_files f LEFT JOIN lines l USING (delivery_id))
SELECT d.file_name, d.deliveries::BIGINT AS deliveries, d.delivery_id AS first_delivery_id,
  g.total_rows AS logged_total_rows, g.valid_rows AS logged_valid_rows,
  (SELECT sum(n) FROM d d2 WHERE d2.file_name = d.file_name AND d2.rn > 1)::BIGINT AS later_lines
FROM d LEFT JOIN log g USING (file_name) WHERE d.rn = 1 AND d.deliveries >= 2"""

AUDIT_STAMPS_SQL = WAREHOUSE + f"""
SELECT 'dim_stores' AS table_name, coalesce(updated_at = {RUN_TS_SQL}, false) AS stamped, count(*)::BIGINT AS rows
FROM stores GROUP BY ALL
UNION ALL
SELECT 'fact_sales', coalesce(loaded_at = {RUN_TS_SQL}, false), count(*)::BIGINT FROM facts GROUP BY ALL
UNION ALL
SELECT 'sys_batch_log', coalesce(processed_at = {RUN_TS_SQL}, false), count(*)::BIGINT FROM log GROUP BY ALL"""

REPORT_DAILY_SALES_ON_HISTORY_SQL = f"""
WITH daily AS (
  SELECT CAST(transaction_time AS DATE) AS transaction_date,
         count(DISTINCT store_token)::BIGINT AS active_stores,
         CAST(sum(amount) AS DECIMAL(22,2)) AS total_sales,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_sales
  FROM fact_history WHERE transaction_time IS NOT NULL GROUP BY 1)
SELECT {AS_OF_SQL} AS snapshot_date, transaction_date, active_stores, total_sales, avg_sales,
  CAST(sum(total_sales) OVER (PARTITION BY date_trunc('month', transaction_date) ORDER BY transaction_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
    AS mtd_sales_accumulated
FROM daily ORDER BY transaction_date DESC LIMIT 40"""

REPORT_TOP_STORES_ON_HISTORY_SQL = f"""
WITH totals AS (
  SELECT CAST(f.transaction_time AS DATE) AS t_date, f.store_token, s.store_name,
         CAST(sum(f.amount) AS DECIMAL(22,2)) AS total
  FROM fact_history f JOIN store_history s USING (store_token)
  WHERE f.transaction_time IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY t_date ORDER BY total DESC NULLS FIRST)::BIGINT AS rnk FROM totals)
SELECT {AS_OF_SQL} AS snapshot_date, t_date, rnk, total, store_token, store_name FROM ranked WHERE rnk <= 5"""

TYPED_TABLE_ROUNDTRIP_SQL = "SELECT * FROM fact_history"


# Replayed daily runs: run r is dated 2023-01-01 + r days and stamped at 06:00.
_RUN_DATE = "(DATE '2023-01-01' + CAST(run_id AS INTEGER))"
_RUN_TS = f"(CAST({_RUN_DATE} AS TIMESTAMP) + INTERVAL 6 HOUR)"
_REPLAY = (
    _with(FILES_CTE.replace(AS_OF_SQL, _RUN_DATE), SALE_CTE, STORE_CTE,
          FACTS_CTE.replace(f"batch_date, {RUN_TS_SQL},", f"batch_date, {_RUN_TS},"),
          STORES_CTE.replace(f"c_name, {RUN_TS_SQL},", f"c_name, {_RUN_TS},"))
    + ", runs AS (SELECT DISTINCT run_id AS r FROM inbox_files)"
)

INGEST_RUNS_IN_ORDER_SQL = _REPLAY + "\nSELECT * FROM facts"

STORE_DIMENSION_AS_OF_RUN_SQL = _REPLAY + """
, seen AS (
  SELECT r, v.* FROM runs JOIN store_versions v ON v.src = 0 OR v.run_id <= r),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY r, store_token ORDER BY src, run_id, file_name, delivery_id, line_no) AS rn_first,
    row_number() OVER (PARTITION BY r, store_token
                       ORDER BY src DESC, run_id DESC, file_name DESC, delivery_id DESC, line_no DESC) AS rn_last
  FROM seen)
SELECT f.r AS run_id, f.store_token, f.store_group, l.store_name, l.updated_at
FROM ranked f JOIN ranked l USING (r, store_token) WHERE f.rn_first = 1 AND l.rn_last = 1"""

FACT_CHANGE_FEED_SQL = _REPLAY + """
, after_run AS (
  SELECT * FROM (
    SELECT *, CASE WHEN src = 0 THEN -1 ELSE run_id END AS r,
      row_number() OVER (PARTITION BY store_token, transaction_id, CASE WHEN src = 0 THEN -1 ELSE run_id END
                         ORDER BY file_name DESC, delivery_id DESC, line_no DESC) AS rn
    FROM fact_versions) WHERE rn = 1)
SELECT n.r::BIGINT AS run_id, n.store_token, n.transaction_id,
  CASE WHEN o.store_token IS NULL THEN 'insert' ELSE 'update' END AS change,
  o.amount AS old_amount, n.amount AS new_amount, o.transaction_time AS old_time, n.transaction_time AS new_time
FROM after_run n ASOF LEFT JOIN after_run o
  ON n.store_token = o.store_token AND n.transaction_id = o.transaction_id AND n.r > o.r
WHERE n.r >= 0 AND (o.store_token IS NULL OR n.amount IS DISTINCT FROM o.amount
  OR n.transaction_time IS DISTINCT FROM o.transaction_time)"""

REPORTS_AFTER_EACH_RUN_SQL = _REPLAY + """
, seen AS (
  SELECT r, v.* FROM runs JOIN fact_versions v ON v.src = 0 OR v.run_id <= r),
last_version AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY r, store_token, transaction_id
                                 ORDER BY src DESC, run_id DESC, file_name DESC, delivery_id DESC, line_no DESC) AS rn
    FROM seen) WHERE rn = 1),
daily AS (
  SELECT r, CAST(transaction_time AS DATE) AS transaction_date,
         count(DISTINCT store_token)::BIGINT AS active_stores,
         CAST(sum(amount) AS DECIMAL(22,2)) AS total_sales,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_sales
  FROM last_version WHERE transaction_time IS NOT NULL GROUP BY 1, 2),
mtd AS (
  SELECT *, CAST(sum(total_sales) OVER (PARTITION BY r, date_trunc('month', transaction_date)
                 ORDER BY transaction_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
              AS mtd_sales_accumulated,
    row_number() OVER (PARTITION BY r ORDER BY transaction_date DESC) AS pos
  FROM daily)
SELECT r AS run_id, DATE '2023-01-01' + CAST(r AS INTEGER) AS snapshot_date, transaction_date, active_stores,
  total_sales, avg_sales, mtd_sales_accumulated
FROM mtd WHERE pos <= 40"""

PENDING_DELIVERIES_SQL = REJECT_BAD_FILES_SQL.replace(
    "SELECT p.delivery_id, f.file_name, f.kind, p.fatal_lines, p.first_fault, p.invalid_lines\n"
    "FROM per p JOIN files f USING (delivery_id) WHERE p.fatal_lines > 0",
    """, rejected AS (SELECT delivery_id FROM per WHERE fatal_lines > 0),
runs AS (SELECT DISTINCT run_id AS r FROM inbox_files)
SELECT runs.r AS run_id, f.delivery_id, f.file_name, f.kind
FROM files f JOIN runs ON f.run_id <= runs.r
WHERE f.kind IS NOT NULL
  AND (f.run_id = runs.r OR f.delivery_id IN (SELECT delivery_id FROM rejected))""",
)


_LINE_COUNTS = """
, all_lines AS (
  SELECT delivery_id, line_no, fault,
    CASE WHEN fault = 'amount_not_number' THEN 'invalid' WHEN fault IS NOT NULL THEN 'fatal' END AS fault_class
  FROM sale_checked
  UNION ALL
  SELECT delivery_id, line_no, fault, CASE WHEN fault IS NOT NULL THEN 'fatal' END FROM store_checked),
per_delivery AS (
  SELECT delivery_id, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE fault IS NULL)::BIGINT AS valid_rows,
    count(*) FILTER (WHERE fault_class = 'fatal') AS fatal_lines
  FROM all_lines GROUP BY delivery_id)"""

INGEST_INBOX_REJECT_FILE_SQL = _with(FILES_CTE, SALE_CTE, STORE_CTE) + _LINE_COUNTS + """
SELECT f.delivery_id, f.file_name, f.kind,
  CASE WHEN f.kind IS NULL THEN 'not_picked' WHEN f.kind = 'ignored' THEN 'ignored'
       WHEN coalesce(p.fatal_lines, 0) > 0 THEN 'rejected' ELSE 'loaded' END AS status,
  CASE WHEN f.kind = 'sales' THEN f.name_date END AS batch_date,
  CASE WHEN f.kind IN ('sales', 'stores') THEN coalesce(p.total_rows, 0) END AS total_rows,
  CASE WHEN f.kind IN ('sales', 'stores') THEN coalesce(p.valid_rows, 0) END AS valid_rows,
  CASE WHEN f.kind IN ('sales', 'stores') THEN coalesce(p.total_rows, 0) - coalesce(p.valid_rows, 0) END
    AS invalid_rows
FROM files f LEFT JOIN per_delivery p USING (delivery_id)"""

REJECTS_BY_REASON_AND_FILE_SQL = _with(FILES_CTE, SALE_CTE, STORE_CTE) + _LINE_COUNTS + """
SELECT l.delivery_id, f.file_name, l.fault, count(*)::BIGINT AS lines,
  count(*) / any_value(p.total_rows)::DOUBLE AS share
FROM all_lines l JOIN files f USING (delivery_id) JOIN per_delivery p USING (delivery_id)
WHERE l.fault IS NOT NULL GROUP BY l.delivery_id, f.file_name, l.fault"""

WRITE_REPORTS_SQL = (
    "SELECT 'output_1_batches' AS report, 'written' AS status, count(*)::BIGINT AS rows FROM ("
    + REPORT_BATCH_SUMMARY_SQL
    + ") UNION ALL SELECT 'output_2_daily_sales', 'written', count(*)::BIGINT FROM ("
    + REPORT_DAILY_SALES_SQL
    + ") UNION ALL SELECT 'output_3_top_stores', 'written', count(*)::BIGINT FROM ("
    + REPORT_TOP_STORES_SQL
    + ")"
)

WITHDRAW_DELIVERY_SQL = UPSERT_SALE_FACTS_SQL.replace(
    "FROM inbox_files)",
    """FROM inbox_files WHERE delivery_id NOT IN (
    SELECT arg_max(delivery_id, (run_id, delivery_id)) FROM inbox_files
    WHERE suffix(file_name, '.csv') AND contains(file_name, 'sales') AND NOT contains(file_name, 'stores')
    GROUP BY file_name HAVING count(*) > 1))""",
)

ROLL_BACK_TO_RUN_SQL = INGEST_RUNS_IN_ORDER_SQL.replace("FROM inbox_files)", "FROM inbox_files WHERE run_id <= 365)", 1)

DAILY_SALES_TOUCHED_DAYS_SQL = (
    WAREHOUSE
    + """
, by_run AS (
  SELECT store_token, transaction_id, CASE WHEN src = 0 THEN -1 ELSE run_id END AS r,
    CAST(arg_max({'t': transaction_time}, {'f': file_name, 'd': delivery_id, 'l': line_no}).t AS DATE) AS day
  FROM (SELECT * REPLACE (coalesce(file_name, '') AS file_name, coalesce(delivery_id, 0) AS delivery_id, coalesce(line_no, 0) AS line_no)
        FROM fact_versions)
  GROUP BY ALL),
touched AS (
  SELECT day, r FROM by_run
  UNION ALL
  SELECT lag(day) OVER (PARTITION BY store_token, transaction_id ORDER BY r), r FROM by_run),
last_touch AS (SELECT day AS transaction_date, nullif(max(r), -1)::BIGINT AS last_run_id FROM touched GROUP BY 1),
daily AS ("""
    + DAILY_SALES_AGGREGATES_SQL.split("daily AS (", 1)[1].replace(f"SELECT {AS_OF_SQL} AS snapshot_date, transaction_date", "SELECT transaction_date").replace(
        "\nFROM daily", ", last_run_id\nFROM daily LEFT JOIN last_touch USING (transaction_date)"
    )
)

LIKE_FOR_LIKE_SALES_SQL = WAREHOUSE + """
, monthly AS (
  SELECT store_token, CAST(date_trunc('month', transaction_time) AS DATE) AS month, sum(amount) AS total
  FROM facts WHERE transaction_time IS NOT NULL GROUP BY ALL)
SELECT n.month, count(*)::BIGINT AS stores, CAST(sum(n.total) AS DECIMAL(22,2)) AS total_sales,
  CAST(sum(b.total) AS DECIMAL(22,2)) AS year_ago_sales,
  CAST(sum(n.total) AS DOUBLE) / nullif(CAST(sum(b.total) AS DOUBLE), 0) AS ratio
FROM monthly n JOIN monthly b ON n.store_token = b.store_token AND n.month = b.month + INTERVAL 1 YEAR
GROUP BY n.month"""

GROUP_SALES_AT_SALE_TIME_SQL = WAREHOUSE + """
, versions AS (
  SELECT store_token, store_group, CASE WHEN src = 1 THEN DATE '2023-01-01' + CAST(run_id AS INTEGER) END AS valid_from,
    row_number() OVER (PARTITION BY store_token ORDER BY src, run_id, file_name, delivery_id, line_no) AS n
  FROM store_versions),
dated AS (SELECT *, CAST(transaction_time AS DATE) AS day FROM facts WHERE transaction_time IS NOT NULL),
placed AS (
  SELECT f.day, f.amount, (
    SELECT arg_max({'g': v.store_group}, CASE WHEN v.valid_from IS NULL OR v.valid_from <= f.day THEN v.n ELSE -v.n END).g
    FROM versions v WHERE v.store_token = f.store_token) AS store_group
  FROM dated f)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, store_group, count(*)::BIGINT AS sales,
  CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM placed GROUP BY ALL"""

ORACLE: dict[str, str] = {
}
