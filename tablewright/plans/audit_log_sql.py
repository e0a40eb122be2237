"""DuckDB SQL equivalents of the plans in `tablewright.plans.audit_log`."""

from tablewright.plans.model import CUSTOMER_LIST


def _parse_row_image(json_column: str) -> str:
    fields = ", ".join(
        f"{c} := json_extract_string({json_column}, '$.{c}')"
        for c in CUSTOMER_LIST.columns
    )
    return f"""CASE WHEN NOT json_valid({json_column}) THEN NULL
        WHEN json_type({json_column}) = 'OBJECT' THEN struct_pack({fields}) END"""


_ENTRIES = f"""
entries AS (
    SELECT *, {_parse_row_image("old_data")} AS old_row, {_parse_row_image("new_data")} AS new_row
    FROM customer_audit_log
)"""

KEY_STATES = f"""{_ENTRIES},
states AS (
    SELECT * EXCLUDE (customer_id),
        CASE WHEN old_row.customer_id = customer_key THEN old_row END AS state_before,
        CASE WHEN new_row.customer_id = customer_key THEN new_row END AS state_after
    FROM (
        SELECT *, unnest(list_distinct([old_row.customer_id, new_row.customer_id])) AS customer_key
        FROM entries
    )
),
last_states AS (
    SELECT * FROM states QUALIFY log_id = max(log_id) OVER (PARTITION BY customer_key)
)"""

REPLAYED_CUSTOMERS_SQL = f"""
WITH {KEY_STATES}
SELECT unnest(state_after), log_id AS last_log_id FROM last_states WHERE state_after IS NOT NULL"""

CUSTOMERS_AS_OF_SQL = f"""
WITH {KEY_STATES},
undone AS (
    SELECT * FROM states WHERE logged_at > TIMESTAMP '2025-01-01'
    QUALIFY log_id = min(log_id) OVER (PARTITION BY customer_key)
)
SELECT * FROM customer_master ANTI JOIN undone ON customer_id = customer_key
UNION ALL
SELECT unnest(state_before) FROM undone WHERE state_before IS NOT NULL"""

CUSTOMER_HISTORY_SQL = f"""
WITH {KEY_STATES},
turns AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY customer_key ORDER BY log_id)
    QUALIFY row_number() OVER w = 1 OR lag(state_after) OVER w IS DISTINCT FROM state_after
)
SELECT customer_key AS customer_id, CAST(count(state_after) OVER w AS INTEGER) AS version_no,
    {", ".join(f"state_after.{c} AS {c}" for c in CUSTOMER_LIST.columns[1:])},
    logged_at AS valid_from, lead(logged_at) OVER w AS valid_to,
    lead(log_id) OVER w IS NULL AS is_current
FROM turns
WINDOW w AS (PARTITION BY customer_key ORDER BY log_id)
QUALIFY state_after IS NOT NULL"""

FIELD_CHANGES_SQL = f"WITH {_ENTRIES}" + "\nUNION ALL".join(f"""
SELECT log_id, '{c}' AS field_name, customer_id, old_row.{c} AS old_value, new_row.{c} AS new_value,
    logged_at
FROM entries
WHERE operation_type = 'UPDATE' AND old_row IS NOT NULL AND new_row IS NOT NULL
    AND old_row.{c} IS DISTINCT FROM new_row.{c}""" for c in CUSTOMER_LIST.columns)

DAILY_ACTIVITY_SQL = f"""
WITH {_ENTRIES}
SELECT CAST(logged_at AS DATE) AS log_date, operation_type, count(*) AS entries,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (WHERE has_both AND old_row IS NOT DISTINCT FROM new_row) AS unchanged,
    count(*) FILTER (WHERE has_both AND old_row.customer_id IS DISTINCT FROM new_row.customer_id)
        AS key_changes
FROM (SELECT *, old_row IS NOT NULL AND new_row IS NOT NULL AS has_both FROM entries)
GROUP BY 1, 2"""

CHAIN_BREAKS_SQL = f"""
WITH {KEY_STATES}
SELECT customer_key, log_id, lag(log_id) OVER w AS previous_log_id,
    CASE WHEN lag(state_after) OVER w IS NULL THEN 'missing_insert'
        WHEN state_before IS NULL THEN 'missing_delete' ELSE 'missing_update'
    END AS problem
FROM states
WINDOW w AS (PARTITION BY customer_key ORDER BY log_id)
QUALIFY previous_log_id IS NOT NULL AND lag(state_after) OVER w IS DISTINCT FROM state_before"""

RECONCILIATION_SQL = f"""
WITH {KEY_STATES},
current_rows AS (
    SELECT customer_id AS customer_key, m AS current_row FROM customer_master m
    WHERE customer_id IS NOT NULL
)
SELECT customer_key, log_id AS last_log_id,
    CASE WHEN log_id IS NULL THEN 'unlogged'
        WHEN current_row IS NULL THEN if(state_after IS NULL, 'gone', 'missing_row')
        WHEN state_after IS NULL THEN 'unexpected_row'
        ELSE if(current_row IS NOT DISTINCT FROM state_after, 'match', 'differs')
    END AS status
FROM current_rows FULL JOIN last_states USING (customer_key)"""

NET_CHANGES_SQL = f"""
WITH {KEY_STATES},
spans AS (
    SELECT customer_key, CAST(date_trunc('month', logged_at) AS DATE) AS month_start,
        min(log_id) AS first_id, max(log_id) AS last_id, count(*) AS entries
    FROM states WHERE logged_at IS NOT NULL GROUP BY 1, 2
)
SELECT s.customer_key, month_start,
    CASE WHEN a.state_before IS NULL THEN 'INSERT' WHEN z.state_after IS NULL THEN 'DELETE'
        ELSE 'UPDATE'
    END AS net_operation,
    if(a.state_before IS NULL, NULL, a.old_data) AS old_data,
    if(z.state_after IS NULL, NULL, z.new_data) AS new_data, s.entries
FROM spans s
    JOIN states a ON a.customer_key = s.customer_key AND a.log_id = first_id
    JOIN states z ON z.customer_key = s.customer_key AND z.log_id = last_id
WHERE a.state_before IS DISTINCT FROM z.state_after"""

KEY_LINEAGE_SQL = f"""
WITH RECURSIVE {_ENTRIES},
moves AS (
    SELECT log_id, old_row.customer_id AS old_key, new_row.customer_id AS new_key
    FROM entries WHERE old_key <> new_key
),
steps(origin, reached) AS (
    SELECT old_key, new_key FROM moves UNION SELECT new_key, old_key FROM moves
),
reach(customer_key, reached) AS (
    SELECT origin, reached FROM steps
    UNION
    SELECT customer_key, steps.reached FROM reach JOIN steps ON origin = reach.reached
)
SELECT customer_key, arg_max(new_key, log_id) AS latest_key, count(DISTINCT reached) AS key_count,
    count(log_id) AS change_count
FROM reach LEFT JOIN moves ON old_key = reached
GROUP BY customer_key"""
