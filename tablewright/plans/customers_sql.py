"""DuckDB SQL reference queries for `tablewright.plans.customers`."""

from tablewright.plans.audit_log_sql import KEY_STATES
from tablewright.plans.model import CUSTOMER_LIST
from tablewright.plans.shared_sql import (
    CUSTOMER_COLUMNS,
    KNOWN_OPERATION,
    customer_image,
    try_cast_integer,
    positional_rows,
)

_LAST_LOG_ID = "(SELECT coalesce(max(log_id), 0) FROM customer_audit_log)"

_NUMBER = try_cast_integer("customer_id")

_UNIQUE_FILES = f"""{positional_rows("customers", CUSTOMER_LIST.columns)},
accepted AS (
    SELECT * FROM delivered WHERE file_id IN (
        SELECT file_id FROM delivered GROUP BY 1
        HAVING count(DISTINCT customer_id) = count(customer_id)
    )
)"""


def _maintenance_entries(
    operation: str, old_data: str, new_data: str, source_query: str
) -> str:
    return f"""
SELECT {_LAST_LOG_ID} + row_number() OVER (ORDER BY r.customer_id) AS log_id,
    r.customer_id AS customer_key, {try_cast_integer("r.customer_id")} AS customer_id,
    '{operation}' AS operation_type, old_data, new_data, TIMESTAMP '2026-02-01' AS logged_at
FROM (
    SELECT customer_id, CAST({old_data} AS VARCHAR) AS old_data,
        CAST({new_data} AS VARCHAR) AS new_data
    FROM ({source_query}) WHERE {_NUMBER} IS NOT NULL
) r"""


UPSERTED_CUSTOMERS_SQL = f"""
WITH {_UNIQUE_FILES}
SELECT {CUSTOMER_COLUMNS}
FROM (SELECT * FROM accepted UNION ALL BY NAME SELECT * FROM customer_master)
QUALIFY customer_id IS NULL OR row_number() OVER (
    PARTITION BY customer_id ORDER BY received_at DESC NULLS LAST, file_id DESC
) = 1"""

FILE_UPSERT_ENTRIES_SQL = f"""
WITH {_UNIQUE_FILES},
written AS (
    SELECT file_id, received_at, customer_id AS customer_key, {customer_image()} AS new_data,
        lag(new_data) OVER (PARTITION BY customer_id ORDER BY received_at NULLS FIRST, file_id)
            AS old_data
    FROM (
        SELECT * FROM accepted
        WHERE file_id NOT IN (SELECT file_id FROM accepted WHERE {_NUMBER} IS NULL)
        UNION ALL BY NAME SELECT * FROM customer_master
    )
)
SELECT {_LAST_LOG_ID} + row_number() OVER (ORDER BY received_at, file_id, customer_key) AS log_id,
    file_id, customer_key, {try_cast_integer("customer_key")} AS customer_id,
    if(old_data IS NULL, 'INSERT', 'UPDATE') AS operation_type, old_data, new_data,
    received_at AS logged_at
FROM written WHERE file_id IS NOT NULL"""

CHANGE_ENTRIES_SQL = f"""
WITH RECURSIVE changes AS (
    SELECT change_id, changed_at, operation, customer_id AS customer_key,
        if(operation = 'DELETE', NULL, {customer_image()}) AS image,
        row_number() OVER (PARTITION BY customer_id ORDER BY change_id) AS step
    FROM (SELECT DISTINCT * FROM customer_changes)
    WHERE {KNOWN_OPERATION} AND {_NUMBER} IS NOT NULL
),
walk(customer_key, step, acted, old_data, new_data) AS (
    SELECT c.customer_key, 0::BIGINT, false, NULL::VARCHAR,
        if(customer_id IS NULL, NULL, {customer_image()})
    FROM changes c LEFT JOIN customer_master ON customer_id = c.customer_key WHERE c.step = 1
    UNION ALL
    SELECT c.customer_key, c.step,
        c.operation = 'UPSERT' OR (c.operation = 'INSERT') = (w.new_data IS NULL) AS acts,
        w.new_data, if(acts, c.image, w.new_data)
    FROM walk w JOIN changes c ON c.customer_key = w.customer_key AND c.step = w.step + 1
)
SELECT {_LAST_LOG_ID} + row_number() OVER (ORDER BY change_id) AS log_id, change_id,
    {try_cast_integer("customer_key")} AS customer_id,
    CASE WHEN old_data IS NULL THEN 'INSERT' WHEN new_data IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS operation_type,
    old_data, new_data, changed_at AS logged_at
FROM walk JOIN changes USING (customer_key, step) WHERE acted"""

LATEST_CHANGES = f"""
latest AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL AND {KNOWN_OPERATION}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)"""

MERGED_CUSTOMERS_SQL = f"""
WITH {LATEST_CHANGES}
SELECT {CUSTOMER_COLUMNS}, change_id FROM latest WHERE operation <> 'DELETE'
UNION ALL
SELECT *, NULL FROM customer_master ANTI JOIN latest USING (customer_id)"""

INSERTED_CUSTOMERS_SQL = f"""
SELECT {CUSTOMER_COLUMNS}, change_id
FROM (SELECT DISTINCT * FROM customer_changes WHERE operation = 'INSERT')
    ANTI JOIN customer_master USING (customer_id)
QUALIFY customer_id IS NULL OR change_id = min(change_id) OVER (PARTITION BY customer_id)
UNION ALL
SELECT *, NULL FROM customer_master"""

_CHANGED = ", ".join(
    f"if(s.{c} IS DISTINCT FROM t.{c}, '{c}', NULL)" for c in CUSTOMER_LIST.columns
)
_ERASED = " + ".join(
    f"(s.{c} IS NULL AND t.{c} IS NOT NULL)::INTEGER" for c in CUSTOMER_LIST.columns
)

UPSERT_PREVIEW_SQL = f"""
SELECT s.customer_id, change_id,
    CASE WHEN t.customer_id IS NULL THEN 'insert'
        WHEN coalesce({_CHANGED}) IS NULL THEN 'unchanged' ELSE 'update'
    END AS outcome,
    if(outcome = 'update', concat_ws(', ', {_CHANGED}), NULL) AS changed_columns,
    {_ERASED} AS erased
FROM (
    SELECT * FROM customer_changes WHERE operation = 'UPSERT' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
) s LEFT JOIN customer_master t ON s.customer_id = t.customer_id"""

INSERT_ENTRIES_SQL = _maintenance_entries(
    "INSERT",
    "NULL",
    customer_image(),
    f"SELECT * FROM ({INSERTED_CUSTOMERS_SQL}) WHERE change_id IS NOT NULL",
)

SEGMENT_ENTRIES_SQL = _maintenance_entries(
    "UPDATE",
    customer_image(),
    customer_image(segment="nullif(nullif(trim(segment, ' '), ''), 'N/A')"),
    "SELECT * FROM customer_master WHERE segment IS NOT NULL",
)

MINOR_ENTRIES_SQL = _maintenance_entries(
    "DELETE",
    customer_image(),
    "NULL",
    f"SELECT * FROM customer_master WHERE {try_cast_integer('age', 'INTEGER')} < 18",
)

KEY_REPAIR_ENTRIES_SQL = _maintenance_entries(
    "UPDATE",
    customer_image(),
    customer_image(customer_id="CAST(new_key AS VARCHAR)"),
    f"""
    SELECT *, if(
        is_shared,
        highest::HUGEINT + row_number() OVER (PARTITION BY is_shared ORDER BY customer_id),
        number
    ) AS new_key
    FROM (
        SELECT *, {_NUMBER} AS number, count(*) OVER (PARTITION BY number) > 1 AS is_shared,
            max(number) OVER () AS highest
        FROM customer_master
    )
    WHERE CAST(number AS VARCHAR) <> customer_id""",
)

BACKFILL_ENTRIES_SQL = _maintenance_entries(
    "INSERT",
    "NULL",
    customer_image(),
    f"""
    SELECT * FROM customer_master
    WHERE {_NUMBER} NOT IN (SELECT customer_id FROM customer_audit_log)""",
)

RESTORED_CUSTOMERS_SQL = f"""
WITH {KEY_STATES}
SELECT unnest(state_before), log_id AS deleted_log_id, logged_at AS deleted_at
FROM last_states ANTI JOIN customer_master ON customer_key = customer_master.customer_id
WHERE operation_type = 'DELETE' AND state_before IS NOT NULL"""
