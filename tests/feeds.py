"""CDC test helpers: a small audited table, a random change feed and a row-by-row reference."""

import json
import random
from datetime import datetime, timedelta

from tablewright import TableSpec
from tablewright.operators import audit, changes

TABLE = audit.AuditedTable("people", "id", log="log")
SPEC = TableSpec.of_text("people", ["id", "name"], key=["id"])
FEED_SCHEMA = (
    "change_id long, changed_at timestamp_ntz, operation string, id string, name string"
)
START = datetime(2025, 1, 1)
INITIAL_ROWS = [("1", "Ann"), ("01", None), ("x", "Odd")]


def entries(warehouse):
    """Return the audit log in ``log_id`` order as (id, operation, old row, new row) tuples."""

    def parse_row_image(image):
        return image and tuple(json.loads(image).values())

    log = warehouse.read("log").orderBy("log_id").collect()
    assert [entry.log_id for entry in log] == list(range(1, len(log) + 1))
    return [
        (
            e.id,
            e.operation_type,
            parse_row_image(e.old_data),
            parse_row_image(e.new_data),
        )
        for e in log
    ]


def make_random_feed(num_changes):
    """Generate a skewed change feed in which about half of the changes share one hot key."""
    rng = random.Random(num_changes)
    keys = ["1"] * 6 + ["01", "2", "3", " 4", "x", None]
    return [
        (
            n,
            START + timedelta(days=n),
            rng.choice(changes.OPERATIONS),
            rng.choice(keys),
            f"v{n}",
        )
        for n in range(1, num_changes + 1)
    ]


def apply_changes_reference(feed):
    table = {row[0]: row for row in INITIAL_ROWS}
    log = []
    for _, _, operation, key, name in feed:
        old = table.get(key)
        if key in ("x", None) or (
            operation != "UPSERT" and (operation == "INSERT") == bool(old)
        ):
            continue
        table[key] = new = None if operation == "DELETE" else (key, name)
        log.append(
            (int(key), "DELETE" if not new else "UPDATE" if old else "INSERT", old, new)
        )
    return [row for row in table.values() if row], log
