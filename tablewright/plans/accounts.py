"""Jobs that load, merge and delete accounts and rentals while enforcing their constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import CsvFormatError
from tablewright.functions.columns import prepend_literal_columns, union_all
from tablewright.functions.text import clean_text
from tablewright.operators.constraints import (
    REASON_COLUMN,
    require_no_violations,
    require_unique,
)
from tablewright.operators.deletes import delete_rows, with_blocking_row_count
from tablewright.operators.duplicates import cluster_by_shared_values
from tablewright.operators.skew import lookup
from tablewright.operators.writes import (
    append_checked,
    append_with_defaults,
    quarantine_table_name,
    replace_rows,
    upsert,
)
from tablewright.plans.model import (
    ACCOUNTS,
    MOVIES,
    RENTAL_MODEL,
    RENTALS,
    read_feed,
    read_table,
    working_copy,
)
from tablewright.schema import TableSpec
from tablewright.sources.csv_import import read_csv
from tablewright.sources.csv_upsert import upsert_files
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Publication

# Predefined cleanup requests, as (table spec, filter condition for the rows to delete).
DELETE_REQUESTS = {
    "withdrawn_movies": (MOVIES, "rating = 'WITHDRAWN'"),
    "unreachable_customers": (ACCOUNTS, "phone IS NULL AND email IS NULL"),
    "idle_customers": (ACCOUNTS, "blocking_rows = 0"),
}


def load_rentals(
    publication: Publication,
    accounts_df: DataFrame,
    rentals_df: DataFrame,
    strict: bool = False,
) -> None:
    """Append the accounts, then the rentals, which may reference them and the existing movies.

    Rejected rows are quarantined; with ``strict``, any rejected row fails the whole load.
    """
    append_checked(publication, ACCOUNTS, accounts_df, strict)
    append_checked(publication, RENTALS, rentals_df, strict)


def load_accounts_and_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts and rentals into empty tables and return each row's load status."""
    warehouse = working_copy(spark, data_dir, MOVIES)
    with warehouse.publish() as publication:
        load_rentals(
            publication,
            read_table(spark, data_dir, ACCOUNTS),
            read_table(spark, data_dir, RENTALS),
        )
    snapshot = warehouse.snapshot()
    return union_all(
        prepend_literal_columns(
            snapshot.read(table).selectExpr(
                f"{spec.key[0]} AS row_id", f"{status} AS status"
            ),
            table_name=spec.name,
        )
        for spec in (ACCOUNTS, RENTALS)
        for table, status in (
            (spec.name, "'loaded'"),
            (quarantine_table_name(spec.name), REASON_COLUMN),
        )
    )


def append_csv(
    publication: Publication, spec: TableSpec, path: str, delimiter: str = ","
) -> None:
    """Append a CSV file that has no id column. Its header names the columns; ids are generated."""
    df = read_csv(publication.spark, path, delimiter)
    if unknown_columns := set(df.columns) - set(spec.columns):
        raise CsvFormatError(f'"{spec.name}" has no column {min(unknown_columns)}.')
    append_with_defaults(publication, spec, df)


def append_renumbered_accounts(
    publication: Publication, accounts_df: DataFrame
) -> None:
    """Append accounts with new ids, ordered by the original id, which is kept as ``source_id``."""
    source_df = accounts_df.withColumnRenamed("customer_id", "source_id")
    append_with_defaults(publication, ACCOUNTS, source_df, ["source_id"])


def append_renumbered_rentals(publication: Publication, rentals_df: DataFrame) -> None:
    """Append rentals with new ids, remapping ``customer_id`` to the account's new id.

    If several loads used the same source id for an account, the latest account is used.
    """
    accounts_df = publication.read(ACCOUNTS.name, lineage=True)
    id_mapping_df = accounts_df.groupBy("source_id").agg(F.max("customer_id"))
    source_df = rentals_df.withColumnsRenamed(
        {"rental_id": "source_id", "customer_id": "source_customer_id"}
    )
    joined_df = lookup(
        source_df,
        id_mapping_df.toDF("source_customer_id", "new_id"),
        "source_customer_id",
        "left",
    )
    # Id 0 is never generated, so rentals with an unknown account fail the foreign key check.
    customer_id = F.expr("coalesce(new_id, if(source_customer_id IS NULL, NULL, 0))")
    remapped_df = joined_df.withColumn("customer_id", customer_id).drop("new_id")
    append_with_defaults(publication, RENTALS, remapped_df, ["source_id"])


def load_under_generated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts, the closed rentals and then the open ones; return each row's new id."""
    rentals_df = read_table(spark, data_dir, RENTALS)
    warehouse = working_copy(spark, data_dir, MOVIES)
    with warehouse.publish() as publication:
        append_renumbered_accounts(publication, read_table(spark, data_dir, ACCOUNTS))
        append_renumbered_rentals(
            publication, rentals_df.filter("return_date IS NOT NULL")
        )
    with warehouse.publish() as publication:
        append_renumbered_rentals(publication, rentals_df.filter("return_date IS NULL"))
    return union_all(
        prepend_literal_columns(
            warehouse.read(spec.name, lineage=True), table_name=spec.name
        ).selectExpr(
            "table_name", "source_id", f"{spec.key[0]} AS new_id", *extra_columns
        )
        for spec, extra_columns in ((ACCOUNTS, []), (RENTALS, RENTALS.columns[1:]))
    )


def group_duplicate_accounts(accounts_df: DataFrame) -> DataFrame:
    """Cluster accounts that share a normalized email address or phone number."""
    return cluster_by_shared_values(
        accounts_df, "customer_id", list(_normalized_contacts().values())
    )


def merge_accounts(publication: Publication) -> DataFrame:
    """Merge each group of duplicate accounts into its lowest id and reassign the group's rentals.

    Each column takes its value from the lowest id that has a valid one. Reassigned rentals keep
    their previous customer id in the ``moved_from`` lineage column. Fails if email or phone is not
    unique afterwards, or if the merge orphans a rental. Returns the groups.
    """
    accounts_df = publication.read(ACCOUNTS.name)
    rentals_df = publication.read(RENTALS.name)
    groups_df = materialize(group_duplicate_accounts(accounts_df))
    contacts = _normalized_contacts()

    def select_first_valid(name: str) -> Column:
        is_valid = contacts.get(
            name, clean_text(F.col(name).cast("string"))
        ).isNotNull()
        value = F.when(is_valid, F.col(name)) if name in contacts else F.col(name)
        return F.min_by(value, F.struct(~is_valid, "customer_id")).alias(name)

    grouped_accounts = accounts_df.join(groups_df, "customer_id").groupBy("group_id")
    merged_df = grouped_accounts.agg(
        *map(select_first_valid, ACCOUNTS.columns[1:])
    ).toDF(*ACCOUNTS.columns)
    duplicates_df = groups_df.filter("customer_id != group_id").select(
        "customer_id", "group_id"
    )
    reassigned_df = lookup(rentals_df, duplicates_df, "customer_id").withColumnsRenamed(
        {"customer_id": "moved_from", "group_id": "customer_id"}
    )
    changed_df = materialize(merged_df.subtract(accounts_df))
    delete_keys_df = union_all([changed_df, duplicates_df]).select("customer_id")
    replace_rows(publication, ACCOUNTS.name, delete_keys_df, changed_df)
    upsert(publication, RENTALS.name, RENTALS.key, materialize(reassigned_df))

    remaining_df = publication.read(ACCOUNTS.name)
    for name in contacts:
        publication.require(
            partial(require_unique, remaining_df, [name], ACCOUNTS.name)
        )
    deleted_df = accounts_df.join(remaining_df, "customer_id", "left_anti")
    referenced_ids_df = publication.read(RENTALS.name).select("customer_id").distinct()
    require_no_violations(
        referenced_ids_df.join(deleted_df, "customer_id", "left_semi"),
        "Some rentals lost their account",
    )
    return groups_df


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate accounts; return each remaining one with its account and rental counts."""
    warehouse = working_copy(spark, data_dir, ACCOUNTS, RENTALS)
    with warehouse.publish() as publication:
        groups_df = merge_accounts(publication)
    snapshot = warehouse.snapshot()
    rentals_by_customer = snapshot.read(RENTALS.name, lineage=True).groupBy(
        "customer_id"
    )
    counts_df = rentals_by_customer.agg(
        F.count("*").alias("rental_count"), F.count("moved_from").alias("moved_rentals")
    )
    return (
        snapshot.read(ACCOUNTS.name)
        .join(
            groups_df.selectExpr("customer_id", "group_size AS account_count"),
            "customer_id",
        )
        .join(counts_df, "customer_id", "left")
        .fillna({"rental_count": 0, "moved_rentals": 0})
    )


def upsert_rental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming rental files; return all rentals with their latest ``file_id``."""
    warehouse = working_copy(spark, data_dir, RENTALS, ACCOUNTS, MOVIES)
    with warehouse.publish() as publication:
        upsert_files(publication, RENTALS, read_feed(spark, data_dir, "rentals"))
    return warehouse.read(RENTALS.name, lineage=True)


def apply_delete_requests(publication: Publication) -> DataFrame:
    """Apply each request in `DELETE_REQUESTS` unless a rental references any of its rows.

    All requests are checked before any rows are deleted. Returns every matched row with its
    ``blocking_rentals`` count and a ``deleted`` flag.
    """
    candidates_df = materialize(
        union_all(
            prepend_literal_columns(
                with_blocking_row_count(
                    publication, RENTAL_MODEL, spec, publication.read(spec.name)
                )
                .filter(condition)
                .selectExpr(
                    f"{spec.key[0]} AS row_id", "blocking_rows AS blocking_rentals"
                ),
                request=request,
            )
            for request, (spec, condition) in DELETE_REQUESTS.items()
        )
    )
    max_blocking_df = candidates_df.groupBy("request").agg(
        F.max("blocking_rentals").alias("most")
    )
    allowed_requests = [
        row.request for row in max_blocking_df.filter("most = 0").collect()
    ]
    keys_by_table = {}
    for spec in {DELETE_REQUESTS[request][0] for request in allowed_requests}:
        requests = [
            request
            for request in allowed_requests
            if DELETE_REQUESTS[request][0] == spec
        ]
        to_delete_df = candidates_df.filter(F.col("request").isin(requests))
        keys_by_table[spec.name] = to_delete_df.withColumnRenamed("row_id", *spec.key)
    delete_rows(publication, RENTAL_MODEL, keys_by_table)
    return candidates_df.withColumn("deleted", F.col("request").isin(allowed_requests))


def run_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the predefined cleanup requests and report what blocks the rejected ones."""
    with working_copy(spark, data_dir, *RENTAL_MODEL).publish() as publication:
        return apply_delete_requests(publication)


def _normalized_contacts() -> dict[str, Column]:
    """Return email and phone expressions normalized for matching; invalid values become null."""
    return {
        "email": F.when(F.col("email").contains("@"), F.lower(F.trim("email"))),
        "phone": F.nullif(F.regexp_replace("phone", "[^0-9]+", ""), F.lit("")),
    }
