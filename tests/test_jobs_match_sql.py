"""Test each job with an exact result against its DuckDB reference query, including column types."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright.plans import (
    accounts,
    accounts_sql,
    audit_log,
    audit_log_sql,
    catalog,
    catalog_sql,
    checks,
    checks_sql,
    customers,
    customers_sql,
    discovery,
    discovery_sql,
    inbox,
    inbox_sql,
    live_report,
    report,
    report_sql,
    statistics,
    statistics_sql,
)
from tablewright.streaming import change_feed, files, rentals, results_sql
from tests.support import LARGE_INPUT_CONF, assert_same_table, run_sql, settings

EXPECTED_SQL_BY_JOB = {
    accounts.load_accounts_and_rentals: accounts_sql.LOAD_STATUSES_SQL,
    accounts.load_under_generated_ids: accounts_sql.GENERATED_IDS_SQL,
    accounts.merge_duplicate_accounts: accounts_sql.MERGED_ACCOUNTS_SQL,
    accounts.run_delete_requests: accounts_sql.DELETE_OUTCOMES_SQL,
    accounts.upsert_rental_files: accounts_sql.UPSERTED_RENTALS_SQL,
    audit_log.chain_breaks: audit_log_sql.CHAIN_BREAKS_SQL,
    audit_log.customer_history: audit_log_sql.CUSTOMER_HISTORY_SQL,
    audit_log.customers_as_of: audit_log_sql.CUSTOMERS_AS_OF_SQL,
    audit_log.daily_activity: audit_log_sql.DAILY_ACTIVITY_SQL,
    audit_log.field_changes: audit_log_sql.FIELD_CHANGES_SQL,
    audit_log.key_lineage: audit_log_sql.KEY_LINEAGE_SQL,
    audit_log.net_changes: audit_log_sql.NET_CHANGES_SQL,
    audit_log.reconcile: audit_log_sql.RECONCILIATION_SQL,
    audit_log.replayed_customers: audit_log_sql.REPLAYED_CUSTOMERS_SQL,
    catalog.add_new_directors: catalog_sql.EXTENDED_DIRECTORS_SQL,
    catalog.build_name_dimensions: catalog_sql.NAME_DIMENSIONS_SQL,
    catalog.export_flat_catalog: catalog_sql.FLAT_CATALOG_SQL,
    catalog.extend_catalog: catalog_sql.CATALOG_ADDITIONS_SQL,
    catalog.first_normal_form: catalog_sql.FIRST_NORMAL_FORM_SQL,
    catalog.link_every_director: catalog_sql.ALL_DIRECTORS_SQL,
    catalog.link_languages_and_countries: catalog_sql.LANGUAGES_AND_COUNTRIES_SQL,
    catalog.merge_repeated_names: catalog_sql.MERGED_LINKS_SQL,
    catalog.normalize_movie_file: catalog_sql.NORMALIZED_MOVIES_SQL,
    catalog.prune_catalog: catalog_sql.PRUNED_ROWS_SQL,
    catalog.refused_catalog_rows: catalog_sql.REJECTED_CATALOG_ROWS_SQL,
    catalog.upsert_movie_file: catalog_sql.UPSERTED_MOVIES_SQL,
    change_feed.replay_audited_changes: customers_sql.CHANGE_ENTRIES_SQL,
    change_feed.replay_hourly_counts: results_sql.HOURLY_COUNTS_SQL,
    change_feed.replay_newest_states: results_sql.LATEST_STATES_SQL,
    checks.audit_key_problems: checks_sql.AUDIT_KEY_PROBLEMS_SQL,
    checks.cast_failures: checks_sql.CAST_FAILURES_SQL,
    checks.director_name_variants: checks_sql.DIRECTOR_NAME_VARIANTS_SQL,
    checks.duplicate_accounts: checks_sql.DUPLICATE_ACCOUNTS_SQL,
    checks.missing_parents: checks_sql.MISSING_PARENTS_SQL,
    checks.missing_values: checks_sql.MISSING_VALUES_SQL,
    checks.movie_key_violations: checks_sql.MOVIE_KEY_VIOLATIONS_SQL,
    checks.overlong_values: checks_sql.OVERLONG_VALUES_SQL,
    checks.repeated_values: checks_sql.DUPLICATE_VALUES_SQL,
    customers.apply_change_feed: customers_sql.CHANGE_ENTRIES_SQL,
    customers.backfill_log: customers_sql.BACKFILL_ENTRIES_SQL,
    customers.clean_segments: customers_sql.SEGMENT_ENTRIES_SQL,
    customers.delete_minors: customers_sql.MINOR_ENTRIES_SQL,
    customers.insert_new_customers: customers_sql.INSERTED_CUSTOMERS_SQL,
    customers.insert_new_customers_audited: customers_sql.INSERT_ENTRIES_SQL,
    customers.merge_latest_changes: customers_sql.MERGED_CUSTOMERS_SQL,
    customers.preview_upserts: customers_sql.UPSERT_PREVIEW_SQL,
    customers.repair_keys: customers_sql.KEY_REPAIR_ENTRIES_SQL,
    customers.restore_deleted: customers_sql.RESTORED_CUSTOMERS_SQL,
    customers.upsert_customer_files: customers_sql.UPSERTED_CUSTOMERS_SQL,
    customers.upsert_customer_files_audited: customers_sql.FILE_UPSERT_ENTRIES_SQL,
    discovery.candidate_keys: discovery_sql.CANDIDATE_KEYS_SQL,
    discovery.code_lists: discovery_sql.CODE_LISTS_SQL,
    discovery.column_profiles: discovery_sql.COLUMN_PROFILES_SQL,
    discovery.dependency_violations: discovery_sql.DEPENDENCY_VIOLATIONS_SQL,
    discovery.hot_keys: discovery_sql.HOT_KEYS_SQL,
    discovery.multivalued_columns: discovery_sql.MULTIVALUED_COLUMNS_SQL,
    discovery.pairwise_dependencies: discovery_sql.PAIRWISE_DEPENDENCIES_SQL,
    discovery.possible_references: discovery_sql.POSSIBLE_REFERENCES_SQL,
    discovery.third_normal_form: discovery_sql.CITIES_SQL,
    files.replay_inbox: results_sql.FILE_LEDGER_SQL,
    inbox.bad_records: inbox_sql.BAD_RECORDS_SQL,
    inbox.cells: inbox_sql.CELLS_SQL,
    inbox.header_drift: inbox_sql.HEADER_DRIFT_SQL,
    inbox.header_schemas: inbox_sql.HEADER_SCHEMAS_SQL,
    inbox.import_all_files: inbox_sql.IMPORT_OUTCOMES_SQL,
    inbox.movie_file_round_trip: inbox_sql.MOVIE_FILE_SQL,
    inbox.rejected_files: inbox_sql.REJECTED_FILES_SQL,
    inbox.resent_files: inbox_sql.RESENT_FILES_SQL,
    inbox.stage_customer_files: inbox_sql.STAGED_CUSTOMERS_SQL,
    inbox.stage_movie_files: inbox_sql.STAGED_MOVIES_SQL,
    inbox.stage_rental_files: inbox_sql.STAGED_RENTALS_SQL,
    inbox.text_lines: inbox_sql.TEXT_LINES_SQL,
    live_report.report_after_changes: report_sql.REPORT_AFTER_CHANGES_SQL,
    rentals.replay_rental_load: results_sql.RENTAL_STATUS_COUNTS_SQL,
    rentals.replay_report: report_sql.RENTAL_REPORT_SQL,
    rentals.replay_returns: results_sql.REPORT_AFTER_RETURNS_SQL,
    report.exported_report: report_sql.EXPORTED_REPORT_SQL,
    report.merged_rentals: report_sql.MERGED_RENTALS_SQL,
    report.missing_rentals: report_sql.MISSING_RENTALS_SQL,
    report.monthly_report_export: report_sql.MONTHLY_MANIFEST_SQL,
    report.rental_details: report_sql.RENTAL_DETAILS_SQL,
    report.rental_report: report_sql.RENTAL_REPORT_SQL,
    report.report_from_movie_file: report_sql.MOVIE_FILE_REPORT_SQL,
    statistics.customer_summaries: statistics_sql.CUSTOMER_SUMMARIES_SQL,
    statistics.genre_monthly_rentals: statistics_sql.GENRE_MONTHLY_RENTALS_SQL,
    statistics.longest_open_rentals: statistics_sql.LONGEST_OPEN_RENTALS_SQL,
    statistics.open_rentals_per_day: statistics_sql.OPEN_RENTALS_SQL,
    statistics.top_directors_per_genre: statistics_sql.TOP_DIRECTORS_SQL,
}

INPUTS = {
    "sample": ("medium_dir", {}),
    "awkward_as_if_large": ("awkward_dir", LARGE_INPUT_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=INPUTS)
def results(request, spark):
    """Run the selected jobs concurrently and yield the input directory and a future per job."""
    fixture_name, spark_conf = INPUTS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["results"] == request.param
    ]
    with settings(spark, spark_conf), ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            job: pool.submit(_run, job, spark, data_dir) for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


def _run(job, spark, data_dir):
    return job(spark, data_dir).toArrow()


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, job):
    data_dir, futures = results
    assert_same_table(
        futures[job].result(), run_sql(data_dir, EXPECTED_SQL_BY_JOB[job])
    )
