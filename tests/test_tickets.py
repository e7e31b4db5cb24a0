import pytest

from kestrel.plans import tickets as plans
from tests.oracle import assert_same

CASES = [
    ("ticket_count", plans.ticket_count, plans.TICKET_COUNT_SQL),
    ("ticket_state_count", plans.ticket_state_count, plans.TICKET_STATE_COUNT_SQL),
    ("ticket_states", plans.ticket_states, plans.TICKET_STATES_SQL),
    ("tickets_missing_address", plans.tickets_missing_address, plans.TICKETS_MISSING_ADDRESS_SQL),
    ("ticket_column_frequencies", plans.ticket_column_frequencies, plans.VEHICLE_COLOR_FREQUENCIES_SQL),
    ("top_violation_codes", plans.top_violation_codes, plans.TOP_VIOLATION_CODES_SQL),
    ("top_body_types", plans.top_body_types, plans.TOP_BODY_TYPES_SQL),
    ("top_vehicle_makes", plans.top_vehicle_makes, plans.TOP_VEHICLE_MAKES_SQL),
    ("top_violation_precincts", plans.top_violation_precincts, plans.TOP_VIOLATION_PRECINCTS_SQL),
    ("top_issuer_precincts", plans.top_issuer_precincts, plans.TOP_ISSUER_PRECINCTS_SQL),
    ("tickets_by_am_hour", plans.tickets_by_am_hour, plans.TICKETS_BY_AM_HOUR_SQL),
    ("tickets_by_pm_hour", plans.tickets_by_pm_hour, plans.TICKETS_BY_PM_HOUR_SQL),
    ("ticket_time_parse", plans.ticket_time_parse, plans.TICKET_TIME_PARSE_SQL),
    ("tickets_by_time_bin_and_code", plans.tickets_by_time_bin_and_code, plans.TICKETS_BY_TIME_BIN_AND_CODE_SQL),
    ("top_codes_per_time_bin", plans.top_codes_per_time_bin, plans.TOP_CODES_PER_TIME_BIN_SQL),
    ("tickets_by_season", plans.tickets_by_season, plans.TICKETS_BY_SEASON_SQL),
    ("top_codes_per_season", plans.top_codes_per_season, plans.TOP_CODES_PER_SEASON_SQL),
    ("codes_in_top_issuer_precincts", plans.codes_in_top_issuer_precincts, plans.CODES_IN_TOP_ISSUER_PRECINCTS_SQL),
    ("peak_bins_for_top_codes", plans.peak_bins_for_top_codes, plans.PEAK_BINS_FOR_TOP_CODES_SQL),
    ("exceptional_codes_by_precinct", plans.exceptional_codes_by_precinct, plans.EXCEPTIONAL_CODES_BY_PRECINCT_SQL),
    ("catalog_lifecycle", plans.catalog_lifecycle, plans.CATALOG_LIFECYCLE_SQL),
    ("ticket_monthly_summary", plans.ticket_monthly_summary, plans.TICKET_MONTHLY_SUMMARY_SQL),
    ("repeat_offender_plates", plans.repeat_offender_plates, plans.REPEAT_OFFENDER_PLATES_SQL),
    ("ticket_orc_load", plans.ticket_orc_load, plans.TICKET_ORC_LOAD_SQL),
    ("ticket_partition_inventory", plans.ticket_partition_inventory, plans.TICKET_PARTITION_INVENTORY_SQL),
    ("ticket_month_overwrite", plans.ticket_month_overwrite, plans.TICKET_MONTH_OVERWRITE_SQL),
    ("ticket_csv_export", plans.ticket_csv_export, plans.TICKET_CSV_EXPORT_SQL),
    ("ticket_file_ingest", plans.ticket_file_ingest, plans.TICKET_FILE_INGEST_SQL),
    ("ticket_file_quarantine", plans.ticket_file_quarantine, plans.TICKET_FILE_QUARANTINE_SQL),
    ("ticket_flagship_report", plans.ticket_flagship_report, plans.TICKET_FLAGSHIP_REPORT_SQL),
    ("ticket_state_month_matrix", plans.ticket_state_month_matrix, plans.TICKET_STATE_MONTH_MATRIX_SQL),
    ("ticket_weekday_hour_counts", plans.ticket_weekday_hour_counts, plans.TICKET_WEEKDAY_HOUR_COUNTS_SQL),
    ("ticket_month_counts_stream", plans.ticket_month_counts_stream, plans.TICKET_MONTH_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, sf001, odd, name, job, sql):
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job", [plans.codes_in_top_issuer_precincts, plans.peak_bins_for_top_codes,
                                 plans.ticket_monthly_summary, plans.repeat_offender_plates])
def test_one_scan_and_no_copied_tickets(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert "Expand" not in plan[plan.rfind("Aggregate"):]
