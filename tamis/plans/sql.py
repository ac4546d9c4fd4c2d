"""Query name -> DuckDB SQL, for the queries whose result SQL can state exactly.

Approximate, learned and whole-job queries (quantiles, column profiles, the income
classifier, the report runs) have no entry.
"""

from __future__ import annotations

from tamis.plans import aviation_sql as av
from tamis.plans import census_sql as ce
from tamis.plans import crime_sql as cr
from tamis.plans import customers_sql as cu
from tamis.plans import extracts_sql as ex
from tamis.plans import misspellings_sql as mi
from tamis.plans import retail_sql as rt
from tamis.plans import rotations_sql as ro


def oracle_queries() -> dict[str, str]:
    return {
        "aviation_audit": av.FLAG_CODE_COUNTS_SQL,
        "airports_audit": av.AIRPORTS_AUDIT_SQL,
        "planes_audit": av.PLANES_AUDIT_SQL,
        "planes_audit_specs": av.PLANES_AUDIT_SPECS_SQL,
        "flights_audit_schedule": av.FLIGHTS_AUDIT_SCHEDULE_SQL,
        "flights_audit_route": av.FLIGHTS_AUDIT_ROUTE_SQL,
        "flights_audit_times": av.FLIGHTS_AUDIT_TIMES_SQL,
        "flights_audit_stream": av.FLIGHTS_AUDIT_ALL_SQL,
        "aviation_transform": av.PROCESSED_TABLE_SHAPES_SQL,
        "airports_transform": av.AIRPORTS_TRANSFORM_SQL,
        "airports_classify": av.AIRPORTS_CLASSIFY_SQL,
        "planes_repair": av.PLANES_REPAIR_SQL,
        "planes_recode": av.PLANES_RECODE_SQL,
        "flights_repair": av.FLIGHTS_REPAIR_SQL,
        "flights_enrich": av.FLIGHTS_ENRICH_SQL,
        "flight_star_view": av.FLIGHT_STAR_VIEW_SQL,
        "stage_tables_roundtrip": av.STAGE_TABLES_SQL,
        "aviation_quality_report": av.ISSUE_MATRIX_SQL,
        "qr_family_counts": av.FAMILY_COUNTS_SQL,
        "qr_most_missing": av.MOST_MISSING_SQL,
        "qr_most_format": av.MOST_FORMAT_SQL,
        "qr_most_interval": av.MOST_INTERVAL_SQL,
        "flag_drilldown": av.FLAGGED_VALUES_SQL,
        "repair_residuals": av.REPAIR_RESIDUALS_SQL,
        "fl_airports_by_region": av.AIRPORTS_BY_REGION_SQL,
        "fl_max_altitude_drop": av.MAX_ALTITUDE_DROP_SQL,
        "fl_avg_delays": av.AVG_DELAYS_SQL,
        "fl_avg_delay_by_region": av.AVG_DELAY_BY_REGION_SQL,
        "fl_total_delay_by_year": av.TOTAL_DELAY_BY_YEAR_SQL,
        "fl_total_delay_by_year_region": av.TOTAL_DELAY_BY_YEAR_REGION_SQL,
        "fl_avg_air_time": av.AVG_AIR_TIME_SQL,
        "fl_avg_air_time_by_region": av.AVG_AIR_TIME_BY_REGION_SQL,
        "fl_avg_air_time_by_route": av.AVG_AIR_TIME_BY_ROUTE_SQL,
        "fl_total_air_time_by_year": av.TOTAL_AIR_TIME_BY_YEAR_SQL,
        "fl_total_air_time_by_region": av.TOTAL_AIR_TIME_BY_REGION_SQL,
        "fl_avg_distance": av.AVG_DISTANCE_SQL,
        "fl_avg_distance_by_region": av.AVG_DISTANCE_BY_REGION_SQL,
        "fl_avg_distance_by_route": av.AVG_DISTANCE_BY_ROUTE_SQL,
        "fl_total_distance_by_year": av.TOTAL_DISTANCE_BY_YEAR_SQL,
        "fl_total_distance_by_region": av.TOTAL_DISTANCE_BY_REGION_SQL,
        "fl_avg_seats_by_route": av.AVG_SEATS_BY_ROUTE_SQL,
        "fl_total_seats_by_year": av.TOTAL_SEATS_BY_YEAR_SQL,
        "fl_top_dest_by_flights": av.TOP_DEST_BY_FLIGHTS_SQL,
        "fl_top_dest_by_seats": av.TOP_DEST_BY_SEATS_SQL,
        "fl_farthest_from_origin": av.FARTHEST_FROM_PDX_SQL,
        "fl_flights_by_month_dest": av.FLIGHTS_BY_MONTH_DEST_SQL,
        "fl_top_model": av.TOP_MODEL_SQL,
        "fl_flights_by_dest_model": av.FLIGHTS_BY_DEST_MODEL_SQL,
        "fl_avg_engines_by_haul": av.AVG_ENGINES_BY_HAUL_SQL,
        "fl_top_season": av.TOP_SEASON_SQL,
        "fl_flights_by_dest_season": av.FLIGHTS_BY_DEST_SEASON_SQL,
        "fl_top_delay_categories": av.TOP_DELAY_CATEGORIES_SQL,
        "fl_delay_category_by_route": av.DELAY_CATEGORY_BY_ROUTE_SQL,
        "retail_clean": rt.CLEANED_INVOICE_LINES_SQL,
        "rt_gift_total": rt.GIFT_REVENUE_SQL,
        "rt_gift_by_month": rt.GIFT_REVENUE_BY_MONTH_SQL,
        "rt_code_s_total": rt.SAMPLE_REVENUE_SQL,
        "rt_top_product": rt.TOP_PRODUCT_SQL,
        "rt_top_product_by_month": rt.TOP_PRODUCT_BY_MONTH_SQL,
        "rt_top_hour": rt.TOP_HOUR_SQL,
        "rt_top_month": rt.TOP_MONTH_SQL,
        "rt_top_code_by_month": rt.TOP_CODE_BY_MONTH_SQL,
        "rt_lines_by_country": rt.LINES_BY_COUNTRY_SQL,
        "rt_returns_by_country": rt.RETURNS_BY_COUNTRY_SQL,
        "rt_invoice_max_price": rt.INVOICE_MAX_PRICE_SQL,
        "rt_invoice_lines": rt.INVOICE_LINES_SQL,
        "rt_customer_lines": rt.CUSTOMER_LINES_SQL,
        "rt_country_revenue_by_month": rt.COUNTRY_REVENUE_BY_MONTH_SQL,
        "rt_customer_rfm": rt.CUSTOMER_SCORES_SQL,
        "rt_bought_together": rt.BOUGHT_TOGETHER_SQL,
        "rt_returns_matched": cu.MATCHED_RETURNS_SQL,
        "rt_cohort_retention": cu.COHORT_RETENTION_SQL,
        "extracts_dedup": ex.REPEATED_ROWS_SQL,
        "flights_broken_keys": ex.BROKEN_KEYS_SQL,
        "names_misspelt": mi.MISSPELT_NAMES_SQL,
        "fl_rotation_breaks": ro.ROTATION_BREAKS_SQL,
        "fl_delay_passed_on": ro.DELAY_PASSED_ON_SQL,
        "fl_busiest_moment": ro.BUSIEST_MOMENT_SQL,
        "fl_fewest_legs": ro.FEWEST_LEGS_SQL,
        "cr_rank_police_budget": cr.RANK_POLICE_BUDGET_SQL,
        "cr_rank_violent_crime": cr.RANK_VIOLENT_CRIME_SQL,
        "cr_rank_population": cr.RANK_POPULATION_SQL,
        "cr_rank_black_share": cr.RANK_BLACK_SHARE_SQL,
        "cr_rank_wage_share": cr.RANK_WAGE_SHARE_SQL,
        "cr_rank_youth_share": cr.RANK_YOUTH_SHARE_SQL,
        "cr_corr_crime_budget": cr.CORR_CRIME_BUDGET_SQL,
        "cr_corr_white_police_budget": cr.CORR_WHITE_POLICE_BUDGET_SQL,
        "cr_corr_population_budget": cr.CORR_POPULATION_BUDGET_SQL,
        "cr_corr_population_crime": cr.CORR_POPULATION_CRIME_SQL,
        "cr_corr_income_crime": cr.CORR_INCOME_CRIME_SQL,
        "cr_largest_share_column": cr.LARGEST_SHARE_COLUMN_SQL,
        "communities_flag_counts": cr.COLUMN_FLAG_COUNTS_SQL,
        "census_clean": ce.CLEANED_CENSUS_SQL,
        "ce_high_income_by_workclass": ce.HIGH_INCOME_BY_WORKCLASS_SQL,
    }
