"""Named jobs for the command line: each reads a folder of tables."""

from __future__ import annotations

from rentlens.plans import batch, catalog, linked_tables, loads, reports, search, storage

JOBS = {
    name: getattr(reports, name) for name in (
        "room_occupancy", "youngest_rooms", "widest_age_gap_rooms", "mixed_sex_rooms",
        "films_per_category", "top_actors_by_rentals", "top_category_by_revenue",
        "films_without_inventory", "top_actors_in_category", "customer_activity_by_city",
        "top_category_by_rental_hours", "top_category_by_elapsed_rental_hours",
        "sales_by_film_category", "sales_by_store", "store_monthly_revenue",
        "category_revenue_by_month", "actor_info", "film_list", "film_list_capitalized",
        "film_titles_by_category", "customer_list", "staff_list", "inventory_in_stock",
        "film_in_stock", "film_not_in_stock", "inventory_held_by_customer", "film_stock_by_store",
        "overdue_open_rentals", "customer_balance", "monthly_customer_balances", "rewards_report",
        "late_fees_per_rental", "customer_rental_summary", "rental_month_end",
        "approx_distinct_renters_per_category", "rental_hours_quantiles_by_category",
        "duplicate_key_report", "orphan_reference_report", "column_rule_violations",
        "repeated_row_report", "conflicting_key_versions", "payment_customer_mismatches",
        "unpaid_rentals", "customer_account_statement", "customer_balance_at_month_end_by_store",
        "film_stockout_report")
}
JOBS.update({
    "schema_tables_build": linked_tables.schema_tables_build,
    "housing_validated_load": loads.housing_validated_load,
    "rental_validated_load": loads.rental_validated_load,
    "rental_catalog_load": loads.rental_catalog_load,
    "rental_by_category_refresh": storage.rental_by_category_refresh,
    "partition_payments_by_month": storage.partition_payments_by_month,
    "read_payment_months": storage.read_payment_months,
    "report_json_export": storage.report_json_export,
    "report_xml_export": storage.report_xml_export,
    "restricted_delete": storage.restricted_delete,
    "rental_report_batch": batch.rental_report_batch,
    "sql_catalog_registration": catalog.sql_catalog_registration,
    "film_text_vector": search.film_text_vector,
    "film_text_search": search.film_text_search,
})
