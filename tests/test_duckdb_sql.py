"""Queries against their DuckDB SQL on the sales tables, including the odd copy."""

import pytest

from compare import assert_same_rows
from tillroll.plans import audits, duckdb_sql, star

QUERIES = {
    "stage_invoices": star.stage_invoices,
    "stage_country": star.stage_country,
    "invoice_lines": star.invoice_lines,
    "dim_customer": star.dim_customer,
    "dim_product": star.dim_product,
    "dim_datetime": star.dim_datetime,
    "fct_invoices": star.fct_invoices,
    "report_customer_invoices": star.report_customer_invoices,
    "report_product_invoices": star.report_product_invoices,
    "report_year_invoices": star.report_year_invoices,
    "revenue_by_country_month": star.revenue_by_country_month,
    "unparsed_invoice_dates": audits.unparsed_invoice_dates,
    "invoice_date_formats": audits.invoice_date_formats,
    "customers_with_many_countries": audits.customers_with_many_countries,
    "multi_version_products": audits.multi_version_products,
    "unmatched_countries": audits.unmatched_countries,
    "fact_drop_audit": audits.fact_drop_audit,
    "fact_orphan_keys": audits.fact_orphan_keys,
    "revenue_reconciliation": audits.revenue_reconciliation,
    "repeated_raw_lines": audits.repeated_raw_lines,
    "country_name_case_clashes": audits.country_name_case_clashes,
    "raw_null_profile": audits.raw_null_profile,
    "products_bought_together": star.products_bought_together,
    "suspicious_sale_lines": star.suspicious_sale_lines,
    "revenue_change_by_cause": star.revenue_change_by_cause,
    "sales_cube": star.sales_cube,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_duckdb_sql(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    assert_same_rows(QUERIES[name](spark, source), source, duckdb_sql.ALL[name])
