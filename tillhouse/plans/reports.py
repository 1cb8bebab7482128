"""Registry of reports and checks whose only input is a warehouse, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.operators import (
    cleaning,
    customers,
    products,
    quality,
    quarantine,
    revenue,
    summaries,
)
from tillhouse.operators.baskets import products_bought_together
from tillhouse.operators.cancellations import match_cancellations
from tillhouse.operators.reloads import reloaded_lines
from tillhouse.schemas import CORE, PRODUCT_METRICS, QUARANTINE, STAGING, TableSpec
from tillhouse.sources.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def _make_report(operator: Callable[..., DataFrame], *table_specs: TableSpec) -> Report:
    return lambda warehouse: operator(
        *(warehouse.table(spec).read_stored() for spec in table_specs)
    )


REPORTS: dict[str, Report] = {
    "raw_field_profile": _make_report(quality.profile_fields, STAGING),
    "find_duplicate_lines": _make_report(quality.find_duplicate_lines, STAGING),
    "repair_dates_and_prices": _make_report(cleaning.repair_dates_and_prices, STAGING),
    "operational_charges": _make_report(revenue.operational_charges, STAGING),
    "reconcile_load": _make_report(
        quality.reconcile_batches, STAGING, CORE, QUARANTINE
    ),
    "post_load_validation": _make_report(quality.validate_lines, CORE),
    "reloaded_lines": _make_report(reloaded_lines, CORE),
    "summary_drift_audit": _make_report(quality.summary_drift, CORE, PRODUCT_METRICS),
    "quarantine_audit": _make_report(quarantine.audit_quarantine, QUARANTINE),
    "recover_quarantined_lines": _make_report(
        quarantine.recoverable_lines, QUARANTINE, CORE
    ),
    "orphan_revenue": _make_report(quarantine.orphan_revenue, CORE, QUARANTINE),
    "invoice_totals": _make_report(revenue.invoice_totals, CORE),
    "approx_invoice_quantiles": _make_report(revenue.invoice_quantiles, CORE),
    "revenue_rollup": _make_report(revenue.revenue_rollup, CORE),
    "revenue_trend": _make_report(revenue.revenue_trend, CORE),
    "match_cancellations": _make_report(match_cancellations, CORE),
    "top_customers": _make_report(customers.top_customers, CORE),
    "top_customers_per_day": _make_report(customers.top_customers_per_day, CORE),
    "return_prone_customers": _make_report(customers.return_prone_customers, CORE),
    "customer_cohorts": _make_report(customers.customer_cohorts, CORE),
    "customer_rfm_scores": _make_report(customers.rfm_scores, CORE),
    "product_cancellation_rate": _make_report(
        summaries.product_cancellation_rate, CORE
    ),
    "description_conflicts": _make_report(products.description_conflicts, CORE),
    "price_outliers": _make_report(products.price_outliers, CORE),
    "product_revenue_classes": _make_report(products.revenue_classes, CORE),
    "product_families": _make_report(products.product_families, CORE),
    "products_bought_together": _make_report(products_bought_together, CORE),
}
