"""Registry of the queries and streaming jobs that can be run by name from the command line."""

from __future__ import annotations

from cardmill.identity import clusters, dependents, golden_record, matching
from cardmill.incremental import months, profiles
from cardmill.jobs import erasure, exports, lake, queue, staging
from cardmill.models import inactivity, late_payment, propensity, segments
from cardmill.plans import accounts, contacts, extracts, numbering, payments
from cardmill.quality import feed_checks, integrity, profiling, snapshot_checks, tax_ids
from cardmill.reports import (
    billing,
    campaigns,
    customers,
    estimates,
    insurance,
    statements,
    stores,
)
from cardmill.streaming import activation, bursts, registrations, settlement, takings

# Each query takes a SparkSession and the location of the source tables, and returns a DataFrame.
QUERIES = {
    query.__name__: query
    for query in (
        lake.lake_extract,
        lake.lake_inventory,
        erasure.person_erasure,
        staging.card_snapshot,
        queue.customer_feed,
        queue.queue_daily_append,
        queue.queue_append_new_only,
        exports.phones_sorted_export,
        exports.pseudonymized_accounts,
        extracts.extract_accounts,
        extracts.extract_active_instalments,
        extracts.extract_credit_limits,
        extracts.extract_customer_master,
        extracts.extract_customer_profile,
        extracts.extract_dependents,
        extracts.extract_insurance_holders,
        extracts.extract_month_invoices,
        extracts.extract_month_payments,
        extracts.extract_phones,
        extracts.extract_purchase_span,
        extracts.extract_registrations,
        extracts.extract_stores,
        payments.invoice_payment_totals,
        payments.month_invoice_status,
        payments.payment_shares,
        accounts.account_limits_rounded,
        accounts.account_product_flags,
        accounts.person_purchase_lookup,
        contacts.account_top_phones,
        contacts.customer_city_lookup,
        numbering.invoice_preview,
        numbering.numbered_purchases,
        feed_checks.city_mismatches,
        feed_checks.customer_feed_rejects,
        feed_checks.displaced_phones,
        feed_checks.feed_coverage,
        feed_checks.feed_input_repairs,
        feed_checks.feed_input_validation,
        feed_checks.width_overflow,
        snapshot_checks.double_payments,
        snapshot_checks.insurance_match_gaps,
        snapshot_checks.limit_discrepancies,
        snapshot_checks.reissued_invoices,
        snapshot_checks.snapshot_reconciliation,
        snapshot_checks.unseen_payments,
        integrity.load_delay_report,
        integrity.orphan_keys,
        integrity.repeated_keys,
        integrity.tax_id_conflicts,
        tax_ids.tax_id_check_digits,
        profiling.approx_frequent_values,
        profiling.approx_source_profile,
        profiles.customer_profile_history,
        months.billing_changes_merge,
        months.invoice_status_backfill,
        registrations.stream_new_registrations,
        settlement.stream_invoice_payments,
        takings.stream_store_daily,
        activation.stream_card_activation,
        bursts.stream_purchase_bursts,
        billing.annual_fee_minimums,
        billing.latest_invoice_per_account,
        billing.monthly_billing,
        billing.payment_roll_rates,
        billing.receivables_aging,
        statements.account_ledger,
        statements.purchases_by_billing_cycle,
        customers.account_inactivity,
        customers.activation_cohorts,
        customers.card_status_summary,
        customers.limit_utilisation,
        customers.person_overview,
        campaigns.dental_offer_audience,
        campaigns.rfm_scores,
        insurance.insurance_penetration,
        insurance.insurance_premiums,
        stores.origin_store_summary,
        stores.top_accounts_per_store,
        estimates.approx_active_accounts,
        estimates.approx_invoice_quantiles,
        clusters.identity_clusters,
        dependents.dependent_reach,
        matching.similar_customers,
        matching.similar_customer_groups,
        golden_record.customer_golden_record,
        late_payment.late_payment_model,
        inactivity.inactivity_model,
        propensity.insurance_propensity,
        segments.account_segments,
    )
}

# Queries that write their own output files to the given ``folder``.
EXPORTS = (
    exports.phones_sorted_export,
    exports.pseudonymized_accounts,
    profiles.customer_profile_history,
)

STREAMING_JOBS = {
    "new-registrations": registrations.NewRegistrations,
    "invoice-payments": settlement.InvoicePayments,
    "store-daily": takings.StoreDailyTotals,
    "card-activation": activation.CardActivations,
    "purchase-bursts": bursts.PurchaseBursts,
}
