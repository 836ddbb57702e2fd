"""Registry of CLI jobs. Each job takes a SparkSession and a directory of input tables."""

from tallyhouse.analytics import classes, differences, payouts, receivables, sales
from tallyhouse.audits import controls
from tallyhouse.audits import feeds as feed_audits
from tallyhouse.audits import ledger as ledger_audits
from tallyhouse.models import (
    fee_schedules,
    missing_risk,
    orphan_links,
    outliers,
    receipts,
    survival,
)
from tallyhouse.plans import history, incremental, loading, run, sheets, shops, uploads
from tallyhouse.recovery import links, lump_sums, misdirected, resolution
from tallyhouse.sketches import differences as difference_sketches
from tallyhouse.sketches import ledger as ledger_sketches
from tallyhouse.sketches import orphan_screen
from tallyhouse.streaming import orders as order_streams
from tallyhouse.streaming import payments as payment_streams
from tallyhouse.streaming import uploads as upload_streams

_JOBS = (
    run.reconcile_run,
    run.publish_report,
    sheets.report_sheets,
    run.orphan_settlements,
    run.anomaly_list,
    run.run_summary,
    run.run_messages,
    run.fee_subtags,
    run.reconcile_strict_ids,
    incremental.backfill_reconciliation,
    incremental.backfill_current_ledger,
    loading.load_order_lines,
    loading.load_orders,
    loading.load_ledger,
    loading.feed_counts,
    shops.reconcile_shops,
    shops.worst_orders,
    shops.report_footers,
    shops.shop_narratives,
    shops.shop_alerts,
    shops.deliver_shop_alerts,
    uploads.reconcile_uploads,
    uploads.upload_validation,
    uploads.upload_lines,
    uploads.upload_ledger,
    uploads.upload_header_drift,
    history.run_history,
    history.history_narrative_repair,
    feed_audits.bad_amount_quarantine,
    feed_audits.conflicting_order_lines,
    feed_audits.order_total_check,
    feed_audits.cross_platform_ids,
    feed_audits.late_arrivals,
    ledger_audits.ledger_balance_check,
    ledger_audits.duplicate_settlements,
    ledger_audits.exchange_rate_outliers,
    controls.control_totals,
    classes.class_summary,
    classes.threshold_sweep,
    classes.daily_classes,
    classes.top_anomalies,
    classes.run_comparison,
    differences.reconcile_net_per_order,
    differences.pending_causes,
    differences.fx_differences,
    receivables.order_running_balance,
    receivables.open_balance_daily,
    receivables.missing_aging,
    receivables.settlement_lag,
    sales.sku_exposure,
    sales.status_breakdown,
    sales.fee_rates_monthly,
    payouts.payout_reconciliation,
    payouts.payout_groups,
    links.orphan_id_repair,
    links.orphan_typo_matches,
    links.orphan_amount_candidates,
    links.orphan_assignment,
    misdirected.misposted_settlements,
    misdirected.combined_payments,
    resolution.orphan_resolution,
    lump_sums.bulk_payment_split,
    order_streams.stream_orders,
    order_streams.stream_reconcile,
    order_streams.stream_overdue_orders,
    payment_streams.stream_ledger_dedupe,
    payment_streams.stream_classify_settlements,
    payment_streams.stream_daily_receipts,
    upload_streams.stream_upload_runs,
    difference_sketches.approx_difference_quantiles,
    ledger_sketches.approx_distinct_orders,
    ledger_sketches.approx_frequent_references,
    orphan_screen.approx_orphan_screen,
    fee_schedules.fee_schedule_fit,
    missing_risk.missing_risk_model,
    receipts.receipts_forecast,
    survival.settlement_curve,
    orphan_links.orphan_link_model,
    outliers.settlement_outlier_scores,
)

JOBS = {job.__name__: job for job in _JOBS}
