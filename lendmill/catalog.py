"""Registry of the batch and streaming jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from lendmill.audits import (
    confirmation,
    deliveries,
    intervals,
    pricing,
    published,
    reconciliation,
    sampling,
    validation,
)
from lendmill.graphs import wallets
from lendmill.models import (
    anomalies,
    churn,
    forecast,
    liquidation_risk,
    rate_curves,
    segments,
    suggestions,
)
from lendmill.plans import (
    jobs,
    labels,
    ledger,
    market_stats,
    parameters,
    positions,
    prices,
)
from lendmill.reports import (
    accounts,
    attribution,
    audience,
    holders,
    interest,
    liquidations,
    lots,
    markets,
    quotes,
    rates,
    returns,
    risk,
    sequences,
    sketches,
    statements,
)
from lendmill.streaming import jobs as streams
from lendmill.streaming import sessions


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


# Each job takes a SparkSession and a source directory, and returns a DataFrame.
BATCH_JOBS = _index_by_name(
    jobs.daily_market_info,
    jobs.daily_market_stats,
    jobs.all_user_transactions,
    jobs.daily_user_stats,
    jobs.backfill_all_tables,
    jobs.publish_named_tables,
    prices.market_price_calendar,
    parameters.exchange_rate_history,
    parameters.reserve_factor_history,
    parameters.seize_share_history,
    parameters.comptroller_history,
    parameters.liquidation_incentive_history,
    market_stats.market_supply_history,
    market_stats.market_interest_history,
    market_stats.daily_liquidation_totals,
    ledger.ledger_actions,
    jobs.position_daily_flows,
    jobs.position_daily_balances,
    positions.position_debt_history,
    labels.membership_history,
    labels.account_label_timeline,
    confirmation.confirm_backfill,
    validation.validate_lending_events,
    deliveries.source_overlap_audit,
    deliveries.late_arrival_audit,
    pricing.ledger_fanout_audit,
    pricing.unpriced_activity_gaps,
    pricing.minute_price_spikes,
    pricing.daily_price_divergence,
    intervals.interval_feed_audit,
    reconciliation.supply_transfer_reconciliation,
    reconciliation.overdrawn_balances,
    sampling.ledger_audit_sample,
    published.published_table_checks,
    published.market_position_reconciliation,
    markets.ordered_market_report,
    markets.protocol_daily_totals,
    markets.monthly_revenue_statement,
    rates.market_rates_and_utilization,
    rates.reserves_at_exact_factor,
    quotes.daily_price_bars,
    quotes.actions_at_latest_price,
    holders.top_holders,
    holders.holder_concentration,
    holders.time_weighted_balances,
    audience.rolling_active_users,
    audience.weekly_cohort_retention,
    audience.market_user_overlap,
    audience.supply_to_liquidation_funnel,
    sequences.loan_episodes,
    sequences.market_migrations,
    sequences.leverage_loops,
    lots.holding_periods_fifo,
    returns.position_money_weighted_return,
    accounts.account_daily_portfolio,
    accounts.account_label_breakdown,
    accounts.emode_group_volume,
    accounts.borrower_fee_ranking,
    statements.supplier_interest_statement,
    interest.interest_paid_from_logs,
    attribution.supply_change_attribution,
    liquidations.liquidations_from_logs,
    risk.accrued_debts,
    risk.price_shock_exposure,
    sketches.approx_active_addresses,
    sketches.approx_action_size_quantiles,
    sketches.approx_heavy_senders,
    wallets.wallet_clusters,
    wallets.transfer_rings,
    wallets.wallet_flow_rank,
    wallets.multisig_funding_reach,
    liquidation_risk.liquidation_risk_model,
    churn.churn_model,
    segments.account_segments,
    rate_curves.borrow_rate_curves,
    forecast.market_activity_forecast,
    suggestions.next_market_suggestions,
    anomalies.unusual_account_days,
)

# Each job takes one parameter per source table, named after it, plus an output folder, and returns a StreamJob.
STREAM_JOBS = _index_by_name(
    streams.ledger_actions,
    streams.unique_transfers,
    streams.daily_market_flows,
    streams.latest_debt,
    streams.token_balances,
    streams.minute_valuation,
    streams.withdrawal_alerts,
    sessions.account_sessions,
)
