"""Volatility, correlation and option analytics jobs over a dataset root.

All start from the clean tables: clean bars (quarantine mode, backward
splits) for returns, clean option quotes with their spot for the chains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksmith import schemas
from ticksmith.operators import continuity as c
from ticksmith.operators import dashboard
from ticksmith.operators import events as ev
from ticksmith.operators import forecasting as fc
from ticksmith.operators import option_analytics as oa
from ticksmith.operators import quotes as q
from ticksmith.operators import risk
from ticksmith.operators import signals as sg
from ticksmith.operators import volatility as v
from ticksmith.operators import volatility_index as vi
from ticksmith.plans.bars_jobs import clean_bars, run_clean_bars
from ticksmith.plans.options_jobs import clean_options_with_spot, run_clean_options
from ticksmith.session import new_work_folder
from ticksmith.sources import landed, tables


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return c.daily_log_returns(clean_bars(spark, root))


def _shared_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns for jobs that read them in several branches: computed once and
    checkpointed to the shared checkpoint folder (one row per symbol-day),
    which also cuts the lineage back to the raw bars."""
    return _returns(spark, root).checkpoint(eager=True)


def historical_volatility(spark: SparkSession, root: str) -> DataFrame:
    return v.historical_volatility(_returns(spark, root))


def ewma_volatility(spark: SparkSession, root: str, lam: float = 0.94) -> DataFrame:
    return v.ewma_volatility(_returns(spark, root), lam)


def monthly_realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    return v.monthly_realized_volatility(_returns(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return v.max_drawdown(clean_bars(spark, root))


def rolling_correlation_to_index(spark: SparkSession, root: str, index: str = "QIDX") -> DataFrame:
    return v.rolling_correlation_to_index(_shared_returns(spark, root), index)


def return_correlation_matrix(spark: SparkSession, root: str, start="2025-01-01",
                              end="2025-12-31") -> DataFrame:
    return v.return_correlation_matrix(_shared_returns(spark, root), start, end)


def har_rv_fit(spark: SparkSession, root: str) -> DataFrame:
    return v.har_rv_fit(_shared_returns(spark, root))


def implied_vol_solver(spark: SparkSession, root: str) -> DataFrame:
    return oa.implied_vol_solver(clean_options_with_spot(spark, root))


def option_greeks(spark: SparkSession, root: str) -> DataFrame:
    return oa.option_greeks(clean_options_with_spot(spark, root))


def iv_surface(spark: SparkSession, root: str) -> DataFrame:
    return oa.iv_surface(clean_options_with_spot(spark, root))


def atm_term_structure(spark: SparkSession, root: str) -> DataFrame:
    return oa.atm_term_structure(clean_options_with_spot(spark, root))


def iv_rv_spread(spark: SparkSession, root: str) -> DataFrame:
    term = oa.atm_term_structure(clean_options_with_spot(spark, root))
    return oa.iv_rv_spread(term, v.historical_volatility(_shared_returns(spark, root)))


def volatility_risk_premium(spark: SparkSession, root: str) -> DataFrame:
    term = oa.atm_term_structure(clean_options_with_spot(spark, root))
    return oa.volatility_risk_premium(term, _shared_returns(spark, root))


def garch_fit(spark: SparkSession, root: str) -> DataFrame:
    return fc.garch_fit(_shared_returns(spark, root))


def forecast_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_evaluation(_shared_returns(spark, root))


def volatility_regimes(spark: SparkSession, root: str, index: str = "QIDX") -> DataFrame:
    return fc.volatility_regimes(_shared_returns(spark, root), index)


def _impact(spark: SparkSession, root: str, returns: DataFrame, index: str) -> DataFrame:
    return ev.event_impact(returns, ev.scheduled_events(tables.event_calendar(spark, root)), index)


def event_impact(spark: SparkSession, root: str, index: str = "QIDX") -> DataFrame:
    """Abnormal returns, volatility and drawdowns around scheduled macro events and earnings."""
    return _impact(spark, root, _shared_returns(spark, root), index)


def event_reaction_comparison(spark: SparkSession, root: str, index: str = "QIDX") -> DataFrame:
    """How strongly and how fast each symbol's price reacts to each kind of scheduled event."""
    returns = _shared_returns(spark, root)
    return ev.event_reactions(_impact(spark, root, returns, index), returns)


def event_implied_move(spark: SparkSession, root: str) -> DataFrame:
    """The move that options implied before each scheduled event, beside the move that followed."""
    return ev.event_implied_move(ev.scheduled_events(tables.event_calendar(spark, root)),
                                 clean_bars(spark, root).checkpoint(eager=True), clean_options_with_spot(spark, root))


def implied_volatility_index(spark: SparkSession, root: str) -> DataFrame:
    """A 30-day volatility index per snapshot from option prices alone."""
    return vi.implied_volatility_index(clean_options_with_spot(spark, root))


def option_stress_test(spark: SparkSession, root: str) -> DataFrame:
    """Value changes of every snapshot's open interest under shocks to spot and volatility."""
    return risk.option_stress_test(clean_options_with_spot(spark, root))


def monte_carlo_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's price risk over the next month from its latest volatility."""
    return risk.monte_carlo_risk(ewma_volatility(spark, root))


def dashboard_of_store(spark: SparkSession, root: str, bars_store: str, options_store: str, as_of="2025-12-31",
                       index: str = "QIDX") -> DataFrame:
    """Every symbol's latest estimates up to a day, with its next scheduled event.

    Reads the clean bars and quotes that ``run_clean_bars`` and ``run_clean_options``
    stored; a missing store is an error. Spot prices and events come from the dataset root.
    """
    bars = landed.read_clean_bars(spark, f"{bars_store}/bars")
    quotes = landed.read_clean_snapshots(spark, f"{options_store}/options")
    returns = c.daily_log_returns(bars).checkpoint(eager=True)
    spot, until = q.spot_by_snapshot(tables.daily_bars(spark, root)), dt.date.fromisoformat(str(as_of))
    # The dashboard shows each symbol's latest gap, so only that snapshot needs a term structure.
    latest = oa.latest_snapshots(quotes, spot, until).checkpoint(eager=True)
    priced = quotes.join(F.broadcast(latest), schemas.SNAPSHOT_KEY, "left_semi").join(spot, schemas.SNAPSHOT_KEY, "left")
    spread = oa.iv_rv_spread(oa.atm_term_structure(priced), v.historical_volatility(returns, (21,), latest))
    events = ev.scheduled_events(tables.event_calendar(spark, root))
    return dashboard.research_dashboard(bars, returns, spread, events, until, index)


def research_dashboard(spark: SparkSession, root: str, as_of="2025-12-31", index: str = "QIDX") -> DataFrame:
    """Store the clean tables of a dataset root in a fresh folder and build the dashboard from them."""
    out = new_work_folder(spark, "research-dashboard")
    run_clean_bars(spark, root, f"{out}/bars", on_error="quarantine")
    run_clean_options(spark, root, f"{out}/options")
    return dashboard_of_store(spark, root, f"{out}/bars", f"{out}/options", as_of, index)


def ml_volatility_signals(spark: SparkSession, root: str) -> DataFrame:
    """Train and test scores of the linear volatility signal over every
    symbol-day of the clean tables."""
    returns = _shared_returns(spark, root)
    term = oa.atm_term_structure(clean_options_with_spot(spark, root))
    features = sg.signal_features(returns, term, tables.stock_splits(spark, root)).checkpoint(eager=True)
    return sg.ml_volatility_signals(features)
