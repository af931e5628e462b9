"""Query name -> library function, for the tests that compare against DuckDB."""

from tradefloor.plans import backup, market, store
from tradefloor.sources import bars, fundamentals, universe
from tradefloor.streaming import snapshots

FUNCTIONS = {
    "ingest_bars": bars.ingest_bars,
    "price_basis": bars.price_basis_query,
    "trailing_period": bars.trailing_period_query,
    "complete_rows": bars.complete_rows_query,
    "resolve_symbols": universe.resolve_symbols,
    "universe_members": universe.universe_members,
    "company_profile": fundamentals.company_profile,
    "export_masked": backup.export_masked_query,
    "sync_snapshots": snapshots.sync_snapshots,
    "changed_snapshots": snapshots.changed_snapshots,
    "live_counters": snapshots.live_counters,
}
for _module in (market, store):
    for _name in dir(_module):
        _fn = getattr(_module, _name)
        if callable(_fn) and not _name.startswith("_") and getattr(_fn, "__module__", "") == _module.__name__:
            FUNCTIONS.setdefault(_name, _fn)
