"""Sources and sinks: raw tables, feed pages, landing and the count ledger."""
