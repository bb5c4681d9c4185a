"""Jobs that compose the operators and write their results: close, re-rate and replay, CRM
sync, ingest and rollup refresh."""
