"""DataFrame -> DataFrame operators: bot detection, blocklists, trailing counts,
alerts, reports, approximate statistics, ingest decoding and table checks."""
