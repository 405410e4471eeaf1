"""viewpulse: click-stream analytics on Spark.

Decodes item-view events from stream envelopes and JSON-lines archives, finds
client addresses whose request rate marks them as bots, keeps a versioned
blocklist and drops blocked traffic, counts each item's views over a trailing
window, raises alerts for items that spike, and reports views by device type.
Around that sit the table jobs of the same team: windows-1252 CSV transcoding
with yearly counts, validated appends to a run-log table, catalog exports and
JDBC reads.

Every job is a DataFrame or Structured Streaming plan; see README.md.
"""

__version__ = "0.1.0"
