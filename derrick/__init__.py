"""derrick: well-forecast and service-monitoring analytics on PySpark.

The package turns the raw tables of a well-forecast web service and of its
monitoring (well catalog change feed, forecast and as-of requests, the HTTP
request log, scrape probes and container-agent samples) into the answers the
service gives, the metric series its dashboard shows, its alert history and
the notifications its alert receiver gets.  Every step is a DataFrame or
Structured Streaming transformation; see README.md for the module map.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
