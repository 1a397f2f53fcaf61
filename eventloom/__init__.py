"""eventloom: product analytics on Apache Spark.

Turns raw tracked events into active-user, retention, session and funnel
metrics, rule-based insights, revenue rollups and forecasts, anomaly reports,
and churn features, scores and explanations -- for many projects (tenants)
at once, as DataFrame, MLlib and Structured Streaming jobs.

Layout:
    sources/    reading, validating, deduplicating and writing event tables
    functions/  column expressions (JSON properties, user agents, URLs, time)
    operators/  DataFrame -> DataFrame analytics, one module per area
    streaming/  Structured Streaming rollups fed from the event topic
    plans/      ready-to-run jobs that read a folder of tables and apply the
                operators with a deployment's standard parameters
"""

__version__ = "0.1.0"
