"""Hospital waiting-list analytics on Apache Spark.

Ingests monthly referral-to-treatment (RTT) returns and produces cleaned tables, provider risk
scores, dashboard views and forecasts.

- ``functions``: column expressions.
- ``operators`` and ``forecasting``: DataFrame transformations.
- ``sources``: data readers and writers.
- ``plans`` and ``streaming``: batch and streaming jobs that maintain the warehouse tables.
- ``queries``: entry points for every report and job, each taking a session and a data directory.
"""

__version__ = "0.1.0"
