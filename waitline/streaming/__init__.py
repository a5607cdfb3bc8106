"""Structured Streaming jobs that update stored tables incrementally as RTT data arrives.

Data can arrive years late and no month is ever final, so there are no watermarks. State is kept
as running sums per month or per provider and month, never per line, and is pre-aggregated before
the shuffle. Every sink is idempotent when a batch is replayed, so a stream can stop at any point
and resume from its checkpoint in the warehouse.

Each ``start_`` function returns the running query. By default it stops once all available data is
processed; pass a trigger interval as ``every``, such as ``"5 minutes"``, to keep it running.
"""
