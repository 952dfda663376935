"""gavel: DataFrame jobs for vehicle-auction analytics on Spark.

The package turns operational history tables, two analytics feeds and
accounting records into analysis-ready tables:

* ``gavel.plans.auctions``   -- title, resolution and wide auction-fact views
* ``gavel.plans.exports``    -- replay-safe 120-second interval exports of
  events and user profiles, backfills, catch-up and load reports
* ``gavel.plans.accounting`` -- cleaning of nested accounting records and
  their load into a day-partitioned table
* ``gavel.plans.monitoring`` -- data alerts over the event feed
* ``gavel.streaming``        -- the same ingestion as Structured Streaming jobs

Every job is a function from DataFrames (or table paths) to a DataFrame;
all heavy work runs inside Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
