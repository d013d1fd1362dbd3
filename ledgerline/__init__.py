"""Subscription-billing analytics on Spark.

Turns versioned billing records (subscriptions, customers, invoices, coupons and
exchange rates) into typed raw history, latest-state tables and point-in-time
monthly revenue reports.  Every job is a DataFrame plan: Catalyst prunes and
pushes down, AQE sizes shuffles and splits skewed partitions.

Layout:
  functions/  column expressions (local time, casts, pricing rules, months)
  sources/    readers and sinks (input tables, landing JSON, raw and
              partitioned tables, invoice API pages, catalogue)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs, each runnable as ``job(spark, base_dir)``
  streaming/  exactly-once incremental ingestion with Structured Streaming
"""

__all__ = ["session"]
