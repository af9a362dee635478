"""stockflow: order fulfilment and inventory analytics on Spark.

The library turns landed marketplace order feeds and supplier receipts into
stored customers, products, orders and order lines, allocates limited stock
to whole orders from the highest value down, and writes a stock ledger,
purchase requests, restocked inventory and status reports.  Every job is a
DataFrame plan, so Catalyst and adaptive execution pick the physical
strategy; nothing passes whole through the driver.

Packages:

* ``stockflow.sources``   - schemas, table and file readers, snapshot writer
* ``stockflow.functions`` - column expressions (cleaning, parsing, ordering)
* ``stockflow.operators`` - DataFrame-to-DataFrame building blocks
* ``stockflow.plans``     - runnable jobs and reports over stored tables
* ``stockflow.streaming`` - Structured Streaming variants of the feed jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
