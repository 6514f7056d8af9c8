"""ledgerflow: Spark jobs for payment-card reports and block-page transaction monitoring.

Two independent domains share one package:

* card analytics over ``card``, ``card_instance``, ``card_instance_shipping``,
  ``card_transactions`` and exchange-rate replies (``rate_snapshots``);
* a block-page monitor that turns fetched pages of block transactions
  (``block_pages``) into deduplicated, normalized records with
  checksum-validated addresses and fee statistics, in batch or as a stream.

Every operator is a function from DataFrames to a DataFrame. ``ledgerflow.plans``
holds the runnable jobs that read a folder of tables; ``ledgerflow.streaming``
holds the Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
