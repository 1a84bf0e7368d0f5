"""ledgerscope: ledger analytics on Apache Spark.

Reads exported public-ledger tables (blocks, transactions, contracts, scam
reports and raw export lines), validates the text fields the reports depend
on, and computes activity, gas, contract, miner, scam and storage reports as
Spark DataFrame plans.  Every report is a lazy DataFrame: Catalyst prunes the
columns it does not need, pushes filters into the Parquet scan and plans the
shuffles; nothing is computed on the driver.
"""

from ledgerscope.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
