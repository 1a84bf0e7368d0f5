"""Scam reports: value paid to addresses on the reported-scam list.

A valid transaction pairs with every valid scams row listing its recipient,
many to many.  The scam list is a bounded reference list, so after a row
count check it is broadcast: the join then runs map-side and a heavily paid
address does not concentrate work in one task.  Reports that total value
reduce the list to ``(address, id, category, copies)`` first and weight each
transaction by the copies it pairs with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.parsing import epoch_day, parse_decimal
from ledgerscope.operators.asof import join_latest_before
from ledgerscope.operators.dedup import first_per_key
from ledgerscope.operators.joins import address_copies, pairing_join
from ledgerscope.operators.ranking import top_k
from ledgerscope.operators.rounds import saved
from ledgerscope.operators.validate import valid_scams, valid_transactions
from ledgerscope.plans.sql_common import VALID_SCAMS, day_of, dec, valid_tx

DEC = "decimal(38,0)"

#: Category texts of the three published monthly series.
SERIES_CATEGORIES = ("Scamming", "Phishing", "Fake ICO")


def _paying(tx: DataFrame, time: str = "timed") -> DataFrame:
    return valid_transactions(tx, "value", "gas", time).filter(F.col("to_address").isNotNull())


def weighted_pairs(tx: DataFrame, scams: DataFrame, category: str | None = None) -> DataFrame:
    """(month, scam_id, category, weighted value) for every transaction/scam-row pair; no month outside the calendar."""
    listing = valid_scams(scams)
    if category is not None:
        listing = listing.filter(F.col("category") == F.lit(category))
    listing = address_copies(listing, "address", "scam_id", "category")
    paired = pairing_join(_paying(tx), listing, "to_address", "address", bound=scams)
    return paired.select("month", "scam_id", "category",
                         (F.col("value") * F.col("copies").cast(DEC)).cast(DEC).alias("_value"))


def scam_payments(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Every (valid transaction, valid scams row) pair with the scam's id and category."""
    listing = valid_scams(scams).select("address", "scam_id", "category")
    paired = pairing_join(_paying(tx), listing, "to_address", "address", bound=scams)
    return paired.select("hash", "to_address", "value", "block_time", "scam_id", "category")


def top_scam_ids(tx: DataFrame, scams: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` scam ids whose addresses received the most value, ties by id."""
    totals = weighted_pairs(tx, scams).groupBy("scam_id").agg(F.sum("_value").alias("total_value"))
    ranked = top_k(totals, k, [F.col("total_value").desc(), F.col("scam_id").asc()])
    return ranked.select("rank", "scam_id", "total_value")


def top_scam_categories(tx: DataFrame, scams: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` category texts whose addresses received the most value, ties by text."""
    totals = weighted_pairs(tx, scams).groupBy("category").agg(F.sum("_value").alias("total_value"))
    ranked = top_k(totals, k, [F.col("total_value").desc(), F.col("category").asc()])
    return ranked.select("rank", "category", "total_value")


def monthly_category_value(tx: DataFrame, scams: DataFrame, category: str) -> DataFrame:
    """Value paid per UTC month to scams whose category is exactly ``category``."""
    pairs = weighted_pairs(tx, scams, category).filter(F.col("month").isNotNull())
    return pairs.groupBy("month").agg(F.sum("_value").alias("total_value")).orderBy("month")


def monthly_scamming_value(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Value paid per UTC month to scams whose category is exactly 'Scamming'."""
    return monthly_category_value(tx, scams, "Scamming")


def monthly_phishing_value(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Value paid per UTC month to scams whose category is exactly 'Phishing'."""
    return monthly_category_value(tx, scams, "Phishing")


def monthly_fake_ico_value(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Value paid per UTC month to scams whose category is exactly 'Fake ICO'."""
    return monthly_category_value(tx, scams, "Fake ICO")


def scam_category_month_matrix(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Value paid per category text and UTC month, every category at once."""
    return weighted_pairs(tx, scams).filter(F.col("month").isNotNull()).groupBy("category", "month").agg(
        F.sum("_value").alias("total_value"))


def _distinct_payments(tx: DataFrame, scams: DataFrame, *attrs: str) -> DataFrame:
    """One row per distinct (hash, *attrs) payment, with the hash's sender, value and time."""
    listing = valid_scams(scams).select("address", *attrs).distinct()
    paired = pairing_join(_paying(tx), listing, "to_address", "address", bound=scams)
    return paired.groupBy("hash", *attrs).agg(
        F.min(F.struct("value", "from_address", "to_address", "block_time")).alias("_t")).select(
        "hash", *attrs, "_t.*")


def scam_victim_counts(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per category text: distinct paying senders, distinct payments and their value."""
    pays = _distinct_payments(tx, scams, "category")
    return pays.groupBy("category").agg(
        F.countDistinct("from_address").alias("victims"), F.count(F.lit(1)).alias("payments"),
        F.sum("value").alias("total_value"))


def scam_activity_span(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per scam id: first and last payment, payments, paid addresses and value."""
    pays = _distinct_payments(tx, scams, "scam_id")
    return pays.groupBy("scam_id").agg(
        F.min("block_time").alias("first_paid"), F.max("block_time").alias("last_paid"),
        F.count(F.lit(1)).alias("payments"), F.countDistinct("to_address").alias("addresses"),
        F.sum("value").alias("total_value"))


def scam_status_proceeds(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per reported status (null is its own group): scams paid, payments and value."""
    pays = _distinct_payments(tx, scams, "scam_id", "status")
    return pays.groupBy("status").agg(
        F.countDistinct("scam_id").alias("scams"), F.count(F.lit(1)).alias("payments"),
        F.sum("value").alias("total_value"))


def shared_scam_addresses(scams: DataFrame) -> DataFrame:
    """Addresses listed under two or more scam ids, with the sorted ids and categories."""
    per_address = valid_scams(scams).groupBy("address").agg(
        F.array_sort(F.collect_set("scam_id")).alias("scam_ids"),
        F.array_sort(F.collect_set("category")).alias("categories"))
    return per_address.filter(F.size("scam_ids") >= 2)


def scam_outflows(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Recipients of value sent from reported scam addresses (each hash once)."""
    sources = valid_scams(scams).select("address").distinct()
    valid = valid_transactions(tx, "value", "timed")
    out = pairing_join(valid, sources, "from_address", "address", bound=scams)
    per_hash = out.groupBy("hash").agg(F.min(F.struct("to_address", "from_address", "value")).alias("_t"))
    return per_hash.select("_t.*").groupBy("to_address").agg(
        F.count(F.lit(1)).alias("outflows"), F.countDistinct("from_address").alias("sources"),
        F.sum("value").alias("total_value"))


def scam_first_payment_lag(tx: DataFrame, scams: DataFrame, reports: DataFrame) -> DataFrame:
    """Per scam id with a payment and a report date: days from its first payment to its first report.

    Ids are compared as integers, so padded ids match.
    """
    scam_id = parse_decimal("id").alias("scam_id")
    listing = scams.select("address", scam_id).filter(F.col("scam_id").isNotNull()).distinct()
    first = pairing_join(_paying(tx, "block_timestamp"), listing, "to_address", "address", bound=scams).groupBy("scam_id").agg(
        epoch_day(F.min("epoch")).alias("first_paid"))
    reported = reports.select(scam_id, "reported_on").filter(
        F.col("scam_id").isNotNull() & F.col("reported_on").isNotNull()).groupBy("scam_id").agg(
        F.min("reported_on").alias("reported_on"))
    return first.join(reported, "scam_id").withColumn("lag_days", F.datediff("reported_on", "first_paid"))


def payments_after_report(tx: DataFrame, scams: DataFrame, reports: DataFrame) -> DataFrame:
    """Every payment to a scam address with the latest report of that address on an earlier day.

    One row per transaction hash.  The report's day, scam id and age in days
    are null for payments that no report had warned of.
    """
    def valid_id(rows: DataFrame) -> DataFrame:
        return rows.withColumn("scam_id", parse_decimal("id")).filter(F.col("scam_id").isNotNull())

    listed = valid_id(scams).select("address").distinct()
    paid = pairing_join(_paying(tx, "block_timestamp"), listed, "to_address", "address", bound=scams).select(
        "hash", "from_address", "to_address", "value", "block_time", epoch_day("epoch").alias("day"))
    payments = saved(first_per_key(paid, ["hash"], ["block_time"]), "scam-payments")
    events = valid_id(reports).select(F.col("address").alias("to_address"), F.col("reported_on").alias("day"), "scam_id")
    return join_latest_before(payments, events, "to_address", "day", ["scam_id"]).select(
        "hash", "from_address", "to_address", "value", "block_time", F.col("event_step").alias("reported_on"), "scam_id",
        F.datediff("day", "event_step").alias("days_since"))


# DuckDB statements of the same reports -------------------------------------------------------

_PAIRS = f"""(SELECT t.hash, t.from_address, t.to_address, t.v AS value, t.block_time, t.month,
                     s.scam_id, s.category, s.status
              FROM {valid_tx('v', 'g', 'epoch')} t JOIN ({VALID_SCAMS}) s ON t.to_address = s.address)"""

SCAM_PAYMENTS_SQL = f"""
SELECT hash, to_address, value, block_time, scam_id, category FROM {_PAIRS}
"""

TOP_SCAM_IDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, scam_id) AS INTEGER) AS rank, scam_id, total_value
FROM (SELECT scam_id, sum(value) AS total_value FROM {_PAIRS} GROUP BY scam_id)
ORDER BY total_value DESC, scam_id LIMIT 5
"""

TOP_SCAM_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, category) AS INTEGER) AS rank, category, total_value
FROM (SELECT category, sum(value) AS total_value FROM {_PAIRS} GROUP BY category)
ORDER BY total_value DESC, category LIMIT 5
"""


def _monthly_category_sql(category: str) -> str:
    return f"""
SELECT month, sum(value) AS total_value FROM {_PAIRS} WHERE category = '{category}' GROUP BY month ORDER BY month
"""


MONTHLY_SCAMMING_VALUE_SQL = _monthly_category_sql("Scamming")
MONTHLY_PHISHING_VALUE_SQL = _monthly_category_sql("Phishing")
MONTHLY_FAKE_ICO_VALUE_SQL = _monthly_category_sql("Fake ICO")

SCAM_CATEGORY_MONTH_MATRIX_SQL = f"""
SELECT category, month, sum(value) AS total_value FROM {_PAIRS} GROUP BY category, month
"""

SCAM_VICTIM_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT hash, category, from_address, value FROM {_PAIRS})
SELECT category, count(DISTINCT from_address) AS victims, count(*) AS payments, sum(value) AS total_value
FROM p GROUP BY category
"""

SCAM_ACTIVITY_SPAN_SQL = f"""
WITH p AS (SELECT DISTINCT hash, scam_id, to_address, value, block_time FROM {_PAIRS})
SELECT scam_id, min(block_time) AS first_paid, max(block_time) AS last_paid, count(*) AS payments,
       count(DISTINCT to_address) AS addresses, sum(value) AS total_value
FROM p GROUP BY scam_id
"""

SCAM_STATUS_PROCEEDS_SQL = f"""
WITH p AS (SELECT DISTINCT hash, scam_id, status, value FROM {_PAIRS})
SELECT status, count(DISTINCT scam_id) AS scams, count(*) AS payments, sum(value) AS total_value
FROM p GROUP BY status
"""

SHARED_SCAM_ADDRESSES_SQL = f"""
SELECT address, list_sort(list(DISTINCT scam_id)) AS scam_ids, list_sort(list(DISTINCT category)) AS categories
FROM ({VALID_SCAMS}) GROUP BY address HAVING count(DISTINCT scam_id) >= 2
"""

SCAM_OUTFLOWS_SQL = f"""
WITH o AS (SELECT DISTINCT t.hash, t.to_address, t.from_address, t.v AS value
           FROM {valid_tx('v', 'epoch')} t WHERE t.from_address IN (SELECT address FROM ({VALID_SCAMS})))
SELECT to_address, count(*) AS outflows, count(DISTINCT from_address) AS sources, sum(value) AS total_value
FROM o GROUP BY to_address
"""

SCAM_FIRST_PAYMENT_LAG_SQL = f"""
WITH s AS (SELECT DISTINCT address, {dec('id')} AS scam_id FROM scams),
     p AS (SELECT scam_id, min(epoch) AS epoch FROM {valid_tx('v', 'g', 'epoch')} t JOIN s ON t.to_address = s.address
           WHERE scam_id IS NOT NULL GROUP BY scam_id),
     r AS (SELECT {dec('id')} AS scam_id, min(reported_on) AS reported_on FROM scam_reports GROUP BY 1)
SELECT scam_id, {day_of('epoch')} AS first_paid, reported_on,
       CAST(date_diff('day', {day_of('epoch')}, reported_on) AS INTEGER) AS lag_days
FROM p JOIN r USING (scam_id) WHERE reported_on IS NOT NULL
"""

PAYMENTS_AFTER_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT ON (hash) hash, from_address, to_address, v AS value, block_time, {day_of('epoch')} AS day
           FROM {valid_tx('v', 'g', 'epoch')} t
           WHERE to_address IN (SELECT address FROM scams WHERE {dec('id')} IS NOT NULL) ORDER BY hash, block_time),
     r AS (SELECT address, reported_on, min({dec('id')}) AS scam_id FROM scam_reports
           WHERE {dec('id')} IS NOT NULL AND reported_on IS NOT NULL GROUP BY 1, 2)
SELECT hash, from_address, to_address, value, block_time, reported_on, scam_id,
       CAST(day - reported_on AS INTEGER) AS days_since
FROM p ASOF LEFT JOIN r ON p.to_address = r.address AND p.day > r.reported_on
"""
