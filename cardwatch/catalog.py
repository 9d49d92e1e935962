"""Named jobs over a folder of tables: each function takes (spark, base_dir).

``base_dir`` holds the input tables as ``<name>.parquet`` (``txn_raw``,
``txn_identity``, ``txn_updates``, ``txn_feed``, ``txn_files``). Every function reads
the tables it needs, runs one report or job of the library over them and returns
the result as a DataFrame; jobs that write tables do so under the session's
``spark.checkpoint.dir`` and return what they wrote or measured.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import uuid
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import cleaning, fact, identity, upsert
from cardwatch.plans import (
    as_of, cards, consolidated, daily_files, databases, drift, drivers, jobs, model, past_fraud, profile, reports, rings, views,
)
from cardwatch.schema import FACT_COLUMNS, MONTH_COLUMN, PERIOD_MONTHS
from cardwatch.session import ensure_utc, new_run_dir, path_exists
from cardwatch.sinks import published_table, search_table
from cardwatch.sinks.fact_table import read_fact_table, read_time_range
from cardwatch.sinks.staging import stage
from cardwatch.streaming import feed, live
from cardwatch.streaming.keep_first import BATCH_COLUMN
from cardwatch.sources import csv_drop
from cardwatch.sources.streams import stream_folder, stream_table
from cardwatch.sources.tables import read_drop_lines, read_feed, read_identity, read_transactions, read_updates

log = logging.getLogger(__name__)


def facts_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows derived from ``txn_raw`` under ``base_dir`` (not written anywhere)."""
    ensure_utc(spark)
    return fact.fact_rows(read_transactions(spark, base_dir))


def cleaned_from(spark: SparkSession, base_dir: str, keep_amount_text: bool = False) -> DataFrame:
    ensure_utc(spark)
    return cleaning.clean_transactions(read_transactions(spark, base_dir), keep_amount_text=keep_amount_text)


# --- reports over the fact rows --------------------------------------------------


def monthly_fraud_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC month: volume, fraud count, fraud rate, mean amount and fraud amount (executive dashboard)."""
    return reports.monthly_fraud_summary(facts_from(spark, base_dir))


def fraud_by_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card network and card kind: volume, fraud count and rate, mean and largest amount; highest rate first."""
    return reports.fraud_by_card(facts_from(spark, base_dir))


def high_value_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rows strictly above the exact 95th percentile of fraud amounts, largest first."""
    return reports.high_value_fraud(facts_from(spark, base_dir))


def high_value_fraud_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-value fraud with a sketch-based 95th-percentile threshold, for very large inputs."""
    return reports.high_value_fraud_approx(facts_from(spark, base_dir))


def high_value_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the 95th-percentile threshold of fraud amounts, the count above it and their mean."""
    return reports.high_value_summary(facts_from(spark, base_dir))


def high_value_fraud_by_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-value fraud cases per card network: count, total and largest amount."""
    return reports.high_value_fraud_by_network(facts_from(spark, base_dir))


def amount_quantiles_by_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card network: exact amount count and approximate median, 90th and 99th percentiles."""
    return reports.amount_quantiles_by_network(facts_from(spark, base_dir))


def month_stats(spark: SparkSession, base_dir: str, month: str = "2018-01-01") -> DataFrame:
    """One month's transaction count and fraud rate (default 2018-01-01); writes nothing."""
    ensure_utc(spark)
    # Copies and corrections of a key share its time, so a month's raw rows are all it takes.
    first = _dt.date.fromisoformat(month).replace(day=1)
    after = (first + _dt.timedelta(days=31)).replace(day=1)
    low, high = ((day - PERIOD_MONTHS[0]).days * 86400 for day in (first, after))
    raw = read_transactions(spark, base_dir).where(F.col("TransactionDT").between(low, high - 1))
    return reports.month_stats(fact.fact_rows(raw), month)


def month_stats_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and fraud rate for each of the seven fact months, empty months included."""
    return reports.month_stats_all(facts_from(spark, base_dir))


def high_risk_count(spark: SparkSession, base_dir: str, amount: str = "1000.00") -> DataFrame:
    """Number of fraud rows above the review threshold (default 1000.00); writes nothing."""
    return reports.high_risk_count(facts_from(spark, base_dir), amount)


def review_queue(spark: SparkSession, base_dir: str, amount: str = "1000.00") -> DataFrame:
    """The manual review queue: every fraud row above the review threshold, all fact columns."""
    return reports.review_queue(facts_from(spark, base_dir), amount)


def procedure_calls(
    spark: SparkSession,
    base_dir: str,
    month: str | tuple[str, ...] = ("2018-01-01", "2018-02-15", "2018-07-01"),
    amount: str | tuple[str | None, ...] = (None, "250.00"),
) -> DataFrame:
    """What SQL callers get from the statistics and high-risk procedures, for each month and threshold.

    Several of them can also be given as one text, with commas between.
    """
    month, amount = (tuple(x.split(",")) if isinstance(x, str) else x for x in (month, amount))
    views.register_procedures(facts_from(spark, base_dir))
    calls = [
        views.run_sql(
            spark,
            "SELECT 'refresh_fraud_stats' AS procedure, string(target_month) AS argument, total_transactions AS row_count, "
            f"fraud_rate_pct FROM refresh_fraud_stats(DATE '{_dt.date.fromisoformat(m)}')",
        )
        for m in dict.fromkeys(month)
    ]
    calls += [
        views.run_sql(
            spark,
            "SELECT 'flag_high_risk_transactions' AS procedure, string(amt_threshold) AS argument, flagged_count AS row_count, "
            f"double(null) AS fraud_rate_pct FROM flag_high_risk_transactions({'' if a is None else Decimal(a)})",
        )
        for a in dict.fromkeys(amount)
    ]
    return reduce(DataFrame.union, calls).distinct()


def card_testing_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards under test: several small amounts on one card, followed by a fraud within a day."""
    ensure_utc(spark)
    return cards.card_testing_cards(cards.with_card(read_transactions(spark, base_dir)))


def card_testing_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of cards tied together by frauds of the same amount within a week."""
    ensure_utc(spark)
    return rings.card_testing_rings(cards.with_card(read_transactions(spark, base_dir)))


def fraud_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and frauds known of each row's card, e-mail domain and product when it happened."""
    ensure_utc(spark)
    return past_fraud.fraud_history_features(cards.with_card(read_transactions(spark, base_dir)))


def model_input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the distribution of each model input moved between the training months and the month to score."""
    ensure_utc(spark)
    return drift.model_input_drift(drift.with_inputs(read_transactions(spark, base_dir)))


def previous_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest 100 known-network rows with the previous amount on their network, change and ratio."""
    return reports.previous_amount(facts_from(spark, base_dir))


def previous_amount_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known-network row with the previous amount on its network, change and ratio."""
    return reports.previous_amount_all(facts_from(spark, base_dir))


def next_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest 100 known-network rows with the next amount and label on their network."""
    return reports.next_transaction(facts_from(spark, base_dir))


def next_transaction_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known-network row with the next amount and label on its network."""
    return reports.next_transaction_all(facts_from(spark, base_dir))


def probe_then_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    """Small probe transactions immediately followed on their network by a large fraud."""
    return reports.probe_then_fraud(facts_from(spark, base_dir))


def top_fraud_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest fraud cases of each month, ties kept."""
    return reports.top_fraud_per_month(facts_from(spark, base_dir))


def top_fraud_full_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest fraud cases of each month with every fact column, ties kept."""
    return reports.top_fraud_full_rows(facts_from(spark, base_dir))


def running_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running fraud amount and count in time order, for the earliest 100 rows."""
    return reports.running_exposure(facts_from(spark, base_dir))


def running_exposure_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running fraud amount and count in time order, for every row."""
    return reports.running_exposure_all(facts_from(spark, base_dir))


def monthly_running_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running fraud amount and count that restart at every month."""
    return reports.monthly_running_exposure(facts_from(spark, base_dir))


def fraud_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty largest jumps in amount between consecutive fraud rows of a network."""
    return reports.fraud_spikes(facts_from(spark, base_dir))


def fraud_rate_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month change in fraud rate against the previous month present."""
    return reports.fraud_rate_change(facts_from(spark, base_dir))


def avg_fraud_amount_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud count and mean fraud amount per month."""
    return reports.avg_fraud_amount_monthly(facts_from(spark, base_dir))


def repeated_fraud_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card-testing signal: fraud amounts recurring at least five times in a month."""
    return reports.repeated_fraud_amounts(facts_from(spark, base_dir))


def fraud_by_network_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, fraud count, rate and fraud amount per month and card network."""
    return reports.fraud_by_network_month(facts_from(spark, base_dir))


def fraud_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, fraud count, rate and mean amount per product code."""
    return reports.fraud_by_product(facts_from(spark, base_dir))


def fraud_by_email_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, fraud count and rate per purchaser e-mail domain, exactly as stored."""
    return reports.fraud_by_email_domain(facts_from(spark, base_dir))


def daily_fraud_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, fraud count, rate and fraud amount per UTC day."""
    return reports.daily_fraud_trend(facts_from(spark, base_dir))


def fraud_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, fraud count and rate per UTC hour of day."""
    return reports.fraud_by_hour(facts_from(spark, base_dir))


def fraud_by_amount_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, fraud count, rate and fraud amount per amount band."""
    return reports.fraud_by_amount_band(facts_from(spark, base_dir))


# --- cleaning and checks ------------------------------------------------------------


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row cleaned; counts of null and negative amounts and of categorical nulls are logged."""
    ensure_utc(spark)
    observed = Observation(f"clean-{uuid.uuid4().hex[:8]}")
    cleaned = cleaning.clean_transactions(read_transactions(spark, base_dir), observation=observed)
    cleaning.log_when_computed(observed)
    return cleaned


def amount_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, amounts null after coercion and negative amounts."""
    return cleaning.amount_anomalies(read_transactions(spark, base_dir))


def categorical_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real nulls per categorical column before filling."""
    return cleaning.categorical_nulls(read_transactions(spark, base_dir))


def fact_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each fact-table constraint before any row is rejected."""
    raw = read_transactions(spark, base_dir)
    ensure_utc(spark)
    return fact.constraint_violations(fact.conform(cleaning.clean_transactions(raw, keep_amount_text=True)))


def fact_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the fact load sets aside, each with the first constraint it breaks."""
    raw = read_transactions(spark, base_dir)
    ensure_utc(spark)
    return fact.rejected_rows(fact.conform(cleaning.clean_transactions(raw, keep_amount_text=True)))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction keys held by several rows, with how many distinct rows they form."""
    return fact.duplicate_keys(cleaned_from(spark, base_dir))


def file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, distinct and most frequent values, range, median and mean of every raw column."""
    return profile.profile_tables({"txn_raw": read_transactions(spark, base_dir), "txn_identity": read_identity(spark, base_dir)})


def card_fraud_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card: activity, fraud count and rate, amount total and networks used."""
    return reports.card_fraud_profile(cleaned_from(spark, base_dir))


# --- identity -------------------------------------------------------------------------


def identity_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with their identity record; ambiguous ids are left unjoined and reported."""
    records = read_identity(spark, base_dir)
    report = os.path.join(new_run_dir(spark, "identity"), "ambiguous_ids")
    identity.identity_record_counts(records).where(F.col("record_count") > 1).write.parquet(report)
    log.info("Identity ids with several records (left unjoined) are listed in %s", report)
    return identity.enrich_with_identity(facts_from(spark, base_dir), records)


def identity_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids with several identity records, and whether a fact row has the id."""
    return identity.identity_duplicates(read_identity(spark, base_dir), facts_from(spark, base_dir))


def fraud_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, fraud count and rate per device type of identity-enriched fact rows."""
    facts = facts_from(spark, base_dir)
    return reports.fraud_by_device(identity.enrich_with_identity(facts, read_identity(spark, base_dir)))


def identity_coverage_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: rows with an identity record and fraud rates with and without one."""
    facts = facts_from(spark, base_dir)
    enriched = identity.enrich_with_identity(facts, read_identity(spark, base_dir), [*FACT_COLUMNS, MONTH_COLUMN])
    return reports.identity_coverage_monthly(enriched)


def card_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and for how much each row's card was used in the hour, day and week before it."""
    ensure_utc(spark)
    return cards.card_velocity(cards.with_card(read_transactions(spark, base_dir)))


def fraud_rate_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each product, network, card kind and e-mail domain added to each month's fraud rate."""
    return drivers.fraud_rate_drivers(facts_from(spark, base_dir))


# --- corrections ----------------------------------------------------------------------


def update_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correction rows failing the fact checks, each with its reason."""
    ensure_utc(spark)
    return upsert.update_rejects(upsert.conform_updates(read_updates(spark, base_dir)))


def label_changes_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per correction batch: winners, matched and new keys, label flips each way."""
    return upsert.label_changes_by_batch(facts_from(spark, base_dir), read_updates(spark, base_dir))


def transaction_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each transaction across the correction batches, as a stored table."""
    return stage(upsert.transaction_versions(facts_from(spark, base_dir), read_updates(spark, base_dir)), "transaction-history")


def _loaded_fact_table(spark: SparkSession, base_dir: str, run: str) -> str:
    table = os.path.join(run, "fact_table")
    jobs.load_fact_table(read_transactions(spark, base_dir), table, os.path.join(run, "fact_rejects"))
    return table


def upsert_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after applying every correction batch, rewriting only touched months."""
    ensure_utc(spark)
    run = new_run_dir(spark, "upsert")
    table = _loaded_fact_table(spark, base_dir, run)
    updates = read_updates(spark, base_dir)
    upsert.update_rejects(upsert.conform_updates(updates)).write.parquet(os.path.join(run, "update_rejects"))
    jobs.apply_update_batch(spark, table, updates)
    return read_fact_table(spark, table)


def live_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the report views show after a load and after corrections, without being registered again."""
    ensure_utc(spark)
    run = new_run_dir(spark, "live-views")
    table = f"facts_{uuid.uuid4().hex}"
    published_table.create_published_table(spark, table, run)
    published_table.publish(facts_from(spark, base_dir), table)
    views.register_views(spark.table(table))
    loaded = stage(views.view_totals(spark, "loaded"), "view-totals")
    jobs.correct_published(spark, table, read_updates(spark, base_dir))
    return loaded.unionByName(stage(views.view_totals(spark, "corrected"), "view-totals"))


def replay_rejects(
    spark: SparkSession, base_dir: str, start: str = "2017-11-01T00:00:00Z", end: str = "2018-08-01T00:00:00Z"
) -> DataFrame:
    """Rows that the fact load set aside and that fit once the table accepts further months."""
    ensure_utc(spark)
    run = new_run_dir(spark, "replay")
    table = _loaded_fact_table(spark, base_dir, run)
    period = (_dt.datetime.fromisoformat(t) for t in (start, end))
    return jobs.replay_rejects(spark, table, os.path.join(run, "fact_rejects"), *period)


def monthly_summary_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly fraud summary as it stood before and after each correction batch."""
    return as_of.monthly_summary_as_of(facts_from(spark, base_dir), read_updates(spark, base_dir))


SEARCHES = {
    "label": search_table.Search(label=1),
    "amount": search_table.Search(amounts=("1847.00", "1847.00")),
    "network": search_table.Search(network="discover"),
}


def transaction_search(
    spark: SparkSession, base_dir: str, searches: dict[str, search_table.Search] = SEARCHES
) -> DataFrame:
    """Fact rows found by label, amount or card network alone, in a table sorted for such searches."""
    path = new_run_dir(spark, "search")
    search_table.write_search_table(facts_from(spark, base_dir), path)
    return search_table.find_all(spark.read.parquet(path), searches)


def refresh_month_stats(spark: SparkSession, base_dir: str, month: str = "2018-01-01") -> DataFrame:
    """Stored monthly statistics after recomputing one month from the corrected facts."""
    ensure_utc(spark)
    run = new_run_dir(spark, "refresh")
    table = _loaded_fact_table(spark, base_dir, run)
    stats = os.path.join(run, "monthly_stats")
    jobs.store_month_stats(read_fact_table(spark, table), stats)
    jobs.apply_update_batch(spark, table, read_updates(spark, base_dir))
    jobs.refresh_month_stats(read_fact_table(spark, table), stats, [_dt.date.fromisoformat(month)])
    return jobs.read_month_stats(spark, stats)


def nightly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply correction batches in order with a ledger, refreshing statistics of touched months."""
    ensure_utc(spark)
    run = new_run_dir(spark, "nightly")
    table = _loaded_fact_table(spark, base_dir, run)
    stats = os.path.join(run, "monthly_stats")
    jobs.store_month_stats(read_fact_table(spark, table), stats)
    return jobs.nightly_load(spark, table, stats, read_updates(spark, base_dir), run)


# --- jobs and sinks ---------------------------------------------------------------------


def etl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, clean and replace the landing table with every row and column; run metrics."""
    ensure_utc(spark)
    run = new_run_dir(spark, "etl")
    return jobs.etl_job(spark, read_transactions(spark, base_dir), os.path.join(run, "transactions"))


def csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw transaction rows from the CSV drop files; malformed files are rejected whole and reported."""
    lines = read_drop_lines(spark, base_dir)
    report = os.path.join(new_run_dir(spark, "csv-ingest"), "rejected_files")
    csv_drop.rejected_files(lines).write.parquet(report)
    log.info("Rejected drop files and their reasons are listed in %s", report)
    return csv_drop.read_drop_files(lines)


def csv_file_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV drop files rejected whole, with the reason and first offending line."""
    return csv_drop.rejected_files(read_drop_lines(spark, base_dir))


def daily_file_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add each new CSV drop file to the fact table exactly once; the ledger of what every file brought."""
    table = os.path.join(new_run_dir(spark, "daily-files"), "fact_table")
    return daily_files.load_new_files(read_drop_lines(spark, base_dir), table)


def csv_etl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing ETL fed by the CSV drop files; run metrics."""
    ensure_utc(spark)
    run = new_run_dir(spark, "csv-etl")
    rows = csv_drop.read_drop_files(read_drop_lines(spark, base_dir)).drop("file_name", "line_no")
    return jobs.etl_job(spark, rows, os.path.join(run, "transactions"), source_name="csv_drop_files")


def load_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conform, check and write the month-partitioned fact table with rejects set aside."""
    ensure_utc(spark)
    run = new_run_dir(spark, "fact-load")
    return read_fact_table(spark, _loaded_fact_table(spark, base_dir, run))


def date_range_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows of a time range, reading only the overlapping month partitions."""
    ensure_utc(spark)
    run = new_run_dir(spark, "range")
    table = _loaded_fact_table(spark, base_dir, run)
    return read_time_range(spark, table, "2018-02-10T00:00:00Z", "2018-03-05T00:00:00Z")


def save_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing table after replace, append and a refused fail-mode write."""
    run = new_run_dir(spark, "save-modes")
    return jobs.save_modes(cleaned_from(spark, base_dir), os.path.join(run, "transactions"))


def database_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned rows loaded into an embedded database table and read back.

    The database is an in-memory Derby instance that only this process sees. It has no infinity, so
    amounts are stored as text there.
    """
    ensure_utc(spark)
    url, props = databases.embedded_database()
    return jobs.database_load(read_transactions(spark, base_dir), url, "TRANSACTIONS", props, has_infinity=False)


def dashboard_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's three reports published to an embedded database, read back measure by measure."""
    ensure_utc(spark)
    url, props = databases.embedded_database()
    databases.publish_dashboard(spark, lambda: facts_from(spark, base_dir), url, props)
    return databases.published_measures(spark, url, props)


# --- streaming --------------------------------------------------------------------------


def _ingested_feed(spark: SparkSession, base_dir: str, run: str) -> str:
    out = os.path.join(run, "feed")
    query = feed.ingest_feed(stream_table(spark, base_dir, "txn_feed"), out, os.path.join(run, "checkpoints", "feed"))
    query.awaitTermination()
    return out


def _ingested_transactions(spark: SparkSession, base_dir: str, run: str) -> str:
    out = os.path.join(run, "transactions")
    query = feed.ingest_transactions(
        stream_table(spark, base_dir, "txn_raw"), out, os.path.join(run, "checkpoints", "transactions")
    )
    query.awaitTermination()
    return out


def _kept_stream(spark: SparkSession, out: str, schema=feed.KEPT_FEED_SCHEMA) -> DataFrame:
    return stream_folder(spark, os.path.join(out, "kept"), schema)


def feed_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows kept by streaming ingestion of the authorisation feed."""
    ensure_utc(spark)
    out = _ingested_feed(spark, base_dir, new_run_dir(spark, "feed-ingest"))
    return feed.kept_facts(spark, out)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed messages set aside by streaming ingestion, each with its reason."""
    ensure_utc(spark)
    out = _ingested_feed(spark, base_dir, new_run_dir(spark, "feed-quarantine"))
    quarantine = _read_or_empty(spark, os.path.join(out, "quarantine"), feed.FEED_QUARANTINE_SCHEMA)
    return quarantine.select("msg_offset", "msg_key", "reason")


def feed_duplicate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed messages dropped as re-deliveries of a transaction already received."""
    ensure_utc(spark)
    out = _ingested_feed(spark, base_dir, new_run_dir(spark, "feed-duplicates"))
    repeats = _read_or_empty(spark, os.path.join(out, "redelivered"), feed.FEED_REDELIVERED_SCHEMA)
    return repeats.select(
        F.col("_order").alias("msg_offset"), F.col("_first_order").alias("first_msg_offset"), "TransactionID", "TransactionDT"
    )


def _feed_aggregate(spark: SparkSession, base_dir: str, name: str, build) -> str:
    ensure_utc(spark)
    run = new_run_dir(spark, name)
    out = _ingested_feed(spark, base_dir, run)
    result = os.path.join(run, name)
    build(_kept_stream(spark, out), result, os.path.join(run, "checkpoints", name)).awaitTermination()
    return result


def feed_hourly_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, fraud count and fraud amount per hour of event time from the feed."""
    path = _feed_aggregate(spark, base_dir, "hourly", lambda k, p, c: live.write_complete(live.hourly_fraud(k), p, c))
    return spark.read.parquet(path).orderBy("window_start")


def feed_network_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running fraud exposure per card network from the feed."""
    path = _feed_aggregate(spark, base_dir, "exposure", lambda k, p, c: live.write_complete(live.network_exposure(k), p, c))
    return spark.read.parquet(path).orderBy("card_network")


def stream_fraud_by_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud breakdown by card network and kind maintained over the feed."""
    path = _feed_aggregate(
        spark, base_dir, "by-card", lambda k, p, c: live.write_complete(live.fraud_by_card_live(k), p, c)
    )
    return live.finish_fraud_by_card(spark.read.parquet(path))


def feed_high_risk_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming review alerts for fraud above the risk threshold, each raised once."""
    ensure_utc(spark)
    out = _ingested_feed(spark, base_dir, new_run_dir(spark, "feed-alerts"))
    return _read_or_empty(spark, os.path.join(out, "alerts"), feed.FEED_ALERTS_SCHEMA).drop(BATCH_COLUMN)


def feed_late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed messages received more than an hour after they happened."""
    ensure_utc(spark)
    out = _ingested_feed(spark, base_dir, new_run_dir(spark, "feed-late"))
    return _read_or_empty(spark, os.path.join(out, "late"), feed.FEED_LATE_SCHEMA).drop(BATCH_COLUMN)


def feed_fraud_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud scores of the feed's kept messages as they stream in, by a model of the labelled history."""
    ensure_utc(spark)
    run = new_run_dir(spark, "feed-scores")
    trained = model.message_model(facts_from(spark, base_dir), os.path.join(run, "model"))
    scores = {"scores": partial(model.score_messages, trained)}
    messages = stream_table(spark, base_dir, "txn_feed")
    feed.ingest_feed(messages, run, os.path.join(run, "checkpoints", "feed"), reports=scores).awaitTermination()
    return _read_or_empty(spark, os.path.join(run, "scores"), feed.FEED_SCORES_SCHEMA).drop(BATCH_COLUMN)


def stream_fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact load run as a stream over the transaction file."""
    ensure_utc(spark)
    out = _ingested_transactions(spark, base_dir, new_run_dir(spark, "stream-facts"))
    return feed.kept_facts(spark, out)


def stream_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly fraud summary kept up to date while transactions stream in."""
    ensure_utc(spark)
    run = new_run_dir(spark, "stream-monthly")
    out = _ingested_transactions(spark, base_dir, run)
    result = os.path.join(run, "monthly")
    query = live.write_changed_months(
        live.monthly_summary_live(_kept_stream(spark, out, feed.KEPT_FACT_SCHEMA)), result, os.path.join(run, "checkpoints", "monthly")
    )
    query.awaitTermination()
    return live.finish_monthly_summary(spark.read.parquet(result)).orderBy(MONTH_COLUMN)


# --- all sources ---------------------------------------------------------------------------


def _all_sources(spark: SparkSession, base_dir: str, run: str) -> tuple[dict[str, consolidated.Source], consolidated.Source]:
    """The sources of fact rows in order of preference, and the corrections."""
    ensure_utc(spark)
    out = _ingested_feed(spark, base_dir, run)
    quarantine = _read_or_empty(spark, os.path.join(out, "quarantine"), feed.FEED_QUARANTINE_SCHEMA)
    sources = {
        "file": consolidated.checked_source(read_transactions(spark, base_dir)),
        "csv": consolidated.checked_source(csv_drop.read_drop_files(read_drop_lines(spark, base_dir))),
        "feed": consolidated.Source(read_feed(spark, base_dir), feed.kept_facts(spark, out), quarantine),
    }
    return sources, consolidated.correction_source(read_updates(spark, base_dir))


def consolidated_fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact table from the transaction file, drop files, feed and corrections, each row with its source."""
    run = new_run_dir(spark, "consolidated")
    return consolidated.consolidate(*_all_sources(spark, base_dir, run), os.path.join(run, "fact_table"), os.path.join(run, "rejects"))


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source of the consolidated load: rows read, rejected, repeated, displaced and stored, and their amount."""
    run = new_run_dir(spark, "reconciliation")
    sources = _all_sources(spark, base_dir, run)
    table = consolidated.consolidate(*sources, os.path.join(run, "fact_table"), os.path.join(run, "rejects"))
    return consolidated.reconcile(*sources, table)


# --- fraud model ----------------------------------------------------------------------------


def fraud_model_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the fraud classifier on months before June 2018 and report test AUC on June."""
    return model.train_and_evaluate(facts_from(spark, base_dir), cleaned_from(spark, base_dir), read_identity(spark, base_dir))


def fraud_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud scores for June 2018 from the classifier trained on earlier months."""
    return model.score_latest_month(facts_from(spark, base_dir), cleaned_from(spark, base_dir), read_identity(spark, base_dir))
