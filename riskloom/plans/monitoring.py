"""Runnable monitoring jobs: feed delays, news bursts, owed model calls, and exposure over time and against limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import company_risk, exposure_history, impact, monitoring, resolution, triage
from riskloom.plans.entities import search_index
from riskloom.plans.impact import DUCK_POSITIONS, DUCK_WINDOW_NEWS, Window_
from riskloom.plans.news import DUCK_CHECKED_REPLIES, DUCK_TRIAGED
from riskloom.sources.tables import read_catalog_table, read_table, save_overwrite, stage_view


def _triaged(spark: SparkSession, root: str) -> DataFrame:
    return triage.triage_columns(read_table(spark, root, "headlines").select("headline_id", "headline", "published_at"))


def headline_source_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.source_latency_daily(read_table(spark, root, "headlines"))


def asset_news_bursts(spark: SparkSession, root: str, hours: int = 168) -> DataFrame:
    return monitoring.asset_news_bursts(_triaged(spark, root), hours)


def triage_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.triage_retry_queue(read_table(spark, root, "headlines"), read_table(spark, root, "news_replies"))


def headline_exposure_as_of(spark: SparkSession, root: str) -> DataFrame:
    return exposure_history.headline_exposure_as_of(
        _triaged(spark, root), read_table(spark, root, "exposures"), read_table(spark, root, "position_history"))


def member_exposure_breach(spark: SparkSession, root: str, window: Window_ = impact.DEFAULT_WINDOW) -> DataFrame:
    return exposure_history.member_exposure_breach(
        impact.in_window(_triaged(spark, root), window), read_table(spark, root, "exposures"),
        read_table(spark, root, "member_limits"), window[1])


def limit_breach_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each clearing member's exposure was above the limit then in force, and by how much at worst."""
    return exposure_history.limit_breach_periods(
        read_table(spark, root, "exposures"), read_table(spark, root, "position_history"), read_table(spark, root, "member_limits"))


def requested_company_exposure(spark: SparkSession, root: str, window: Window_ = impact.DEFAULT_WINDOW) -> DataFrame:
    """Requested company names answered with the exposure of the members that are this company."""
    masters = read_table(spark, root, "master_names").select("master_id", "master_entity")
    resolved = resolution.resolve(masters, search_index(spark, root)).select("master_id", "master_entity", "resolution_result.*")
    return company_risk.company_exposure(
        resolved, read_table(spark, root, "entities"), read_table(spark, root, "member_registry"), read_table(spark, root, "exposures"),
        impact.in_window(_triaged(spark, root), window))


def market_risk_report(spark: SparkSession, headlines: str, exposures: str, folder: str,
                       analysis_table: str = "headlines_risk_analysis", report_table: str = "market_risk_report") -> DataFrame:
    """From two catalog tables to a saved report: per member and asset, which news hits how much exposure.

    ``headlines`` and ``exposures`` are names of up to three parts. The views ``news_relevance`` and
    ``news_assets`` keep the results of both triage stages for later queries. The analysis and the
    report are saved below ``folder``, each replacing its table's rows and schema.
    """
    news = read_catalog_table(spark, headlines, ["headline_id", "headline", "published_at"])
    relevance = stage_view(triage.relevance_classify(news), "news_relevance")
    assets = stage_view(triage.asset_classify(relevance).withColumn("risk_priority", triage.risk_priority()), "news_assets")
    analysis = assets.withColumn("analysis_timestamp", triage.analysis_stamp()).select(*triage.ANALYSIS_COLUMNS)
    save_overwrite(analysis, f"{folder}/{analysis_table}", analysis_table)

    latest = F.max(F.struct("published_at", "headline_id", "headline"))
    hits = assets.where("risk_priority = 'HIGH_PRIORITY'").groupBy("exposure_asset").agg(
        F.countDistinct("headline_id").alias("headlines"), latest.alias("latest"))
    positions = read_catalog_table(spark, exposures, ["position_id", "member_lei", "member_name", "exposure_asset", "exposure_value"])
    held = impact.member_asset_exposure(positions).withColumnRenamed("asset_key", "exposure_asset")
    report = held.join(F.broadcast(hits), "exposure_asset").join(resolution.member_names(positions), "member_lei").select(
        "member_lei", "exposure_asset", "member_name", "headlines", F.col("latest.headline_id").alias("latest_headline_id"),
        F.col("latest.headline").alias("latest_headline"), F.col("latest.published_at").alias("latest_published_at"),
        "positions", F.col("gross_value").alias("exposed_value"))
    return save_overwrite(report, f"{folder}/{report_table}", report_table)


# --------------------------------------------------------------------------- DuckDB reference SQL

HEADLINE_SOURCE_LATENCY_DAILY_SQL = """
SELECT source, CAST(published_at AS DATE) AS day, count(*) AS headlines,
       quantile_cont(lag, 0.5) AS median_lag_seconds, quantile_cont(lag, 0.95) AS p95_lag_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS lag FROM headlines)
WHERE published_at IS NOT NULL GROUP BY ALL
"""

_DUCK_HOURS = f"""
SELECT date_trunc('hour', published_at) AS hour_start, exposure_asset, count(DISTINCT headline_id) AS headlines
FROM ({DUCK_TRIAGED}) WHERE risk_priority = 'HIGH_PRIORITY' AND published_at IS NOT NULL GROUP BY ALL
"""

ASSET_NEWS_BURSTS_SQL = f"""
WITH h AS ({_DUCK_HOURS}), past AS (
  SELECT a.hour_start, a.exposure_asset, a.headlines, coalesce(sum(b.headlines), 0) / 168 AS m,
         coalesce(sum(b.headlines * b.headlines), 0) / 168 AS m2,
         a.hour_start >= (SELECT min(hour_start) FROM h) + INTERVAL 168 HOUR AS whole
  FROM h a LEFT JOIN h b ON a.exposure_asset = b.exposure_asset AND b.hour_start < a.hour_start
                        AND b.hour_start >= a.hour_start - INTERVAL 168 HOUR
  GROUP BY ALL)
SELECT hour_start, exposure_asset, headlines, CASE WHEN whole THEN m END AS baseline_mean,
       CASE WHEN whole AND m2 - m * m > 1e-9 THEN (headlines - m) / sqrt(m2 - m * m) END AS zscore
FROM past
"""

TRIAGE_RETRY_QUEUE_SQL = f"""
WITH r AS ({DUCK_CHECKED_REPLIES}),
latest AS (
  SELECT headline_id, task, count(*) AS attempts, arg_max(coalesce(problem, ''), (replied_at, reply_id)) AS last_problem,
         count(*) FILTER (WHERE problem IS NULL) AS valid,
         arg_max(json_extract_string(j, k), (replied_at, reply_id)) FILTER (WHERE problem IS NULL) AS answer
  FROM r GROUP BY ALL),
asked AS (SELECT DISTINCT headline_id FROM headlines WHERE headline IS NOT NULL)
SELECT a.headline_id, 'relevance' AS task, coalesce(l.attempts, 0) AS attempts, nullif(l.last_problem, '') AS last_problem
FROM asked a LEFT JOIN latest l ON a.headline_id = l.headline_id AND l.task = 'relevance' WHERE coalesce(l.valid, 0) = 0
UNION ALL
SELECT a.headline_id, 'asset', coalesce(l.attempts, 0), nullif(l.last_problem, '')
FROM asked a JOIN latest f ON a.headline_id = f.headline_id AND f.task = 'relevance' AND f.answer = '1'
LEFT JOIN latest l ON a.headline_id = l.headline_id AND l.task = 'asset' WHERE coalesce(l.valid, 0) = 0
"""

HEADLINE_EXPOSURE_AS_OF_SQL = f"""
WITH hits AS (SELECT DISTINCT headline_id, published_at, exposure_asset FROM ({DUCK_TRIAGED})
              WHERE risk_priority = 'HIGH_PRIORITY' AND published_at IS NOT NULL),
held AS (SELECT *, lead(valid_from) OVER (PARTITION BY position_id ORDER BY valid_from, change_id) AS until
         FROM position_history WHERE valid_from IS NOT NULL),
v AS (SELECT p.asset_key, p.member_lei, h.* FROM held h JOIN ({DUCK_POSITIONS}) p USING (position_id)
      WHERE h.exposure_value <> 0)
SELECT n.headline_id, n.published_at, n.exposure_asset, count(v.position_id) AS positions,
       count(DISTINCT v.member_lei) AS members, CAST(sum(v.exposure_value) AS DECIMAL(28, 2)) AS exposed_value
FROM hits n LEFT JOIN v ON v.asset_key = n.exposure_asset AND v.valid_from <= n.published_at
                       AND (v.until IS NULL OR v.until > n.published_at)
GROUP BY ALL
"""

MEMBER_EXPOSURE_BREACH_SQL = f"""
WITH e AS (SELECT member_lei, CAST(sum(exposure_value) AS DECIMAL(28, 2)) AS exposed_value FROM ({DUCK_POSITIONS})
           WHERE asset_key IN (SELECT exposure_asset FROM ({DUCK_WINDOW_NEWS}) WHERE risk_priority = 'HIGH_PRIORITY')
           GROUP BY member_lei),
l AS (SELECT member_lei, exposure_limit FROM member_limits WHERE valid_from < TIMESTAMPTZ '2026-03-03 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY member_lei ORDER BY valid_from DESC, limit_id DESC) = 1)
SELECT member_lei, exposed_value, exposure_limit, exposed_value - exposure_limit AS margin
FROM e JOIN l USING (member_lei) WHERE exposed_value > exposure_limit
"""

MARKET_RISK_REPORT_SQL = f"""
WITH n AS (SELECT * FROM ({DUCK_TRIAGED}) WHERE risk_priority = 'HIGH_PRIORITY'),
hits AS (SELECT exposure_asset AS asset_key, count(DISTINCT headline_id) AS headlines FROM n GROUP BY ALL),
latest AS (SELECT exposure_asset AS asset_key, headline_id, headline, published_at FROM n QUALIFY row_number() OVER (
             PARTITION BY exposure_asset ORDER BY published_at DESC NULLS LAST, headline_id DESC NULLS LAST, headline DESC) = 1),
names AS (SELECT member_lei, arg_min(member_name, position_id) FILTER (WHERE member_name IS NOT NULL) AS member_name
          FROM exposures GROUP BY member_lei),
held AS (SELECT member_lei, asset_key, count(*) AS positions, CAST(sum(exposure_value) AS DECIMAL(28, 2)) AS exposed_value
         FROM ({DUCK_POSITIONS}) GROUP BY ALL)
SELECT member_lei, asset_key AS exposure_asset, member_name, headlines, headline_id, headline, published_at, positions, exposed_value
FROM held JOIN hits USING (asset_key) JOIN latest USING (asset_key) JOIN names USING (member_lei)
"""

LIMIT_BREACH_PERIODS_SQL = """
WITH held AS (SELECT DISTINCT position_id, member_lei FROM exposures WHERE member_lei IS NOT NULL),
steps AS (SELECT position_id, valid_from AS t, arg_max(coalesce(exposure_value, 0), change_id) AS value
          FROM position_history WHERE valid_from IS NOT NULL GROUP BY ALL),
limits AS (SELECT member_lei, valid_from AS t, arg_max(struct_pack(amount := exposure_limit), limit_id).amount AS amount
           FROM member_limits WHERE valid_from IS NOT NULL AND member_lei IS NOT NULL GROUP BY ALL),
instants AS (SELECT member_lei, t FROM steps JOIN held USING (position_id) UNION SELECT member_lei, t FROM limits),
asked AS (SELECT i.member_lei, i.t, h.position_id FROM instants i LEFT JOIN held h ON h.member_lei = i.member_lei),
exposure AS (SELECT a.member_lei, a.t, coalesce(sum(s.value), 0) AS value
             FROM asked a ASOF LEFT JOIN steps s ON a.position_id = s.position_id AND a.t >= s.t GROUP BY ALL),
state AS (SELECT e.member_lei, e.t, e.value - l.amount AS excess, coalesce(e.value > l.amount, false) AS above
          FROM exposure e ASOF LEFT JOIN limits l ON e.member_lei = l.member_lei AND e.t >= l.t),
runs AS (SELECT *, lead(t) OVER (PARTITION BY member_lei ORDER BY t) AS following,
                row_number() OVER (PARTITION BY member_lei ORDER BY t) - row_number() OVER (PARTITION BY member_lei, above ORDER BY t) AS run
         FROM state)
SELECT member_lei, min(t) AS breach_start, arg_max(struct_pack(f := following), t).f AS breach_end,
       CAST(max(excess) AS DECIMAL(28, 2)) AS max_excess
FROM runs WHERE above GROUP BY member_lei, run
"""
