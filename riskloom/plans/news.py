"""Runnable news jobs: each reads the tables under ``root`` and returns a DataFrame.

``root`` is a folder holding ``<table>.parquet`` inputs. Jobs that save
tables write below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import quality, reports, triage
from riskloom.session import work_path
from riskloom.sources.tables import preview, read_table, save_overwrite


def _triaged(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return triage.news_triage(read_table(spark, root, "headlines"), as_of)


def relevance_classify(spark: SparkSession, root: str) -> DataFrame:
    h = read_table(spark, root, "headlines").select("headline_id", "headline")
    return triage.relevance_classify(h).select("headline_id", "headline", "relevance_pred_raw", "is_relevant")


def asset_classify(spark: SparkSession, root: str) -> DataFrame:
    h = read_table(spark, root, "headlines").select("headline_id", "headline")
    tagged = triage.asset_classify(triage.relevance_classify(h))
    return tagged.select("headline_id", "headline", "is_relevant", "asset_pred_raw", "exposure_asset")


def run_news_triage(
    spark: SparkSession,
    headlines: DataFrame,
    table_path: str,
    table_name: str = "headlines_risk_analysis",
    as_of: dt.datetime | None = None,
) -> dict[str, DataFrame]:
    """Triage, save the analysis table (replacing rows and schema) and report from the saved rows."""
    saved = save_overwrite(triage.news_triage(headlines, as_of), table_path, table_name)
    return {
        "analysis": saved,
        "relevance_distribution": reports.relevance_distribution(saved),
        "summary_metrics": reports.summary_metrics(saved),
        "asset_distribution": reports.asset_distribution(saved),
    }


def news_triage(spark: SparkSession, root: str) -> DataFrame:
    """The whole default-rule triage of the headline table, saved as ``headlines_risk_analysis``."""
    out = run_news_triage(spark, read_table(spark, root, "headlines"), work_path(spark, "tables", "headlines_risk_analysis"))
    return out["analysis"]


def relevant_news(spark: SparkSession, root: str) -> DataFrame:
    return triage.relevant_news(_triaged(spark, root))


def relevance_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.relevance_distribution(_triaged(spark, root))


def asset_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.asset_distribution(_triaged(spark, root))


def summary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_metrics(_triaged(spark, root))


def priority_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.priority_report(_triaged(spark, root))


def headline_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return preview(read_table(spark, root, "headlines"), n)


def source_relevance_rates(spark: SparkSession, root: str) -> DataFrame:
    h = read_table(spark, root, "headlines").select("source", "headline")
    return reports.source_relevance_rates(triage.triage_columns(h))


def daily_asset_news_counts(spark: SparkSession, root: str) -> DataFrame:
    h = read_table(spark, root, "headlines").select("published_at", "headline")
    return reports.daily_asset_news_counts(triage.triage_columns(h))


def news_triage_from_replies(spark: SparkSession, root: str) -> DataFrame:
    """Triage from recorded replies, saved as ``headlines_risk_analysis_from_replies``.

    Replies that break their contract are reported as by ``news_reply_validation``.
    """
    news_reply_validation(spark, root)
    out = triage.triage_from_replies(read_table(spark, root, "headlines"), read_table(spark, root, "news_replies"))
    return save_overwrite(out, work_path(spark, "tables", "headlines_risk_analysis_from_replies"))


def relevance_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Rule and reply flags against the human labels, computed from one headline scan."""
    h = read_table(spark, root, "headlines").select("headline_id", "headline", "relevant")
    by_rules = triage.relevance_classify(h).drop("relevance_pred_raw")
    chosen = triage.latest_reply_per_task(
        read_table(spark, root, "news_replies").select("headline_id", "task", "reply", "replied_at", "reply_id")
    )
    from riskloom.functions.replies import relevance_flag

    joined = by_rules.where(F.col("relevant").isNotNull()).join(chosen, "headline_id", "left").select(
        F.col("relevant").alias("label"),
        F.col("is_relevant").alias("rules"),
        relevance_flag(F.col("relevance_pred_raw")).alias("replies"),
    )
    return reports.relevance_label_agreement(joined)


def headline_current(spark: SparkSession, root: str) -> DataFrame:
    return quality.headline_current(read_table(spark, root, "headlines"))


def headlines_validate(spark: SparkSession, root: str) -> DataFrame:
    """Check every headline row; clean and quarantined rows (with reasons) are written."""
    import uuid

    from riskloom.sources.tables import write_checked

    checked = quality.headlines_validate(read_table(spark, root, "headlines"))
    out = work_path(spark, "tables", "headlines_checked", uuid.uuid4().hex)
    return write_checked(checked, out, "is_valid", "reasons").select("headline_id", "received_at", "is_valid", "reasons")


def headline_text_groups(spark: SparkSession, root: str) -> DataFrame:
    return quality.headline_text_groups(read_table(spark, root, "headlines"))


def late_headlines(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_headlines(read_table(spark, root, "headlines"))


def relevance_flag_parse(spark: SparkSession, root: str) -> DataFrame:
    return quality.relevance_flag_parse(read_table(spark, root, "news_replies"))


def asset_label_parse(spark: SparkSession, root: str) -> DataFrame:
    return quality.asset_label_parse(read_table(spark, root, "news_replies"))


def news_reply_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check every reply; failing replies go to a quarantine table and counts per task and problem are written."""
    import uuid

    from riskloom.sources.tables import write_checked

    checked = quality.news_reply_validation(read_table(spark, root, "news_replies"))
    out = work_path(spark, "tables", "news_replies_checked", uuid.uuid4().hex)
    rows = write_checked(checked, out, "is_valid", "problem", group=["task"], explode=False)
    return rows.select("reply_id", "headline_id", "task", "is_valid", "problem")


def reply_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.reply_quality_report(read_table(spark, root, "news_replies"), read_table(spark, root, "headlines"))


def near_duplicate_headlines(spark: SparkSession, root: str) -> DataFrame:
    from riskloom.operators.near_duplicates import near_duplicate_pairs

    return near_duplicate_pairs(read_table(spark, root, "headlines").select("headline"))


def news_stories(spark: SparkSession, root: str, max_gap_seconds: int = 7200) -> DataFrame:
    """Re-sent, syndicated and reworded headlines as stories, with who published each first."""
    from riskloom.operators import stories

    return stories.news_stories(read_table(spark, root, "headlines"), max_gap_seconds)


def missed_relevance_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words that could be added to the word lists, as they mark relevant headlines that the default rules miss."""
    from riskloom.operators import learning

    return learning.missed_relevance_terms(read_table(spark, root, "headlines"))


def reply_schema_check(spark: SparkSession, root: str, schemas: dict[str, str] | None = None) -> DataFrame:
    """Everything that recorded replies break in the JSON schema of their kind: ``relevance``, ``asset`` or ``match``.

    Kinds missing in ``schemas`` are held to the default ones.
    """
    from riskloom.functions import replies as R

    of = {**R.DEFAULT_SCHEMAS, **(schemas or {})}
    news = read_table(spark, root, "news_replies").where(F.col("task").isin("relevance", "asset")).select(
        F.col("task").alias("kind"), "reply_id",
        F.when(F.col("task") == "relevance", R.reply_problems("reply", of["relevance"])).otherwise(
            R.reply_problems("reply", of["asset"])).alias("problems"))
    return news.unionByName(read_table(spark, root, "match_replies").select(
        F.lit("match").alias("kind"), "reply_id", R.reply_problems("reply", of["match"]).alias("problems")))


CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def analysis_incremental_merge(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Load rows received before ``cutoff`` into the keyed analysis table, then merge the later rows."""
    from riskloom.operators.merge import merge_headlines

    h = read_table(spark, root, "headlines")
    table_root = work_path(spark, "tables", _slug(root), "headline_analysis_keyed", dt.datetime.now().strftime("%Y%m%dT%H%M%S%f"))
    merge_headlines(spark, table_root, h.where(F.col("received_at") < F.lit(cutoff)))
    return merge_headlines(spark, table_root, h.where(F.col("received_at") >= F.lit(cutoff)))


def _slug(root: str) -> str:
    import re

    return re.sub("[^A-Za-z0-9]+", "_", root).strip("_")


# --------------------------------------------------------------------------- DuckDB reference SQL
# DuckDB's regular expressions have no look-around, so a whole word is matched
# with a consumed boundary character (or a text end) on each side instead.

def _duck_labels(matched: str) -> str:
    from riskloom.functions.vocab import ASSET_ALIASES, ASSET_LABELS

    whens = " ".join(f"WHEN regexp_full_match({matched}, '{ASSET_ALIASES[a]}') THEN '{a}'" for a in ASSET_LABELS)
    return f"CASE WHEN {matched} = '' THEN 'None' {whens} ELSE 'None' END"


def _duck_patterns() -> tuple[str, str]:
    from riskloom.functions.text import ASSET_ALTERNATION, TOPIC_ALTERNATION

    rel = f"(^|[^a-z0-9_])({ASSET_ALTERNATION}|{TOPIC_ALTERNATION})([^a-z0-9_]|$)"
    asset = f"(^|[^a-z0-9_])({ASSET_ALTERNATION})([^a-z0-9_]|$)"
    return rel, asset


_REL, _ASSET = _duck_patterns()
DUCK_FLAG = f"CASE WHEN headline IS NULL THEN NULL WHEN regexp_matches(lower(headline), '{_REL}') THEN 1 ELSE 0 END"
DUCK_LABEL = _duck_labels(f"regexp_extract(lower(headline), '{_ASSET}', 2)")
DUCK_TRIAGED = f"""
    SELECT *, CASE WHEN is_relevant = 1 AND exposure_asset <> 'None' AND exposure_asset <> 'N/A' THEN 'HIGH_PRIORITY'
                   WHEN is_relevant = 1 AND (exposure_asset = 'None' OR exposure_asset = 'N/A') THEN 'MEDIUM_PRIORITY'
                   ELSE 'LOW_PRIORITY' END AS risk_priority
    FROM (SELECT *, CASE WHEN is_relevant = 1 THEN {DUCK_LABEL} ELSE 'N/A' END AS exposure_asset
          FROM (SELECT *, {DUCK_FLAG} AS is_relevant FROM headlines))
"""

RELEVANCE_CLASSIFY_SQL = f"""
SELECT headline_id, headline,
       CASE WHEN is_relevant IS NULL THEN NULL ELSE '{{"relevant":"' || is_relevant || '"}}' END AS relevance_pred_raw,
       is_relevant
FROM (SELECT headline_id, headline, {DUCK_FLAG} AS is_relevant FROM headlines)
"""

ASSET_CLASSIFY_SQL = f"""
SELECT headline_id, headline, is_relevant,
       CASE WHEN is_relevant = 1 THEN '{{"exposure_asset":"' || exposure_asset || '"}}' END AS asset_pred_raw,
       exposure_asset
FROM ({DUCK_TRIAGED})
"""

RELEVANCE_DISTRIBUTION_SQL = f"""
WITH g AS (SELECT is_relevant, count(*) AS count FROM ({DUCK_TRIAGED}) GROUP BY is_relevant),
     t AS (SELECT CAST(sum(count) AS BIGINT) AS total FROM g)
SELECT is_relevant, count, CAST((count * 20000 + total) // (2 * total) AS DOUBLE) / 100.0 AS percentage
FROM g, t ORDER BY is_relevant NULLS FIRST
"""

ASSET_DISTRIBUTION_SQL = f"""
WITH g AS (SELECT exposure_asset, count(*) AS headline_count FROM ({DUCK_TRIAGED}) WHERE is_relevant = 1
           GROUP BY exposure_asset),
     t AS (SELECT CAST(sum(headline_count) AS BIGINT) AS total FROM g)
SELECT exposure_asset, headline_count,
       CAST((headline_count * 20000 + total) // (2 * total) AS DOUBLE) / 100.0 AS percentage
FROM g, t ORDER BY headline_count DESC, exposure_asset NULLS LAST
"""

SUMMARY_METRICS_SQL = f"""
WITH a AS (SELECT count(*) AS m0,
                  CAST(sum(CASE WHEN is_relevant = 1 THEN 1 ELSE 0 END) AS BIGINT) AS m1,
                  CAST(sum(CASE WHEN risk_priority = 'HIGH_PRIORITY' THEN 1 ELSE 0 END) AS BIGINT) AS m2
           FROM ({DUCK_TRIAGED}))
SELECT 'Total Headlines' AS metric, m0 AS count FROM a
UNION ALL SELECT 'Relevant Headlines', m1 FROM a
UNION ALL SELECT 'Headlines with Asset Mapping', m2 FROM a
"""

SOURCE_RELEVANCE_RATES_SQL = f"""
SELECT source, count(*) AS headlines,
       count(*) FILTER (WHERE is_relevant = 1) AS relevant,
       count(*) FILTER (WHERE risk_priority = 'HIGH_PRIORITY') AS high_priority,
       CAST(count(*) FILTER (WHERE is_relevant = 1) AS DOUBLE) / count(*) AS relevant_share
FROM ({DUCK_TRIAGED}) GROUP BY source
"""

DUCK_TEXT_KEY = "nullif(lower(trim(regexp_replace(headline, '[ \\t\\n\\r\\x{00a0}]+', ' ', 'g'))), '')"

HEADLINE_TEXT_GROUPS_SQL = f"""
SELECT text_key, count(*) AS copies, count(DISTINCT headline_id) AS distinct_ids,
       count(DISTINCT source) AS sources, min(published_at) AS first_published
FROM (SELECT *, {DUCK_TEXT_KEY} AS text_key FROM headlines) WHERE text_key IS NOT NULL GROUP BY text_key
"""

LATE_HEADLINES_SQL = """
SELECT headline_id, source, published_at, received_at,
       CAST(trunc((epoch_us(received_at) - epoch_us(published_at)) / 1000000.0) AS BIGINT) AS lag_seconds,
       epoch_us(received_at) - epoch_us(published_at) < 0 AS early
FROM headlines
WHERE published_at IS NOT NULL
  AND (epoch_us(received_at) - epoch_us(published_at) > 3600000000 OR epoch_us(received_at) < epoch_us(published_at))
"""

DUCK_JSON = "CASE WHEN reply IS NOT NULL AND json_valid(trim(reply, ' \t\n\r')) THEN trim(reply, ' \t\n\r') END"

RELEVANCE_FLAG_PARSE_SQL = f"""
SELECT reply_id, headline_id,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.relevant') = 'VARCHAR'
                 AND json_extract_string(j, '$.relevant') IN ('0', '1')
            THEN CAST(json_extract_string(j, '$.relevant') AS INTEGER)
            WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.relevant') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                 AND CAST(json_extract(j, '$.relevant') AS DOUBLE) IN (0, 1)
            THEN CAST(CAST(json_extract(j, '$.relevant') AS DOUBLE) AS INTEGER) END AS is_relevant
FROM (SELECT *, {DUCK_JSON} AS j FROM news_replies WHERE task = 'relevance')
"""

DUCK_CHECKED_REPLIES = f"""
  SELECT *, CASE
    WHEN reply IS NULL THEN 'call_failed'
    WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'invalid_json'
    WHEN json_type(j, k) IS NULL THEN 'missing_field'
    WHEN json_type(j, k) <> 'VARCHAR' THEN 'bad_value'
    WHEN task = 'relevance' AND json_extract_string(j, k) IN ('0', '1') THEN NULL
    WHEN task = 'asset' AND json_extract_string(j, k) IN
         ('Eurostoxx50', 'VSTOXX', 'Bund_Futures', 'DAX', 'CAC40', 'EUR_USD', 'Oil', 'iTraxx_Europe', 'None') THEN NULL
    ELSE 'bad_value' END AS problem
  FROM (SELECT *, {DUCK_JSON} AS j,
               CASE WHEN task = 'relevance' THEN '$.relevant' ELSE '$.exposure_asset' END AS k
        FROM news_replies)
"""

NEWS_REPLY_VALIDATION_SQL = f"""
SELECT reply_id, headline_id, task, problem IS NULL AS is_valid, problem FROM ({DUCK_CHECKED_REPLIES})
"""

RELEVANCE_LABEL_AGREEMENT_SQL = f"""
WITH chosen AS (
  SELECT headline_id, arg_max(reply, struct_pack(t := replied_at, r := reply_id)) AS reply
  FROM news_replies WHERE task = 'relevance' AND reply IS NOT NULL GROUP BY headline_id),
parsed AS (
  SELECT headline_id,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.relevant') = 'VARCHAR'
                   AND json_extract_string(j, '$.relevant') IN ('0', '1')
              THEN CAST(json_extract_string(j, '$.relevant') AS INTEGER)
              WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.relevant') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND CAST(json_extract(j, '$.relevant') AS DOUBLE) IN (0, 1)
              THEN CAST(CAST(json_extract(j, '$.relevant') AS DOUBLE) AS INTEGER) END AS flag
  FROM (SELECT *, {DUCK_JSON} AS j FROM chosen)),
rows AS (
  SELECT h.relevant AS label, h.is_relevant AS rules, p.flag AS replies
  FROM (SELECT headline_id, relevant, {DUCK_FLAG} AS is_relevant FROM headlines WHERE relevant IS NOT NULL) h
  LEFT JOIN parsed p ON p.headline_id = h.headline_id)
SELECT 'rules' AS method, label, rules AS predicted, count(*) AS rows FROM rows GROUP BY label, rules
UNION ALL
SELECT 'replies', label, replies, count(*) FROM rows GROUP BY label, replies
"""

REPLY_QUALITY_REPORT_SQL = f"""
WITH v AS (
  SELECT r.headline_id, r.task, r.model, c.problem,
         r.headline_id NOT IN (SELECT DISTINCT headline_id FROM headlines) AS orphan
  FROM news_replies r JOIN ({NEWS_REPLY_VALIDATION_SQL}) c ON c.reply_id = r.reply_id),
p AS (
  SELECT task, model, headline_id, count(*) AS n,
         count(*) FILTER (WHERE problem = 'call_failed') AS failed,
         count(*) FILTER (WHERE problem IS NOT NULL AND problem <> 'call_failed') AS invalid,
         count(*) FILTER (WHERE orphan) AS orphans
  FROM v GROUP BY task, model, headline_id)
SELECT task, model, CAST(sum(n) AS BIGINT) AS replies, CAST(sum(failed) AS BIGINT) AS failed_calls,
       CAST(sum(invalid) AS BIGINT) AS invalid_replies, count(*) FILTER (WHERE n >= 2) AS retried_prompts,
       CAST(sum(orphans) AS BIGINT) AS orphan_replies,
       CAST(sum(n) - sum(failed) - sum(invalid) AS DOUBLE) / sum(n) AS valid_share
FROM p GROUP BY task, model
"""

ASSET_LABEL_PARSE_SQL = f"""
SELECT reply_id, headline_id, label AS exposure_asset,
       coalesce(label IN ('Eurostoxx50', 'VSTOXX', 'Bund_Futures', 'DAX', 'CAC40', 'EUR_USD', 'Oil',
                          'iTraxx_Europe', 'None'), false) AS in_vocabulary
FROM (SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.exposure_asset') = 'VARCHAR'
                     THEN json_extract_string(j, '$.exposure_asset') END AS label
      FROM (SELECT *, {DUCK_JSON} AS j FROM news_replies WHERE task = 'asset'))
"""

DAILY_ASSET_NEWS_COUNTS_SQL = f"""
SELECT CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day, exposure_asset, count(*) AS headlines,
       count(DISTINCT {DUCK_TEXT_KEY}) AS distinct_texts
FROM ({DUCK_TRIAGED}) WHERE is_relevant = 1 AND published_at IS NOT NULL
GROUP BY 1, 2
"""

MISSED_RELEVANCE_TERMS_SQL = f"""
SELECT word, count(DISTINCT headline_id) FILTER (WHERE relevant = 1) AS missed,
       count(DISTINCT headline_id) FILTER (WHERE relevant = 0) AS irrelevant,
       count(DISTINCT headline_id) FILTER (WHERE relevant = 1)
       / (count(DISTINCT headline_id) FILTER (WHERE relevant = 1) + count(DISTINCT headline_id) FILTER (WHERE relevant = 0)) AS share
FROM (SELECT headline_id, relevant, unnest(regexp_extract_all(lower(headline), '\\p{{L}}+')) AS word
      FROM headlines WHERE relevant IN (0, 1) AND {DUCK_FLAG} = 0)
GROUP BY word HAVING missed > 0
"""

TRIAGE_CATCH_UP_SQL = f"""
WITH current AS (
  SELECT headline_id, arg_max(struct_pack(h := headline), struct_pack(t := received_at, given := headline IS NOT NULL, h := coalesce(headline, ''))).h AS headline
  FROM headlines GROUP BY headline_id),
valid AS (
  SELECT headline_id, task, arg_max(json_extract_string(j, k), struct_pack(t := replied_at, r := reply_id)) AS answer
  FROM ({DUCK_CHECKED_REPLIES}) WHERE problem IS NULL GROUP BY headline_id, task),
first AS (
  SELECT c.*, coalesce(CAST(r.answer AS INTEGER), {DUCK_FLAG}) AS is_relevant, a.answer AS label,
         CAST(r.answer IS NULL AND headline IS NOT NULL AS INTEGER) AS asked
  FROM current c LEFT JOIN valid r ON r.headline_id = c.headline_id AND r.task = 'relevance'
                 LEFT JOIN valid a ON a.headline_id = c.headline_id AND a.task = 'asset'),
second AS (
  SELECT headline_id, headline, is_relevant,
         CASE WHEN is_relevant = 1 THEN coalesce(label, CASE WHEN headline IS NOT NULL THEN {DUCK_LABEL} END) ELSE 'N/A' END AS exposure_asset,
         asked + CASE WHEN is_relevant = 1 AND label IS NULL AND headline IS NOT NULL THEN 1 ELSE 0 END AS asked
  FROM first)
SELECT headline_id, headline, is_relevant, exposure_asset,
       CASE WHEN is_relevant = 1 AND exposure_asset NOT IN ('None', 'N/A') THEN 'HIGH_PRIORITY'
            WHEN is_relevant = 1 AND exposure_asset IS NOT NULL THEN 'MEDIUM_PRIORITY' ELSE 'LOW_PRIORITY' END AS risk_priority, asked
FROM second
"""
