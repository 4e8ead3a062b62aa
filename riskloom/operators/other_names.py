"""Names that no company carries today: former names and abbreviations.

Name search compares spellings, so it hardly ever offers a company for its
initials or for the name it had before a change. Both are looked up here by
equality, in tables made from the current names and the change feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import core_words, name_words, normalise_name

FORMER, ABBREVIATION = "former_name", "abbreviation"


def other_names(current: DataFrame, recorded: DataFrame) -> DataFrame:
    """(via, alias, companies, entity_id) for every former name and abbreviation.

    ``current`` has one (id, name) row per company, ``recorded`` every (id, name) ever seen. An
    abbreviation joins the first characters of two words or more, legal endings left out. ``companies`` counts
    the different current names an alias leads to, ``entity_id`` is the smallest id among them.
    """
    now = current.select("id", normalise_name("name").alias("norm")).where("norm IS NOT NULL").distinct()
    former = recorded.select("id", normalise_name("name").alias("alias")).where("alias IS NOT NULL").distinct().join(
        now, "id").where("alias != norm").select(F.lit(FORMER).alias("via"), "alias", "norm", "id")
    words = now.withColumn("words", core_words(name_words("norm"))).where(F.size("words") >= 2)
    short = words.select(F.lit(ABBREVIATION).alias("via"),
                         F.array_join(F.transform("words", lambda w: F.substring(w, 1, 1)), "").alias("alias"), "norm", "id")
    # Per current name first, as very many companies can share an abbreviation.
    return former.unionByName(short).groupBy("via", "alias", "norm").agg(F.min("id").alias("id")).groupBy("via", "alias").agg(
        F.count(F.lit(1)).alias("companies"), F.min("id").alias("entity_id"))


def resolve_by_other_names(masters: DataFrame, current: DataFrame, recorded: DataFrame) -> DataFrame:
    """(master_id, via, companies, entity_id) for requested names that are no company's current name but another name of one.

    A former name counts before an abbreviation. Names that lead to several companies get no ``entity_id``.
    """
    requests = masters.select("master_id", normalise_name("master_entity").alias("name_norm")).where("name_norm IS NOT NULL")
    unknown = requests.select("name_norm").distinct().join(
        current.select(normalise_name("name").alias("name_norm")), "name_norm", "left_anti")
    spellings = unknown.select("name_norm", F.explode(F.array(
        F.struct(F.lit(FORMER).alias("via"), F.col("name_norm").alias("alias")),
        F.struct(F.lit(ABBREVIATION).alias("via"), F.regexp_replace("name_norm", " ", "").alias("alias")))).alias("s")).select("name_norm", "s.*")
    found = spellings.join(other_names(current, recorded), ["via", "alias"]).groupBy("name_norm").agg(
        F.max_by(F.struct("via", "companies", "entity_id"), F.col("via") == FORMER).alias("f"))
    return requests.join(found, "name_norm").select(
        "master_id", "f.via", "f.companies", F.when(F.col("f.companies") == 1, F.col("f.entity_id")).alias("entity_id"))
