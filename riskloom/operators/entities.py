"""The entity table and its change feed: current state, snapshot diffs and feed checks.

Changes are keyed by (id, commit_version). The deciding change of a key is
the one with the highest version, ties going to update_postimage, then
insert, then delete. All steps are per-key aggregates, so they shuffle once
on ``id`` and never depend on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import normalise_name

# Precedence of change types at equal commit_version (higher wins).
_PRECEDENCE = {"update_postimage": 3, "insert": 2, "delete": 1}


def change_precedence(change_type: str | Column = "change_type") -> Column:
    c = F.col(change_type) if isinstance(change_type, str) else change_type
    expr = None
    for name, rank in _PRECEDENCE.items():
        expr = F.when(c == name, rank) if expr is None else expr.when(c == name, rank)
    return expr.otherwise(F.lit(None).cast("int"))


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Per id: the deciding change (id, name, change_type, commit_version); preimages ignored."""
    state_rows = changes.where(F.col("change_type") != "update_preimage").withColumn("_prec", change_precedence())
    best = F.max_by(F.struct("change_type", "name"), F.struct("commit_version", "_prec"))
    return state_rows.groupBy("id").agg(best.alias("d"), F.max("commit_version").alias("commit_version")).select(
        "id", F.col("d.name").alias("name"), F.col("d.change_type").alias("change_type"), "commit_version"
    )


def current_state(entities: DataFrame, changes: DataFrame) -> DataFrame:
    """Each existing id with its current name and the deciding version (NULL when unchanged)."""
    decided = deciding_changes(changes)
    base = entities.select("id", "name")
    changed = decided.where(F.col("change_type") != "delete").select(
        "id", "name", F.col("commit_version").alias("last_version")
    )
    unchanged = base.join(decided.select("id"), "id", "left_anti").withColumn(
        "last_version", F.lit(None).cast("bigint")
    )
    return unchanged.unionByName(changed)


def table_state(entities: DataFrame) -> DataFrame:
    """The state of an entity table before any change, for ``merge_changes``."""
    return entities.select("id", "name", F.lit(None).cast("bigint").alias("last_version"), F.lit(None).cast("int").alias("last_precedence"),
                           F.lit(False).alias("deleted"))


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """``state`` after a batch of changes. Deleted keys stay as rows with ``deleted``, so an older change that comes
    in a later batch brings none of them back."""
    decided = deciding_changes(changes).withColumn("last_precedence", change_precedence())
    before = state.select("id", F.struct("last_version", "last_precedence").alias("before"))
    later = decided.join(before, "id", "left").where(
        F.col("before.last_version").isNull() | (F.struct("commit_version", "last_precedence") > F.col("before"))).select(
        "id", F.when(F.col("change_type") != "delete", F.col("name")).alias("name"), F.col("commit_version").alias("last_version"),
        "last_precedence", (F.col("change_type") == "delete").alias("deleted")).distinct()
    return state.join(later.select("id"), "id", "left_anti").unionByName(later)


def existing(state: DataFrame) -> DataFrame:
    """The rows of a merged state that are not deleted."""
    return state.where(~F.col("deleted")).select("id", "name", "last_version")


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserts, deletes and updates between two (id, name) snapshots; names compared NULL-safely."""
    o = old.select("id", F.col("name").alias("old_name"), F.lit(True).alias("in_old"))
    n = new.select("id", F.col("name").alias("new_name"), F.lit(True).alias("in_new"))
    j = o.join(n, "id", "full_outer")
    kind = (
        F.when(F.col("in_old").isNull(), F.lit("insert"))
        .when(F.col("in_new").isNull(), F.lit("delete"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("update"))
    )
    return j.withColumn("change_type", kind).where(F.col("change_type").isNotNull()).select(
        "id",
        F.when(F.col("change_type") == "delete", F.col("old_name")).otherwise(F.col("new_name")).alias("name"),
        "change_type",
    )


def change_feed_validate(entities: DataFrame, changes: DataFrame) -> DataFrame:
    """Each distinct change row with its copy count and failed checks.

    repeated: copies > 1; unpaired: an update image without its partner at the
    same id and version; not_live: an update_preimage or delete when the id
    does not exist; already_live: an insert when it does. Existence starts
    from the entity table and follows the changes in version order.
    """
    distinct = changes.groupBy("id", "change_type", "commit_version").agg(
        F.count(F.lit(1)).alias("copies"), F.first("name").alias("name")
    )
    per_version = distinct.withColumn("_prec", change_precedence()).groupBy("id", "commit_version").agg(
        F.max_by("change_type", F.when(F.col("_prec").isNotNull(), F.col("_prec"))).alias("effect_type"),
        F.max(F.when(F.col("change_type") == "update_preimage", 1).otherwise(0)).alias("has_pre"),
        F.max(F.when(F.col("change_type") == "update_postimage", 1).otherwise(0)).alias("has_post"),
    )
    effect = F.when(F.col("effect_type").isin("insert", "update_postimage"), True).when(
        F.col("effect_type") == "delete", False
    )
    earlier = Window.partitionBy("id").orderBy("commit_version").rowsBetween(Window.unboundedPreceding, -1)
    known = entities.select("id").distinct().withColumn("_in_base", F.lit(True))
    timeline = (
        per_version.withColumn("_effect", effect)
        .withColumn("_prev", F.last("_effect", ignorenulls=True).over(earlier))
        .join(known, "id", "left")
        .withColumn("exists_before", F.coalesce("_prev", "_in_base", F.lit(False)))
        .select("id", "commit_version", "exists_before", "has_pre", "has_post")
    )
    j = distinct.join(timeline, ["id", "commit_version"], "inner")
    t = F.col("change_type")
    checks = [
        ("repeated", F.col("copies") > 1),
        ("unpaired", ((t == "update_preimage") & (F.col("has_post") == 0))
         | ((t == "update_postimage") & (F.col("has_pre") == 0))),
        ("not_live", t.isin("update_preimage", "delete") & ~F.col("exists_before")),
        ("already_live", (t == "insert") & F.col("exists_before")),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return j.select("id", "change_type", "commit_version", "copies", problems.alias("problems"), "name")


def name_duplicates(entities: DataFrame) -> DataFrame:
    """Normalised names held by two or more ids, with the ids in ascending order."""
    keyed = entities.select("id", normalise_name("name").alias("name_norm")).where(F.col("name_norm").isNotNull())
    return (
        keyed.groupBy("name_norm")
        .agg(F.count(F.lit(1)).alias("id_count"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("id_count") >= 2)
    )
