"""Entity resolution: search candidates for each name, score them, pick a verdict.

Search runs once per distinct normalised name (a name asked for many times is
searched once) and results are joined back to the requests. Scoring is a
native expression over the two normalised names, so adjudication needs no
model call and no Python. Everything per name is bounded by k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import replies as R
from riskloom.functions.text import core_words, legal_word_array, name_words, normalise_name
from riskloom.functions.vocab import NO_CANDIDATES, NO_CANDIDATES_REASON, NO_MATCHING
from riskloom.operators import search, vectors



# --------------------------------------------------------------------------- pair rules


def _core(norm: Column) -> Column:
    return F.array_join(core_words(name_words(norm)), "")


def _initials(norm: Column) -> Column:
    return F.array_join(F.transform(core_words(name_words(norm)), lambda w: F.substring(w, 1, 1)), "")


def _is_initials_of(a: Column, b: Column) -> Column:
    squeezed = F.regexp_replace(a, " ", "")
    letters = F.length(F.regexp_replace(squeezed, "[^a-z]", ""))
    return (letters >= 3) & (squeezed == _initials(b))


def pair_score(a_norm: str | Column, b_norm: str | Column) -> Column:
    """struct<score:int, rule:string> of the same-entity rules for two normalised names.

    5 exact: equal names; 4 core: equal non-empty cores; 3 variant: equal digit
    runs and cores one edit apart (both five or more characters) or one core
    being the other plus a joined-on legal word; 2 initials; 1 none.
    """
    a = F.col(a_norm) if isinstance(a_norm, str) else a_norm
    b = F.col(b_norm) if isinstance(b_norm, str) else b_norm
    ca, cb = _core(a), _core(b)
    digits_equal = F.regexp_extract_all(a, F.lit("[0-9]+"), 0) == F.regexp_extract_all(b, F.lit("[0-9]+"), 0)
    one_edit = (F.length(ca) >= 5) & (F.length(cb) >= 5) & (F.levenshtein(ca, cb, 1) == 1)
    legal = legal_word_array()
    joined_legal = F.exists(legal, lambda w: (ca == F.concat(cb, w)) | (cb == F.concat(ca, w)))
    return (
        F.when(a == b, F.struct(F.lit(5).alias("score"), F.lit("exact").alias("rule")))
        .when((ca == cb) & (ca != ""), F.struct(F.lit(4).alias("score"), F.lit("core").alias("rule")))
        .when(digits_equal & (one_edit | joined_legal), F.struct(F.lit(3).alias("score"), F.lit("variant").alias("rule")))
        .when(_is_initials_of(a, b) | _is_initials_of(b, a), F.struct(F.lit(2).alias("score"), F.lit("initials").alias("rule")))
        .otherwise(F.struct(F.lit(1).alias("score"), F.lit("none").alias("rule")))
    )


def score_pairs(df: DataFrame, a_norm: str, b_norm: str, out: str = "s") -> DataFrame:
    """Add ``out`` = pair_score of two normalised-name columns, computing cores, digit runs and
    initials as separate columns first so each generated expression stays small."""
    staged = df.select(
        "*",
        _core(F.col(a_norm)).alias("_ca"), _core(F.col(b_norm)).alias("_cb"),
        F.regexp_extract_all(F.col(a_norm), F.lit("[0-9]+"), 0).alias("_da"),
        F.regexp_extract_all(F.col(b_norm), F.lit("[0-9]+"), 0).alias("_db"),
        _initials(F.col(a_norm)).alias("_ia"), _initials(F.col(b_norm)).alias("_ib"),
        F.regexp_replace(F.col(a_norm), " ", "").alias("_sa"), F.regexp_replace(F.col(b_norm), " ", "").alias("_sb"),
    )
    a, b, ca, cb = F.col(a_norm), F.col(b_norm), F.col("_ca"), F.col("_cb")
    one_edit = (F.length(ca) >= 5) & (F.length(cb) >= 5) & (F.levenshtein(ca, cb, 1) == 1)
    joined_legal = F.exists(legal_word_array(), lambda w: (ca == F.concat(cb, w)) | (cb == F.concat(ca, w)))

    def initials(squeezed, other_initials):
        return (F.length(F.regexp_replace(squeezed, "[^a-z]", "")) >= 3) & (squeezed == other_initials)

    score = (
        F.when(a == b, F.struct(F.lit(5).alias("score"), F.lit("exact").alias("rule")))
        .when((ca == cb) & (ca != ""), F.struct(F.lit(4).alias("score"), F.lit("core").alias("rule")))
        .when((F.col("_da") == F.col("_db")) & (one_edit | joined_legal),
              F.struct(F.lit(3).alias("score"), F.lit("variant").alias("rule")))
        .when(initials(F.col("_sa"), F.col("_ib")) | initials(F.col("_sb"), F.col("_ia")),
              F.struct(F.lit(2).alias("score"), F.lit("initials").alias("rule")))
        .otherwise(F.struct(F.lit(1).alias("score"), F.lit("none").alias("rule")))
    )
    return staged.withColumn(out, score).drop("_ca", "_cb", "_da", "_db", "_ia", "_ib", "_sa", "_sb")


# --------------------------------------------------------------------------- search


def index_for_search(index: DataFrame | search.StoredIndex) -> DataFrame | search.StoredIndex:
    """(id, name, vec) rows of an (id, name, embedding) index; a stored index is ready as it is."""
    if isinstance(index, search.StoredIndex):
        return index
    return index.select("id", "name", F.col("embedding").alias("vec"))


def name_hits(names: DataFrame, index: DataFrame | search.StoredIndex, k: int = 5, approx: bool = False) -> DataFrame:
    """Top-k index rows per distinct normalised name in ``names.name_norm``.

    Returns (name_norm, rank, id, name, similarity).
    """
    distinct = names.select("name_norm").where(F.col("name_norm").isNotNull()).distinct()
    embedder = index.embedder if isinstance(index, search.StoredIndex) else vectors.TRIGRAMS
    queries = embedder.add(distinct.withColumnRenamed("name_norm", "name")).select(
        F.col("name").alias("qid"), F.col("embedding").alias("vec"))
    if approx and isinstance(index, search.StoredIndex):
        hits = search.knn_probed(queries, index, k=k, payload=["name"], probes=8)
    elif approx:
        hits = vectors.knn_ivf(queries, index_for_search(index), k=k, payload=["name"], nprobe=8)
    else:
        hits = search.knn_exact(queries, index_for_search(index), k=k, payload=["name"])
    return hits.withColumnRenamed("qid", "name_norm")


def knn_join(masters: DataFrame, index: DataFrame | search.StoredIndex, key: str = "master_id", text: str = "master_entity",
             k: int = 5, approx: bool = False) -> DataFrame:
    """(key, rank, id, name, similarity) for every request row with a usable name."""
    req = masters.select(key, normalise_name(text).alias("name_norm"))
    hits = name_hits(req, index, k, approx)
    return req.join(hits, "name_norm", "inner").select(key, "rank", "id", "name", "similarity")


def scored_hits(hits: DataFrame) -> DataFrame:
    """Hits per normalised name with their rule score against it."""
    staged = score_pairs(hits.withColumn("_other", normalise_name("name")), "name_norm", "_other", "_s")
    return staged.select(
        "name_norm", "rank", "id", "name", "similarity", F.col("_s.score").alias("score"), F.col("_s.rule").alias("rule")
    )


def close_names(index: search.StoredIndex, k: int = 5) -> DataFrame:
    """(id, other_id, score): each row of the index with the ``k`` others nearest to it and their rule score.

    Rows of one normalised name have the same vector, so each name is searched and scored once. One hit more than
    ``k`` is enough for all of its rows, as a row only leaves out itself.
    """
    rows = index.rows.select("id", normalise_name("name").alias("name_norm"))
    hits = scored_hits(name_hits(rows, index, k + 1))
    lists = hits.groupBy("name_norm").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("hits"))
    others = F.slice(F.filter("hits", lambda h: h["id"] != F.col("id")), 1, k)
    return rows.join(lists, "name_norm").select("id", F.explode(others).alias("hit")).select(
        "id", F.col("hit.id").alias("other_id"), F.col("hit.score").alias("score"))


def verdict_per_name(scored: DataFrame) -> DataFrame:
    """Per normalised name: ordered candidate names and ids, and the winning candidate."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "name", "id")))
    best = F.max_by(F.struct("name", "id", "score", "rule", "rank"), F.struct("score", -F.col("rank")))
    return scored.groupBy("name_norm").agg(
        F.transform(ordered, lambda x: x["name"]).alias("candidates"),
        F.transform(ordered, lambda x: x["id"]).alias("candidate_ids"),
        best.alias("w"),
    )


def _result(best_match: Column, score: Column, justification: Column) -> Column:
    return F.struct(best_match.cast("string").alias("best_match"), score.cast("int").alias("score"),
                    justification.cast("string").alias("justification"))


def no_candidates_result() -> Column:
    return _result(F.lit(NO_CANDIDATES), F.lit(0), F.lit(NO_CANDIDATES_REASON))


def resolve(masters: DataFrame, index: DataFrame | search.StoredIndex, key: str = "master_id", text: str = "master_entity",
            k: int = 5, approx: bool = False) -> DataFrame:
    """One row per request: candidates in rank order, the winning entity id and the verdict.

    Names without hits get an empty list and 'no_candidates' without being
    adjudicated; otherwise the best rule score wins (ties to the better rank),
    and score 1 means 'no_matching'.
    """
    req = masters.select(key, text, normalise_name(text).alias("name_norm"))
    per_name = verdict_per_name(scored_hits(name_hits(req, index, k, approx)))
    j = req.join(per_name, "name_norm", "left")
    has = F.col("candidates").isNotNull()
    won = F.col("w.score") > 1
    result = F.when(~has, no_candidates_result()).otherwise(
        _result(F.when(won, F.col("w.name")).otherwise(F.lit(NO_MATCHING)), F.col("w.score"), F.col("w.rule"))
    )
    return j.select(
        key, text,
        F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"),
        result.alias("resolution_result"),
        F.when(has & won, F.col("w.id")).alias("entity_id"),
    )


def with_candidates(masters: DataFrame, index: DataFrame | search.StoredIndex, key: str = "master_id", text: str = "master_entity",
                    k: int = 5) -> DataFrame:
    """Every request with its candidate names in rank order, an empty list where search finds none."""
    req = masters.select(key, text, normalise_name(text).alias("name_norm"))
    lists = candidate_lists(name_hits(req, index, k), "name_norm")
    return req.join(lists, "name_norm", "left").select(
        key, text, F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"))


def candidate_lists(hits: DataFrame, key: str = "master_id") -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("rank", "name")))
    return hits.groupBy(key).agg(F.transform(ordered, lambda x: x["name"]).alias("candidates")).withColumn(
        "n", F.size("candidates")
    )


def candidate_pair_scores(masters: DataFrame, hits: DataFrame, key: str = "master_id",
                          text: str = "master_entity") -> DataFrame:
    j = hits.join(masters.select(key, text), key, "inner").select(
        key, "rank", "id", normalise_name(text).alias("_a"), normalise_name("name").alias("_b"))
    return score_pairs(j, "_a", "_b").select(key, "rank", "id", F.col("s.score").alias("score"),
                                             F.col("s.rule").alias("rule"))


def resolve_from_replies(requests: DataFrame, match_replies: DataFrame, key: str = "master_id") -> DataFrame:
    """The latest recorded model verdict for each request, checked against its ``candidates``; an earlier verdict is replaced."""
    latest = match_replies.groupBy(key).agg(
        F.max_by(F.struct("reply", "error"), F.struct("replied_at", "reply_id")).alias("r")
    ).select(key, R.verdict("r.reply", "r.error").alias("_verdict"))  # read once per reply, before the join
    j = requests.join(latest, key, "left")
    v = F.col("_verdict")
    has_reply = v.isNotNull()
    valid = has_reply & v["is_valid"]
    in_list = (v["best_match"] == NO_MATCHING) | F.array_contains("candidates", v["best_match"])
    no_cands = F.size("candidates") == 0
    result = (
        F.when(no_cands, no_candidates_result())
        .when(~has_reply, _result(F.lit("error"), F.lit(0), F.lit("Error occurred: no model reply recorded")))
        .when(~valid, _result(v["best_match"], v["score"], v["justification"]))
        .when(~in_list, _result(F.lit("error"), F.lit(0),
                                F.lit("Error occurred: best_match is not one of the candidates")))
        .otherwise(_result(v["best_match"], v["score"], v["justification"]))
    )
    return j.select(*[c for c in requests.columns if c not in ("resolution_result", "entity_id")], result.alias("resolution_result"))


def outcome_summary(resolved: DataFrame) -> DataFrame:
    """Rows and share per outcome (matched or a sentinel) and score."""
    best = F.col("resolution_result.best_match")
    outcome = F.when(best.isin(NO_CANDIDATES, NO_MATCHING, "error"), best).otherwise(F.lit("matched"))
    counts = resolved.groupBy(outcome.alias("outcome"), F.col("resolution_result.score").alias("score")).agg(
        F.count(F.lit(1)).alias("names")
    )
    total = F.sum("names").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("names") / total).cast("double"))


def resolve_names(names: DataFrame, index: DataFrame, text: str = "master_entity", k: int = 5) -> DataFrame:
    """(text, entity_id, best_match, score) once per distinct value of ``text``, NULL included."""
    distinct = names.select(F.col(text).alias("_key"), text).distinct()
    return resolve(distinct, index, key="_key", text=text, k=k).select(
        text, "entity_id", F.col("resolution_result.best_match").alias("best_match"), F.col("resolution_result.score").alias("score"))


def drift(masters: DataFrame, old_index: DataFrame, new_index: DataFrame | search.StoredIndex, k: int = 5) -> DataFrame:
    """Each master name's outcome over two states of the index, and whether the entity it resolves to changed."""
    runs = masters.select("master_id", "master_entity")
    for run, ix in (("old", old_index), ("new", new_index)):
        found = resolve_names(masters, ix, k=k).select(
            F.col("master_entity").alias("_name"), F.col("entity_id").alias(f"{run}_entity_id"),
            F.col("best_match").alias(f"{run}_match"), F.col("score").alias(f"{run}_score"))
        runs = runs.join(found, F.col("master_entity").eqNullSafe(F.col("_name"))).drop("_name")
    return runs.select(
        "master_id", "master_entity", "old_entity_id", "new_entity_id", "old_match", "new_match", "old_score", "new_score",
        (~F.col("old_entity_id").eqNullSafe(F.col("new_entity_id"))).alias("changed"))


def accuracy(registry: DataFrame, entities: DataFrame, index: DataFrame | search.StoredIndex, k: int = 5) -> DataFrame:
    """Records per outcome and score when a register's legal names are resolved and its own links are the truth.

    ``right`` finds the registered record, ``twin`` another one of the same normalised name, ``wrong``
    any other; ``missed`` finds none where there is one, ``false_link`` one where there is none, and
    ``unlinked`` rightly none. ``share`` is the part of all records with that score.
    """
    found = resolve_names(registry, index, "legal_name", k).select(F.col("legal_name").alias("_name"), F.col("entity_id").alias("found"), "score")
    pairs = registry.select("legal_name", "entity_id").join(found, F.col("legal_name").eqNullSafe(F.col("_name"))).groupBy(
        "entity_id", "found", "score").agg(F.count(F.lit(1)).alias("records"))
    names = entities.groupBy("id").agg(F.min(normalise_name("name")).alias("norm"))
    named = pairs.join(names.toDF("entity_id", "true_norm"), "entity_id", "left").join(names.toDF("found", "found_norm"), "found", "left")
    outcome = (
        F.when(F.col("entity_id").isNull() & F.col("found").isNull(), "unlinked")
        .when(F.col("entity_id").isNull(), "false_link").when(F.col("found").isNull(), "missed")
        .when(F.col("entity_id") == F.col("found"), "right")
        .when(F.col("true_norm") == F.col("found_norm"), "twin").otherwise("wrong"))
    counts = named.groupBy(outcome.alias("outcome"), "score").agg(F.sum("records").alias("records"))
    return counts.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("score")))


def member_names(exposures: DataFrame) -> DataFrame:
    """Per member_lei: the name on its lowest position_id among rows with a name."""
    return exposures.groupBy("member_lei").agg(
        F.min_by("member_name", F.when(F.col("member_name").isNotNull(), F.col("position_id"))).alias("member_name")
    )


def verdict_parse(match_replies: DataFrame) -> DataFrame:
    v = R.verdict(F.col("reply"), F.col("error"))
    return match_replies.select(
        "reply_id", "master_id", v["best_match"].alias("best_match"), v["score"].alias("score"),
        v["justification"].alias("justification"), v["is_valid"].alias("is_valid"),
    )
