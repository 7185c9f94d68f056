"""What became of the questions that users asked: how each was answered, and which are asked again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.text import terms
from runlens.operators.components import smallest_reachable
from runlens.operators.service_log import last_user_message
from runlens.sources.tables import distinct_requests

FINAL_REASONS = ["stop", "end_turn"]


def logged_answers(log: DataFrame, rounds: DataFrame, results: DataFrame, most_rounds: int = 6) -> DataFrame:
    """Follow each request through the model's logged rounds to its answer, or to the reason why it has none.

    A round that calls tools, or that was rate-limited (no finish reason), leads to the next one. The
    first other round ends the request, and so does round ``most_rounds``; later rounds don't count.
    ``outcome`` is one of

    - ``answered``: the model finished with a text
    - ``empty``: it finished without one
    - ``cut_short``: it stopped for another reason, such as length
    - ``unfinished``: no round ended the request
    - ``no_reply``: the request has no rounds
    - ``no_question``: there was nothing to answer

    ``tool_calls`` and ``failed_calls`` count the calls of the rounds that count; a call without a status failed.
    """
    rounds = rounds.select("round_id", "request_id", "round", "finish_reason", "content").distinct().where(F.col("round") <= most_rounds)
    ends = F.col("finish_reason").isNotNull() & (F.col("finish_reason") != "tool_calls")
    states = rounds.groupBy("request_id").agg(
        F.max("round").alias("last"), F.min(F.when(ends, F.struct("round", "round_id", "finish_reason", "content"))).alias("end")
    ).withColumn("rounds", F.coalesce("end.round", "last"))
    calls = results.join(rounds.select("round_id", "request_id", "round"), "round_id").groupBy("request_id", "round").agg(
        F.count("*").alias("tool_calls"), F.count_if(~F.col("status").eqNullSafe("ok")).alias("failed_calls")
    )
    calls = calls.join(states.select("request_id", "rounds"), "request_id").where("round <= rounds")
    calls = calls.groupBy("request_id").agg(F.sum("tool_calls").alias("tool_calls"), F.sum("failed_calls").alias("failed_calls"))
    final = F.col("end.finish_reason").isin(FINAL_REASONS)
    outcome = (
        F.when(~F.col("has_question"), "no_question").when(F.col("rounds").isNull(), "no_reply").when(F.col("end").isNull(), "unfinished")
        .when(~final, "cut_short").when(F.coalesce("end.content", F.lit("")) == "", "empty").otherwise("answered")
    )
    found = last_user_message(log).join(states, "request_id", "left").join(calls, "request_id", "left").withColumn("outcome", outcome)
    return found.select(
        "request_id", "question", "outcome", F.when(F.col("outcome") == "answered", F.col("end.content")).alias("answer"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rounds", "tool_calls", "failed_calls")),
    )


def alike_links(sets: DataFrame, most_terms: int = 15) -> DataFrame:
    """Links (a, b) that connect all sets of terms which share at least 4/5 of the terms that either has.

    ``sets`` has ``id`` and ``terms``, distinct sets. Two sets with c terms in common are alike if their
    sizes add up to at most 9/4 c. So each set is filed under every part of it that it could share with
    one alike. Whatever is alike through a part is also alike to the smallest set filed there, and a
    link to that one is enough: the links grow with the sets, not with the pairs.

    Sets of more than ``most_terms`` terms have too many parts. They meet the others by their rarest terms, of
    which two alike sets must share one, and are compared.
    """
    # A few sets have many parts, so they are dealt over all tasks first.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = sets.select("id", "terms", F.size("terms").alias("n")).repartition(tasks, "id")
    # A part's key is the exclusive or of its terms' hashes, so a term is taken out by adding it again.
    hashes = F.transform("terms", lambda t: F.struct(F.xxhash64(t).alias("x"), F.xxhash64(t, F.lit("second")).alias("y")))
    key = F.aggregate("hashes", F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y")),
                      lambda k, h: F.struct(k["x"].bitwiseXOR(h["x"]).alias("x"), k["y"].bitwiseXOR(h["y"]).alias("y")))
    part = sized.where(F.col("n") <= most_terms).select("id", "n", hashes.alias("hashes")).select("id", "n", "hashes", key.alias("key"), F.lit(0).alias("at"), F.col("n").alias("c"))
    parts = part.select("id", "n", "c", "key")
    for _ in range(most_terms // 5):
        part = part.where("5 * (c - 1) >= 4 * n and at < n").withColumn("at", F.explode(F.sequence(F.col("at") + 1, F.col("n"))))
        out = F.element_at("hashes", F.col("at"))
        part = part.withColumns({"key": F.struct(F.col("key.x").bitwiseXOR(out["x"]).alias("x"), F.col("key.y").bitwiseXOR(out["y"]).alias("y")), "c": F.col("c") - 1})
        parts = parts.union(part.select("id", "n", "c", "key"))
    smallest = parts.groupBy("key", "c").agg(F.min(F.struct("n", "id")).alias("least"), F.count("*").alias("filed")).where("filed > 1")
    links = parts.join(smallest, ["key", "c"]).where("id != least.id and 4 * (n + least.n) <= 9 * c").select(F.col("id").alias("a"), F.col("least.id").alias("b"))

    words = sized.where(5 * F.col("n") > 4 * most_terms).select("id", "n", F.explode("terms").alias("term"))
    rarest = Window.partitionBy("id").orderBy("count", "term")
    words = words.join(words.groupBy("term").count(), "term").withColumn("place", F.row_number().over(rarest)).where("place <= n - ceil(4 * n / 5) + 1")
    one, two = words.select("term", F.col("id").alias("a"), F.col("n").alias("n_a")), words.select("term", F.col("id").alias("b"), F.col("n").alias("n_b"))
    near = one.where(F.col("n_a") > most_terms).join(two, "term").where("a != b and n_b <= n_a and 5 * n_b >= 4 * n_a").select("a", "b").distinct()
    near = near.join(sets.select(F.col("id").alias("a"), F.col("terms").alias("terms_a")), "a").join(sets.select(F.col("id").alias("b"), F.col("terms").alias("terms_b")), "b")
    alike = 5 * F.size(F.array_intersect("terms_a", "terms_b")) >= 4 * F.size(F.array_union("terms_a", "terms_b"))
    return links.union(near.where(alike).select("a", "b")).distinct()


def frequent_questions(log: DataFrame, answers: DataFrame) -> DataFrame:
    """Groups of questions with much the same words: how often each was asked, and how often in vain.

    Case, punctuation, order and repeats of words don't matter. ``answers`` has the ``question`` and
    ``outcome`` of every request. A group is named by its first request.
    """
    asked = answers.select("request_id", "question", "outcome", F.array_sort(F.array_distinct(terms(F.col("question")))).alias("terms")).where(F.size("terms") > 0)
    asked = asked.join(distinct_requests(log, "timestamp"), "request_id")
    sets = asked.groupBy("terms").agg(
        F.min("request_id").alias("id"), F.count("*").alias("requests"), F.count_if(F.col("outcome") != "answered").alias("unanswered"), F.max("timestamp").alias("last_asked_at")
    )
    groups = smallest_reachable(alike_links(sets.select("id", "terms"))).withColumnRenamed("node", "id")
    totals = sets.join(groups, "id", "left").groupBy(F.coalesce("component", "id").alias("group_id")).agg(
        F.sum("requests").alias("requests"), F.sum("unanswered").alias("unanswered"), F.max("last_asked_at").alias("last_asked_at")
    )
    named = totals.join(asked.select(F.col("request_id").alias("group_id"), "question"), "group_id")
    return named.select("group_id", "question", "requests", "unanswered", "last_asked_at")
