"""What resembles what: repositories liked by the same people, issues that say the same.

Both compare only things that share something, a stargazer or a rare word, and
both are exact: nobody is left out for starring too much, and no repository
for having too many issues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.silver import activity, silver
from tidewater.plans.repos import issue_state_parts, issue_state_view
from tidewater.sources.tables import bronze_snapshot, write_and_read

#: A word of a title: letters, marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def shared_stargazers(stars: DataFrame, part: int = 1000) -> DataFrame:
    """Pairs of repositories (``a`` < ``b``) with the number of users who starred both, if two or more.

    ``stars``: distinct ``user_id`` and ``repo_id``.  The repositories of a very
    active user are dealt into parts of about ``part``, and each two parts meet in
    a group of their own.  So no task pairs up all that one user starred, and
    pairs are counted where they arise, before they are shuffled.
    """
    parts = F.ceil(F.col("starred") / part)
    several = stars.groupBy("user_id").agg(F.count(F.lit(1)).alias("starred")).where("starred > 1")
    dealt = stars.join(several, "user_id").select("user_id", "repo_id", parts.alias("parts"),
                                                  F.pmod(F.xxhash64("repo_id"), parts).alias("own"))
    lower = dealt.select("user_id", F.col("repo_id").alias("one"), F.col("own").alias("low"),
                         F.explode(F.sequence("own", F.col("parts") - 1)).alias("high"))
    upper = dealt.select("user_id", F.col("repo_id").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("low"),
                         F.col("own").alias("high"))
    met = lower.join(upper, ["user_id", "low", "high"]).where("low < high OR one < other")
    return met.groupBy(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).agg(
        F.count(F.lit(1)).alias("shared")).where("shared > 1")


def similar_repos_by_stargazers(watch: DataFrame, k: int = 10, part: int = 1000) -> DataFrame:
    """For each repository, the ``k`` others most liked by the same people.

    Similarity is the share of people who starred both among those who starred
    either.  Ties go to the smaller repository id.
    """
    stars = watch.where("repo_id IS NOT NULL AND user_id IS NOT NULL").select("repo_id", "user_id").distinct()
    liked = stars.groupBy("repo_id").agg(F.count(F.lit(1)).alias("people"))
    either = F.col("people_a") + F.col("people_b") - F.col("shared")
    pairs = (shared_stargazers(stars, part)
             .join(liked.toDF("a", "people_a"), "a").join(liked.toDF("b", "people_b"), "b")
             .withColumn("similarity", F.col("shared") / either))
    sides = F.array(*[F.struct(F.col(x).alias("repo_id"), F.col(y).alias("similar_repo_id")) for x, y in ("ab", "ba")])
    best = Window.partitionBy("repo_id").orderBy(F.desc("similarity"), "similar_repo_id")
    return (pairs.select(F.inline(sides), "shared", "similarity").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("repo_id", "rank", "similar_repo_id", "shared", "similarity"))


def title_words(title: Column) -> Column:
    """The distinct lower-cased words of a title, in order of the alphabet."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(WORD), 0)))


def duplicate_issue_candidates(issues: DataFrame, least: tuple[int, int] = (3, 5)) -> DataFrame:
    """For each open issue, the most similar one opened before it in its repository.

    ``issues``: current states with ``issue_id``, ``repo_id``, ``title``, ``state``
    and ``opened_time``.  Similarity is the share of common words among the words
    of both titles, at least ``least`` (a fraction).  Ties go to the issue opened first.

    Issues with the same words count as one title.  All but its first issue are
    duplicates of the first, so only first issues are compared with other titles,
    and there with first issues only.  Two titles can only be similar enough if
    they share one of their rarest words, which is where they meet.
    """
    over, under = least
    known = (issues.where("repo_id IS NOT NULL AND title IS NOT NULL AND opened_time IS NOT NULL")
             .select("issue_id", "repo_id", "state", "opened_time", title_words(F.col("title")).alias("words")).where("size(words) > 0"))
    titles = known.groupBy("repo_id", "words").agg(F.min(F.struct("opened_time", "issue_id", "state")).alias("first"))
    titles = write_and_read(issues.sparkSession, titles, "issue-titles")
    repeated = (known.where("state = 'open'").join(titles, ["repo_id", "words"]).where("issue_id <> first.issue_id")
                .select("issue_id", "repo_id", F.col("first.issue_id").alias("duplicate_of"), F.lit(1.0).alias("similarity")))

    word = titles.select("repo_id", "first", F.explode("words").alias("word"))
    use = word.groupBy("repo_id", "word").agg(F.count(F.lit(1)).alias("uses"))
    n = F.size("by_use")
    # Similar titles have at least this many words in common, so they can't differ in all of the others and one more.
    rare = F.slice("by_use.word", 1, n - F.ceil(n * over / under).cast("int") + 1)
    meeting = (word.join(use, ["repo_id", "word"]).groupBy("repo_id", "first")
               .agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("by_use"))
               .select("repo_id", "first", F.col("by_use.word").alias("words"), F.explode(rare).alias("rare")))
    later = meeting.where("first.state = 'open'")
    earlier = meeting.select("repo_id", "rare", F.col("first").alias("before"), F.col("words").alias("others"))
    common = F.size(F.array_intersect("words", "others"))
    both = F.size("words") + F.size("others") - F.col("common")
    found = (later.join(earlier, ["repo_id", "rare"]).where("before < first").withColumn("common", common)
             .where(F.col("common") * under >= both * over).withColumn("similarity", F.col("common") / both)
             .groupBy(F.col("first.issue_id").alias("issue_id"), "repo_id")
             .agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "before")).alias("best")))
    return repeated.unionByName(found.select("issue_id", "repo_id", F.col("best.before.issue_id").alias("duplicate_of"),
                                             (-F.col("best.unlike")).alias("similarity")))


def run_similar_repos_by_stargazers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_repos_by_stargazers(silver(bronze_snapshot(spark, tables_dir), "watch"))


def run_duplicate_issue_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = activity(bronze_snapshot(spark, tables_dir), ["issues"], ["action", "issue_id", "title"])
    return duplicate_issue_candidates(issue_state_view(issue_state_parts(events)))
