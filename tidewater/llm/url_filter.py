"""URL filter: a blocked Bloom filter in front of an exact hash join.

The list holds rules for whole hosts and path prefixes, and single URLs in
canonical form.  A page is looked up under every name by which the list could
know it.  Names that the Bloom filter has certainly never seen are dropped in
the scan; the few that remain are joined with the list itself, which removes
the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import bloom
from tidewater.sources.tables import write_and_read

#: Query parameters that do not change what a URL shows.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)="


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for URLs that show the same page: no scheme, ``www.``, default port, fragment,
    trailing slash or tracking parameters, and the other parameters in order.  Null without ``://``."""
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit(""))
    return F.when(F.locate("://", url) > 0, F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), tail))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, *, url: str = "url") -> DataFrame:
    """``pages`` with ``_host``, ``_path``, ``_rule``, ``_verdict`` and ``_listed``.

    ``rules(host, path, verdict)`` fit a host with all its subdomains and every
    path that starts with theirs; the longest fitting rule wins, and of equally
    long ones the one with the longer host.  Where no rule fits, a URL that is
    ``listed(url)`` in any spelling is blocked and all others are allowed.  Null
    URLs and URLs without ``://`` fit nothing and are allowed.  Repeated rows of
    either list count once; empty lists allow everything.  Columns of ``pages``
    named like the added ones are replaced, all others pass through.
    """
    names_kept = pages.columns
    # A page travels as one value, so its columns can't clash with those of the work.
    pages = pages.select(F.struct("*").alias("page"), F.col(url).alias("_address"))
    url = "_address"
    known = (rules.select(F.concat(F.lit("rule "), "host", "path").alias("name"), F.concat("host", "path").alias("rule"),
                          "verdict", F.length("host").alias("host_length"), F.length("path").alias("path_length"))
             .unionByName(listed.select(F.concat(F.lit("url "), canonical(F.col("url"))).alias("name"), F.lit(None).cast("string").alias("rule"),
                                        F.lit("block").alias("verdict"), F.lit(0).alias("host_length"), F.lit(0).alias("path_length")))
             .where("name is not null").dropDuplicates(["name"]))
    known = write_and_read(pages.sparkSession, known, "url-list")
    filter_ = bloom.build(known.select(F.xxhash64("name").alias("h")), "h")
    # Rules are looked up once for each length of path that the list has.
    lengths = known.where("rule is not null").agg(F.sort_array(F.collect_set("path_length")).alias("lengths"))
    labels = F.split("_host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter("_lengths", lambda n: n <= F.length("_path"))
    names = F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.concat(F.lit("rule "), h, F.substring(F.col("_path"), F.lit(1), n)))))
    names = F.array_append(names, F.coalesce(F.concat(F.lit("url "), canonical(F.col(url))), F.lit("")))
    looked = pages.withColumns({"_host": F.coalesce(host_of(F.col(url)), F.lit("")), "_path": F.coalesce(path_of(F.col(url)), F.lit(""))})
    possible = (looked.withColumn("_lengths", lengths.scalar()).select(F.col(url).alias("_url"), F.explode(names).alias("name"))
                .where(bloom.might_contain(filter_, F.xxhash64("name"))).distinct())
    longest = F.struct((F.col("host_length") + F.col("path_length")).alias("length"), "host_length")
    hits = (possible.join(known, "name").groupBy("_url")
            .agg(F.max_by(F.struct("rule", "verdict"), longest).alias("hit"),
                 F.bool_or(F.col("rule").isNull()).alias("_listed")))
    added = {"_host": F.col("_host"), "_path": F.col("_path"), "_rule": F.col("hit.rule"),
             "_verdict": F.coalesce("hit.verdict", F.lit("allow")), "_listed": F.coalesce("_listed", F.lit(False))}
    return looked.join(hits, looked[url] == hits["_url"], "left").select(
        *[F.col("page").getField(c).alias(c) for c in names_kept if c not in added], *[value.alias(name) for name, value in added.items()])
