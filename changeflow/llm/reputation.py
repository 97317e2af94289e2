"""Host reputation from labelled pages, shared between related hosts by empirical Bayes.

Outcomes of a host's pages are binomial around a quality of its own, drawn from a beta distribution
around that of its registered domain, which in turn is drawn around that of its public suffix.  How far
children stray from their parents is estimated from all hosts and domains at once.  A host with many
labelled pages is judged by them; one with few or none by its domain and suffix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import saved

#: Public suffixes of two labels; any other suffix is the last label.
DOUBLE_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_domain(hosts: DataFrame) -> DataFrame:
    """Add the public suffix and the registered domain of ``host``; an address of digits is its own domain."""
    name = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), ":[0-9]*$", "")
    labels = F.split(name, r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    suffix = F.when(name.rlike(r"^[0-9.]*$"), "").when(two.isin(*DOUBLE_SUFFIXES), two).otherwise(F.element_at(labels, -1))
    kept = F.size(F.split("suffix", r"\.")) + 1
    domain = F.when(F.col("suffix") == "", name).otherwise(F.array_join(F.slice(labels, F.greatest(F.size(labels) - kept + 1, F.lit(1)), kept), "."))
    return hosts.withColumn("suffix", suffix).withColumn("domain", domain)


def _strength(children: DataFrame) -> float:
    """How many outcomes a parent's quality counts for, by moments of ``good`` of ``n`` around ``prior``."""
    spread = F.col("prior") * (1 - F.col("prior"))
    apart = F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2)
    row = children.where("n > 0").agg(F.sum(apart - spread).alias("a"), F.sum(spread * (F.col("n") - 1)).alias("b")).first()
    share = min(0.9, max(0.001, row["a"] / row["b"])) if row["b"] else 0.1
    return 1 / share - 1


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Posterior quality of every host in ``outcomes`` (``host``, ``good``: 1, 0 or null where unlabelled).

    ``bound`` lies ``deviations`` posterior standard deviations below the mean.  Outcomes are summed for each host
    before anything is shuffled, so a host may hold any share of the pages.  Null hosts are left out.
    """
    hosts = outcomes.where("host IS NOT NULL").groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    hosts = saved(with_domain(hosts), "hosts")  # the levels below read it several times
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    level, parent = suffixes.withColumn("prior", F.lit(((total["good"] or 0) + 1) / ((total["n"] or 0) + 2))), None
    for children, key in ((domains, "suffix"), (hosts, "domain"), (None, None)):
        strength = _strength(level)
        level = level.withColumn("alpha", F.col("good") + strength * F.col("prior")).withColumn("beta", F.col("n") - F.col("good") + strength * (1 - F.col("prior")))
        level = level.withColumn("quality", F.col("alpha") / (F.col("alpha") + F.col("beta")))
        if children is not None:
            level = children.join(level.select(key, F.col("quality").alias("prior")), key)
    deviation = F.sqrt(F.col("quality") * (1 - F.col("quality")) / (F.col("alpha") + F.col("beta") + 1))
    return level.select("host", "domain", "suffix", F.col("n").alias("n_labelled"), "quality", (F.col("quality") - deviations * deviation).alias("bound"))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (a host and the beginning of a path, like ``example.net/en/``) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, begin = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + begin)
        found = F.when(fits, rule).otherwise(found)
    return found


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], least: float = 0.5) -> DataFrame:
    """Allow or block every page by the longest rule that fits its url, else by its host's reputation.

    ``pages`` has ``page_id``, ``url`` and ``good`` (1, 0 or null where unlabelled); other columns are left out.  Hosts
    whose posterior ``bound`` is under ``least`` are blocked.  A null url, or one without ``://``, has an empty host
    and path; such pages are judged together.  Each row gets its own row back.
    """
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "good")
    known = host_reputation(pages.select("host", "good")).select("host", "quality", "bound")
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    verdict = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull(), "block")
    verdict = verdict.otherwise(F.when(F.col("bound") >= least, "allow").otherwise("block"))
    judged = pages.drop("good").withColumn("rule", rule).join(known, "host", "left")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "quality", "bound")


def readable(html: Column, least_words: int = 50) -> Column:
    """1 if a page has that many words outside its tags, scripts and navigation, else 0; null stays null."""
    text = F.regexp_replace(html, r"(?is)<(script|style|nav|header|footer|aside)\b.*?</\1>|<[^>]*>", " ")
    return (F.size(F.split(F.trim(text), r"\s+")) >= least_words).cast("int")
