"""URL filtering: host and path rules first, then a list of blocked URLs.

A rule names a host and the start of a path; it fits that host with all its subdomains, and the
longest rule that fits decides. URLs that no rule fits are looked up in a list of canonical URLs.
The list may be far larger than memory: a blocked Bloom filter lets only possible hits through,
and an exact join on the canonical URL removes the false ones, so only few rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import blocked_bloom
from ledgerloom.session import materialize, run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """The form in which URLs are listed: no scheme, query, fragment, ``www.`` or closing slash."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    fits = [F.when(
        F.endswith(F.concat(F.lit("."), host), F.lit("." + r.host)) & F.startswith(path, F.lit(r.path)),
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
    ) for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict on each page's url: page_id, host, path, rule, verdict (allow or block), listed.

    ``blocked`` has a column url; its entries may repeat and need not be canonical. A URL is
    blocked by the list if its canonical form is on it. A null url or one without ``://`` has an
    empty host and path, fits no rule and is never listed, so it is allowed. Repeated pages are
    judged once each.
    """
    folder = run_folder(pages.sparkSession, "url-filter")
    entries = blocked.select(canonical(host_of("url"), path_of("url")).alias("listed_url")).where("listed_url != ''").distinct()
    entries = materialize(entries, folder, "listed")
    bloom = blocked_bloom.build(entries.select(F.xxhash64("listed_url").alias("code")), "code", folder)

    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    ruled = parts.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"), canonical(F.col("host"), F.col("path")).alias("canonical"))
    asked = F.col("fit").isNull() & bloom.may_hold(F.xxhash64("canonical"))
    possible = F.when(asked, F.col("canonical"))
    marked = materialize(ruled.select("page_id", "host", "path", "fit", possible.alias("possible")), folder, "marked")
    passed = marked.where("possible is null").select("*", F.lit(False).alias("listed"))
    hits = marked.where("possible is not null").join(
        entries.select("listed_url", F.lit(True).alias("hit")), F.col("possible") == F.col("listed_url"), "left"
    ).select(*marked.columns, F.col("hit").isNotNull().alias("listed"))
    return passed.unionByName(hits).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
