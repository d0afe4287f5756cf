"""URL rules with redirect equivalence: aliases of a blocked page are blocked too, unless one is allowed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.components import component_roots

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ATTRIBUTE = r"""\s*=\s*["']?([^"'\s>]+)"""


class UrlRule(NamedTuple):
    """Fits ``host`` and all its subdomains where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    out = None
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        value = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def plain_url(url: Column) -> Column:
    """The address that a site's usual redirects lead to: http, no ``www.`` or ``m.``, no fragment or ``ref`` parameter."""
    bare = F.regexp_replace(F.regexp_replace(url, r"#[\s\S]*$", ""), r"(?<=[?&])ref=[^&]*&?|(?<=.)[?&]ref=[^&]*$", "")
    return F.concat(F.lit("http://"), F.regexp_replace(host_of(bare), r"^(www|m)\.", ""), F.regexp_extract(bare, r"://[^/?#]*([\s\S]*)", 1))


def _without_dots(path: Column) -> Column:
    """``path``, which starts with a slash, with its ``.`` and ``..`` steps taken; none leads above the root."""
    steps = F.split(F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    walk = lambda done, step: (F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                               .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    walked = F.concat(F.lit("/"), F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/"))
    return F.when(path.rlike(r"/\.\.?(/|$)"), walked).otherwise(path)


def _absolute(link: Column, url: Column) -> Column:
    """``link`` on the page ``url`` as a full address; empty links, mere fragments and schemes without ``://`` give null."""
    site, path = F.regexp_extract(url, r"^([^/?#]*://[^/?#]*)", 1), F.regexp_extract(link, r"^[^?#]*", 0)
    folder = F.when(path.startswith("/"), "").otherwise(F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"^/([\s\S]*/)?", 1)))
    return (F.when(link.rlike("^[A-Za-z]+://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when((link == "") | link.startswith("#") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(link.startswith("?"), F.concat(site, path_of(url), link))
            .otherwise(F.concat(site, _without_dots(F.concat(folder, path)), F.regexp_extract(link, r"[?#][\s\S]*$", 0))))


def alias_links(pages: DataFrame) -> DataFrame:
    """(src, dst) addresses that denote one page: canonical links, page redirects and a site's usual redirects."""
    tag = lambda pattern: F.regexp_extract("html", pattern, 0)
    canonical = F.regexp_extract(tag(r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""), r"(?i)\bhref" + ATTRIBUTE, 1)
    refresh = F.regexp_extract(tag(r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""), r"(?i)\burl" + ATTRIBUTE, 1)
    base = F.regexp_extract(tag(r"(?i)<base\b[^>]*\bhref\b[^>]*>"), r"(?i)\bhref" + ATTRIBUTE, 1)
    url = F.col("url")
    links = (F.struct(F.replace(link, F.lit("&amp;"), F.lit("&")).alias("link"), F.when(link != "", base).alias("base")) for link in (canonical, refresh))
    usual = F.struct(plain_url(url).alias("link"), F.lit("").alias("base"))
    found = pages.where(F.contains(url, F.lit("://"))).select("url", F.explode(F.array(usual, *links)).alias("to"))
    dst = _absolute(F.col("to.link"), F.coalesce(_absolute(F.col("to.base"), url), url))
    near = found.select(F.col("url").alias("src"), dst.alias("dst"))
    far = near.where("dst IS NOT NULL")
    return far.unionByName(far.select(F.col("dst").alias("src"), plain_url(F.col("dst")).alias("dst"))).where("src != dst").distinct()


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, source) for every row of ``pages`` (page_id, url, html).

    A page's own rule decides (source ``rule``).  Other pages take the verdict of their aliases, found
    as connected components over redirect and canonical links: allow if a rule allows any alias, else
    block if one blocks any (source ``alias``), else allow (source ``default``).  Addresses that are
    linked but not among the pages count as aliases.  A null url, or one without ``://``, has no host,
    path, rule or alias and is allowed.  Repeated urls get equal verdicts; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    roots = component_roots(alias_links(pages))
    ruled = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    groups = roots.withColumn("ruled", ruled).groupBy("root").agg(
        F.when(F.max(F.col("ruled") == ALLOW), ALLOW).when(F.max(F.col("ruled") == BLOCK), BLOCK).alias("shared"))
    aliases = roots.join(groups.where("shared IS NOT NULL"), "root").select("node", "shared")
    own = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    own = own.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    # Pages that need no alias get keys of their own, which match nothing, so they don't meet in one task as nulls would.
    wanted = F.coalesce(F.when(F.col("own").isNull(), F.col("url")), F.concat(F.lit("page "), F.col("page_id").cast("string")))
    joined = own.join(aliases, wanted == F.col("node"), "left")
    return joined.select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "shared", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("own").isNotNull(), "rule").when(F.col("shared").isNotNull(), "alias").otherwise("default").alias("source"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
