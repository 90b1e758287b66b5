"""Judge URLs by rules and by the reputation of their host.

Labelled pages (good or bad) give each host a rate of good pages. Few labels
say little, so rates are shrunk by beta-binomial priors, level by level: a
suffix (``net``) towards all pages, a registered domain (``example.net``)
towards its suffix, a host towards its domain. How strongly a level is pulled
to the one above is estimated from how much the rates really differ there
(moments). A host is blocked if it is bad with high posterior probability:
if even the upper bound of its rate is below the limit. Hosts without labels
inherit their domain's or suffix's posterior.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("suffix", "domain", "host")
#: Endings of two labels under which names are registered as under a top-level one.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp",
                      "co.kr", "co.nz", "co.za", "co.in", "com.br", "com.mx", "com.ar", "com.tr",
                      "com.cn", "com.tw", "com.hk", "com.sg")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER),
            F.regexp_extract(url, parts, 2))


def matching_rule(rules: list[UrlRule], host: Column, path: Column, value: str = "text") -> Column:
    """The longest fitting rule's text (or another attribute); null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        found = F.when(rule.fits(host, path), getattr(rule, value)).otherwise(found)
    return found


def name_levels(host: Column) -> dict[str, Column]:
    """Public suffix and registered domain of a host name, and the host itself."""
    last_two = F.substring_index(host, ".", -2)
    two = last_two.isin(*TWO_LABEL_SUFFIXES)
    return {"suffix": F.when(two, last_two).otherwise(F.substring_index(host, ".", -1)),
            "domain": F.when(two, F.substring_index(host, ".", -3)).otherwise(last_two),
            "host": host}


def labelled_hosts(pages: DataFrame, labels: DataFrame, url: str = "url", key: str = "doc_id",
                   quality: str = "quality") -> DataFrame:
    """``host`` and ``is_good`` of the pages whose document has a quality label.

    A page names its document by the number that ends its path, as in
    ``/en/825`` or ``/en/825.html``. A document labelled twice is good if any
    label says so; pages without such a number, or whose document has no
    label, give no row.
    """
    host, path = host_and_path(F.col(url))
    number = F.regexp_extract(path, r"/([0-9]{1,18})(?:\.[A-Za-z]+)?/?$", 1)
    outcomes = labels.filter(F.col(key).isNotNull() & F.col(quality).isNotNull()).groupBy(
        F.col(key).cast("bigint").alias("number")).agg((F.max(quality) > 0).alias("is_good"))
    return pages.select(host.alias("host"), number.try_cast("bigint").alias("number")) \
        .join(outcomes, "number").select("host", "is_good")


def host_posteriors(labelled: DataFrame, least_weight: float = 2.0, most_weight: float = 200.0
                    ) -> dict[str, DataFrame]:
    """Posterior beta parameters ``good`` and ``bad`` of each suffix, domain and host.

    ``n`` is the number of labels they rest on.

    ``labelled`` has columns ``host`` and ``is_good``. The prior's weight
    (in pages) is estimated for each level, within the given limits. Rows
    with a null in either column are left out.
    """
    known = labelled.filter(F.col("host").isNotNull() & F.col("is_good").isNotNull())
    counts = known.groupBy("host").agg(F.count("*").alias("n"),
                                       F.sum(F.col("is_good").cast("long")).alias("k"))
    counts = counts.select(*[c.alias(name) for name, c in name_levels(F.col("host")).items()],
                           "n", "k")
    total = counts.agg(F.sum("k").alias("k"), F.sum("n").alias("n")).first()
    overall = ((total.k or 0) + 1) / ((total.n or 0) + 2)
    out: dict[str, DataFrame] = {}
    for i, level in enumerate(LEVELS):
        names = LEVELS[:i + 1]
        rows = counts.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        if i:
            above = out[LEVELS[i - 1]].select(
                *LEVELS[:i], (F.col("good") / (F.col("good") + F.col("bad"))).alias("prior"))
            rows = rows.join(above, list(LEVELS[:i]))
        else:
            rows = rows.withColumn("prior", F.lit(overall))
        weight = _prior_weight(rows, least_weight, most_weight)
        out[level] = rows.select(
            *names, "n", (F.col("prior") * weight + F.col("k")).alias("good"),
            ((1 - F.col("prior")) * weight + F.col("n") - F.col("k")).alias("bad"))
    return out


def _prior_weight(rows: DataFrame, least: float, most: float) -> float:
    """Weight of the prior whose spread explains how far rates lie from their prior mean.

    For a beta-binomial with mean p and weight w, the squared distance of
    k from n p has the mean n p (1 - p) (w + n) / (w + 1).
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    sums = rows.agg(F.sum((F.col("k") - F.col("n") * F.col("prior")) ** 2).alias("far"),
                    F.sum(F.col("n") * spread).alias("one"),
                    F.sum(F.col("n") * F.col("n") * spread).alias("n")).first()
    if not sums.one or sums.far <= sums.one:
        return most
    return min(most, max(least, (sums.n - sums.far) / (sums.far - sums.one)))


def upper_bound(good: Column, bad: Column, z: float) -> Column:
    """The posterior mean of the good rate plus ``z`` posterior standard deviations."""
    total = good + bad
    return good / total + z * F.sqrt(good * bad / (total * total * (total + 1)))


def judge_urls(pages: DataFrame, rules: list[UrlRule], labelled: DataFrame | None = None,
               url: str = "url", limit: float = 0.5, z: float = 1.645) -> DataFrame:
    """Append ``host``, ``path``, ``rule``, ``good_rate``, ``n_labels`` and ``verdict`` to each page.

    A fitting rule decides. Otherwise the host's reputation does, learned
    from ``labelled`` (``host``, ``is_good``) or, without it, from the pages
    themselves: those that a rule blocks are bad, all others good. ``n_labels``
    tells how many labels ``good_rate`` rests on: those of the host or, if it
    has none, of its domain or suffix. Null URLs have an empty host, which
    nothing blocks unless its own labels do; repeated rows are judged alike.
    Input columns of those names are replaced.
    """
    host, path = host_and_path(F.col(url))
    made = {"host", "path", "rule", "good_rate", "n_labels", "verdict"}
    own = [c for c in pages.columns if c.lower() not in made or c == url]
    judged = pages.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(own)],
                          host.alias("host"), path.alias("path"))
    judged = judged.withColumns({
        "rule": matching_rule(rules, F.col("host"), F.col("path")),
        "by_rule": matching_rule(rules, F.col("host"), F.col("path"), "verdict")})
    if labelled is None:
        labelled = judged.select("host", (~F.col("by_rule").eqNullSafe("block")).alias("is_good"))
    posteriors = host_posteriors(labelled)
    hosts = judged.groupBy("host").agg(F.lit(1).alias("seen")).select(
        *[c.alias(name) for name, c in name_levels(F.col("host")).items()])
    for i, level in enumerate(LEVELS):
        hosts = hosts.join(posteriors[level].select(
            *LEVELS[:i + 1], F.struct("good", "bad", "n").alias(f"at_{level}")),
            list(LEVELS[:i + 1]), "left")
    best = F.coalesce(*[F.col(f"at_{level}") for level in reversed(LEVELS)])
    hosts = hosts.select(F.col("host").alias("name"), best["good"].alias("good"),
                         best["bad"].alias("bad"), best["n"].alias("n"))
    bound = upper_bound(F.col("good"), F.col("bad"), z)
    return judged.join(hosts, F.col("host") == F.col("name"), "left").select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(own)], "host", "path", "rule",
        (F.col("good") / (F.col("good") + F.col("bad"))).alias("good_rate"),
        F.coalesce("n", F.lit(0)).alias("n_labels"),
        F.coalesce("by_rule", F.when(bound < limit, "block").otherwise("allow")).alias("verdict"))
