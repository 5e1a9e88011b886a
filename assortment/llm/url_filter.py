"""URL filter: host and path rules, and gradient-boosted trees on lexical features for all other URLs.

The trees learn from the URLs that a rule decides. They see length, depth, share of digits, entropy, number of
parameters, parts of the host, and how often URLs with the same host suffix were blocked. All work is done by
built-in functions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The trees are fitted on about so many different URLs that a rule decides, chosen by the URL's hash.
TRAINING_URLS = 20_000
#: The usual share of blocked URLs counts as so many more examples of a host suffix, so that rare ones say little.
RARE = 5.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """`place` is a host and the start of a path, such as `example.com/en/`."""

    place: str
    allow: bool

    def fits(self) -> Column:
        host, slash, path = self.place.partition("/")
        own = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        return own & F.startswith(F.col("path"), F.lit(slash + path))


RULES = (
    Rule("com/", True),
    Rule("example.com/en/", False),
    Rule("www.example.com/en/", True),
    Rule("net/es/", False),
    Rule("net/fr/", False),
)


def with_host_and_path(urls: DataFrame, url: str) -> DataFrame:
    """`host`, in lower case, and `path`; both are empty for a null or one without `://`."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def matched(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and whether it allows; null if none fits."""
    ordered = sorted(rules, key=lambda r: -len(r.place))
    return tuple(F.coalesce(*(F.when(r.fits(), F.lit(value(r))) for r in ordered), F.lit(None)) for value in (lambda r: r.place, lambda r: r.allow))


def _entropy(text: Column) -> Column:
    letters = F.split(text, "")
    counts = F.transform(F.array_distinct(letters), lambda x: (F.length(text) - F.length(F.replace(text, x, F.lit("")))) / F.length(text))
    return F.aggregate(counts, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def _features(urls: DataFrame, url: str) -> DataFrame:
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    return urls.withColumns(
        {
            "f_length": F.length(text).cast("double"),
            "f_depth": F.size(F.split("path", "/")).cast("double"),
            "f_digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / size,
            "f_entropy": F.when(F.length(text) > 0, _entropy(text)).otherwise(0.0),
            "f_parameters": F.size(F.split(text, "[?&]")).cast("double"),
            "f_host_parts": F.size(F.split("host", "[.-]")).cast("double"),
            "f_host_length": F.length("host").cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """`key`, `host`, `path`, `rule` (or null) and `verdict` (`allow` or `block`) for each row.

    A rule fits its host and all subdomains if the path starts with the rule's; the longest decides. For other
    URLs the trees do. If the rules decide no URL, or all alike, there is nothing to learn: the others then get that
    verdict, or `allow`. Other columns are ignored.
    """
    rule, allow = matched(rules)
    placed = with_host_and_path(pages.select(F.col(key).alias("id"), F.col(url).alias("url")), "url").withColumns({"rule": rule, "allow": allow})
    # A URL that many rows repeat is one example.
    examples = placed.where("allow is not null").select("url", "host", "path", "allow").distinct()
    counts = {r["allow"]: r["count"] for r in examples.groupBy("allow").count().collect()}
    if len(counts) < 2:
        learnt = placed.withColumn("blocked", F.lit(float(counts.get(False, 0) > 0)))
    else:
        usual = counts[False] / sum(counts.values())
        known = examples.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(F.count_if(~F.col("allow")).alias("bad"), F.count("*").alias("all"))

        def described(urls: DataFrame, own: Column | None = None) -> DataFrame:
            """Features of URLs; the statistic of a suffix leaves out an example's `own` verdict."""
            bad, count = (F.col("bad") - own, F.col("all") - 1) if own is not None else (F.col("bad"), F.col("all"))
            out = _features(urls, "url").join(known, "suffix", "left")
            out = out.withColumn("f_suffix", F.coalesce((bad + RARE * usual) / (count + RARE), F.lit(usual)))
            return VectorAssembler(inputCols=[c for c in out.columns if c.startswith("f_")], outputCol="features").transform(out)

        share = int(min(1.0, TRAINING_URLS / sum(counts.values())) * 1_000_000)
        label = (~F.col("allow")).cast("double")
        sample = described(examples.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) <= share), label).select("features", label.alias("label"))
        model = GBTClassifier(labelCol="label", predictionCol="blocked", maxIter=8, maxDepth=4, maxBins=32, seed=7).fit(sample)
        learnt = model.transform(described(placed))
    verdict = F.coalesce(F.col("allow"), F.col("blocked") < 0.5)
    return learnt.select(F.col("id").alias(key), "host", "path", "rule", F.when(verdict, "allow").otherwise("block").alias("verdict"))
