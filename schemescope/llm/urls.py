"""URL filter: host and path rules, and boosted trees for the URLs that no rule covers.

Rules decide first. A gradient-boosted classifier learns from the URLs that
rules decided how blocked URLs look: length, depth, digits, entropy, parameters
and what is known of the host's suffix. It judges the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemescope.llm.rows import ascii_lower


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

FEATURES = ("url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "suffix_blocked", "suffix_share")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty if the URL is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(part, F.lit("")) for part in (
        ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)))


def apply_rules(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (name, verdict) of the longest rule that fits, else null. Of equally long rules the first in order wins."""
    out = F.lit(None).cast("struct<name:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _lexical(pages: DataFrame) -> DataFrame:
    """Adds the features that a URL shows by itself, and the last label of its host."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (
        F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return pages.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.size(F.array_remove(F.split(query, "&"), "")).cast("double"),
        "hyphens": (F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit("")))).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def _suffixes(pages: DataFrame, most: int) -> DataFrame:
    """For the ``most`` frequent suffixes: share of all URLs, and share of its URLs that rules block."""
    counts = pages.groupBy("suffix").agg(
        F.count("*").alias("n"), F.count_if(F.col("rule.verdict") == "block").alias("blocked"))
    total = pages.agg(F.count("*").alias("total"))
    return (counts.orderBy(F.desc("n"), "suffix").limit(most).join(F.broadcast(total))
            .select("suffix", (F.col("blocked") / (F.col("n") + 10)).alias("suffix_blocked"),
                    (F.col("n") / F.col("total")).alias("suffix_share")))


def train(pages: DataFrame, max_rows: int = 20_000, other_weight: float = 0.3) -> GBTClassificationModel | None:
    """Boosted trees from at most about ``max_rows`` URLs, drawn by a hash of the URL.

    Blocked URLs are the positive examples and allowed ones the negative. Rules
    cover few kinds of harmless URLs, so URLs without a rule count as allowed with
    the lower weight ``other_weight``. Without examples of both kinds there is no model.
    """
    share = max_rows / max(pages.count(), 1)
    rows = (pages.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_003)) < 1_000_003 * min(share, 1.0))
            .select(*FEATURES, F.col("rule.verdict").eqNullSafe("block").cast("double").alias("label"),
                    F.when(F.col("rule").isNull(), other_weight).otherwise(1.0).alias("weight")))
    if rows.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxDepth=4, maxIter=10, maxBins=32, seed=1)
    return trees.fit(rows.select("label", "weight", "features").repartition(4))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, most_suffixes: int = 1000) -> DataFrame:
    """Verdict on each URL: page_id, host, path, rule, verdict, p_block.

    ``rule`` is the name of the longest rule that fits, else null, and its verdict
    holds. Other URLs are blocked if the model finds that likelier than not;
    ``p_block`` is null for URLs that a rule decides. A null URL, or one without
    ``://``, has an empty host and path, fits no rule and is allowed, as every URL
    is if there is nothing to learn from.
    """
    host, path = url_parts(F.col("url"))
    known = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "rule", apply_rules(F.col("host"), F.col("path"), rules))
    lexical = _lexical(known)
    # at most most_suffixes rows are broadcast
    seen = lexical.join(F.broadcast(_suffixes(lexical, most_suffixes)), "suffix", "left").fillna(
        0.0, ["suffix_blocked", "suffix_share"])
    model = train(seen)
    if model is None:
        p = F.lit(0.0)
    else:
        from pyspark.ml.functions import vector_to_array
        seen = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen))
        p = vector_to_array("probability")[1]
    open_case = F.col("rule").isNull()
    return seen.withColumn("p_block", F.when(open_case & (F.col("host") != ""), p)).select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"),
        F.when(~open_case, F.col("rule.verdict")).when(F.col("p_block") > 0.5, "block").otherwise("allow").alias("verdict"),
        "p_block")
