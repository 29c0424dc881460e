"""URL filters: host rules, and association rules for the addresses they leave open.

A host rule covers its host and all subdomains where the path starts with the rule's; the
longest fitting rule decides. The pages that host rules judge are labelled examples:
frequent-pattern mining finds combinations of URL tokens that go with one verdict, and
rules with enough support and confidence judge the other pages. Confidence counts one more
page for and one against each rule, so that a rule needs at least eight pages at any size of
the input. Tokens that host rules name themselves are left out, as they would only restate
those rules, and so are rules that a shorter one makes superfluous.

Defined cases: a null address, or one without ``://``, has an empty host and path. A page
that no rule of either kind matches is allowed. If mined rules disagree, the one with the
highest confidence wins, then the one with more tokens, then ``block``.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.sources.tables import read_table

HOST_RULES = (("net/", "block"), ("example.net/en/", "allow"),
              ("example.com/de/", "block"), ("org/fr/", "allow"))
LEAST_SUPPORT = 0.002
LEAST_CONFIDENCE = 0.9
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPLIT = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_VERDICT = "verdict="


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``."""
    text = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(text, _SPLIT, 1), _UPPER, _LOWER),
        "path": F.regexp_extract(text, _SPLIT, 2)})


def host_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule, as a struct of size, rule and verdict; else null."""
    fits = []
    for rule, verdict in rules:
        name, slash, rest = rule.partition("/")
        fit = (F.col("host") == name) | F.endswith("host", F.lit("." + name))
        fits.append(F.when(fit & F.startswith("path", F.lit(slash + rest)), F.struct(
            F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.greatest(*fits) if len(fits) > 1 else fits[0]


def url_tokens(url: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Host labels, path segments and parameter names, marked by kind, without repeats."""
    named = sorted({x for rule, _ in rules for x in rule.replace("/", ".").split(".") if x})

    def marked(mark: str, parts: Column) -> Column:
        used = F.filter(parts, lambda x: (x != "") & ~x.isin(named))
        return F.transform(used, lambda x: F.concat(F.lit(mark), x))

    query = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#?]+)="), F.lit(1))
    return F.array_distinct(F.concat(marked("host:", F.split("host", r"\.")),
                                     marked("path:", F.split("path", "/")), marked("query:", query)))


def mined_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """Rules from ``labelled`` (tokens, verdict): tokens, verdict, confidence and the rarest
    of the tokens; ``support`` is the least share of the examples that a rule explains."""
    pages = labelled.count()
    # No rule of fewer pages than this can be confident enough; mining them would be in vain.
    least = math.ceil((2 * confidence - 1) / (1 - confidence) - 1e-9)
    support = min(1.0, max(support, least / pages))
    rows = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(rows)
    explained = F.col("support") * pages
    rules = (model.associationRules.withColumn("outcome", F.get("consequent", F.lit(0)))
             .where(F.startswith("outcome", F.lit(_VERDICT)))
             .select(F.sort_array("antecedent").alias("tokens"),
                     F.substring("outcome", len(_VERDICT) + 1, 100).alias("verdict"),
                     F.round((explained + 1) / (explained / F.col("confidence") + 2), 9).alias("confidence"))
             .where(F.col("confidence") >= confidence))
    shares = (model.freqItemsets.where(F.size("items") == 1)
              .select(F.get("items", F.lit(0)).alias("token"), "freq"))
    rarest = (rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token")).join(shares, "token")
              .groupBy("tokens", "verdict", "confidence").agg(F.min(F.struct("freq", "token")).alias("r"))
              .select("tokens", "verdict", "confidence", F.col("r.token").alias("rarest")))
    shorter = rarest.select(F.col("tokens").alias("part"), F.col("verdict").alias("says"),
                            F.col("confidence").alias("sure"), F.col("rarest").alias("token"))
    superfluous = (rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
                   .join(shorter, "token")
                   .where((F.size("part") < F.size("tokens")) & (F.col("says") == F.col("verdict"))
                          & (F.col("sure") >= F.col("confidence")) & _holds("tokens", "part")))
    return rarest.join(superfluous, ["tokens", "verdict"], "left_anti")


def _holds(tokens: str, part: str) -> Column:
    return F.size(F.array_except(part, tokens)) == 0


def judged(pages: DataFrame, key: str = "page_id", url: str = "url",
           rules: tuple[tuple[str, str], ...] = HOST_RULES, support: float = LEAST_SUPPORT,
           confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """``key``, host, path, rule and verdict of every page."""
    known = (with_address(pages.select(key, url), url).withColumn("hit", host_rule(rules))
             .withColumn("tokens", url_tokens(F.col(url), rules)))
    labelled = known.where(F.col("hit").isNotNull()).select("tokens", "hit.verdict")
    open_pages = known.where(F.col("hit").isNull())
    mined = mined_rules(labelled, support, confidence) if not labelled.isEmpty() else None
    out = known.select(key, "host", "path", "hit.rule", "hit.verdict")
    if mined is None:
        return out.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    # An inverted index from token to rule: a rule is looked up by its rarest token only.
    index = mined.select(F.col("tokens").alias("rule"), "verdict", "confidence", F.col("rarest").alias("token"))
    best = F.struct("confidence", F.size("rule").alias("size"), "verdict")
    matched = (open_pages.select(key, "tokens", F.explode("tokens").alias("token")).join(index, "token")
               .where(_holds("tokens", "rule"))
               .groupBy(key).agg(F.max(best).alias("best")).select(key, F.col("best.verdict").alias("guess")))
    return (out.join(matched, key, "left")
            .withColumn("verdict", F.coalesce("verdict", "guess", F.lit("allow"))).drop("guess"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep or drop every page, by its address."""
    return judged(read_table(spark, folder, "pages"))
