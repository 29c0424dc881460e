"""Secret scans over an inverted index of trigrams.

Each rule is a regular expression. The three-letter sequences that any match must contain
are read off the expression as a Boolean query: alternatives, each with trigrams that must
all occur. The index lists the documents of every such trigram, the postings are
intersected, and only the remaining documents are searched with the expression itself. A
rule without mandatory trigrams, such as one for hexadecimal keys, searches every text.

Positions count code points, ends are exclusive, and the matches of one kind are leftmost
and do not overlap. Defined cases: a null or empty text has no spans; the digest of no
spans is that of the empty string.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.session import new_run_dir
from feeledger.sources.tables import read_table

_PARTS = re._constants  # names of the parts that re's own parser splits a pattern into


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def _literals(parts) -> list[tuple[str, ...]]:
    """The alternatives of a parsed pattern, each as the literal texts it must contain."""
    found = [("",)]
    for kind, value in parts:
        if kind is _PARTS.LITERAL:
            inner = [(chr(value).lower(),)]
        elif kind is _PARTS.BRANCH:
            inner = [x for branch in value[1] for x in _literals(branch)]
        elif kind is _PARTS.SUBPATTERN:
            inner = _literals(value[3])
        elif kind is _PARTS.MAX_REPEAT and value[0]:
            inner = [("", *x, "") for x in _literals(value[2])]
        else:
            inner = [("", "")]
        found = [(*a[:-1], a[-1] + b[0], *b[1:]) for a in found for b in inner]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of trigrams, in lower case, of which a matching text must contain all
    of one; None when some match needs no trigram."""
    found = {frozenset(text[i:i + 3] for text in texts for i in range(len(text) - 2))
             for texts in _literals(re._parser.parse(pattern))}
    return None if frozenset() in found else sorted(found, key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and ``kinds``: the indexed rules whose trigram query the text satisfies."""
    clauses = [(rule.kind, n, len(clause), gram) for rule in rules
               for n, clause in enumerate(trigram_query(rule.pattern) or []) for gram in clause]
    table = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, size int, gram string")
    low = F.lower("text")
    grams = sorted({x[3] for x in clauses})
    postings = docs.select("doc_id", F.explode(F.array_compact(F.array(*[
        F.when(F.contains(low, F.lit(g)), F.lit(g)) for g in grams]))).alias("gram"))
    return (postings.join(F.broadcast(table), "gram").groupBy("doc_id", "kind", "clause", "size")
            .agg(F.size(F.collect_set("gram")).alias("found")).where(F.col("found") == F.col("size"))
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _matches(rule: Rule, order: int, searched: Column) -> Column:
    """Array of a rule's matches: length of the text since the last one, and own length."""
    pattern = F.lit(rule.pattern)
    lengths = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.char_length)
    values = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.char_length)
    gaps = F.transform(F.split("text", rule.pattern), F.char_length)
    rows = F.transform(
        F.arrays_zip(lengths.alias("length"), values.alias("value"), gaps.alias("gap")),
        lambda x, i: F.struct(F.lit(order).alias("rule"), i.alias("place"), x["gap"].alias("gap"),
                              x["length"].alias("length"), (x["value"] >= rule.least).alias("real")))
    # A cheaper search first: most texts hold no match that is long enough.
    worth = F.col("text").rlike(
        rule.pattern.removesuffix("+") + "{%d,}" % rule.least if rule.kind == "hex" else rule.pattern)
    return F.when(searched & worth, F.filter(rows, lambda x: x["length"].isNotNull())).otherwise(
        F.array().cast("array<struct<rule:int,place:int,gap:int,length:int,real:boolean>>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """All spans in ``docs`` (doc_id, text): doc_id, rule (its place in ``rules``), start, end.

    A row that occurs twice has its spans listed twice.
    """
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).where(F.col("text").isNotNull())
    marked = docs.join(candidates(docs, rules), "doc_id", "left")
    found = F.concat(*[
        _matches(rule, n, F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
                 if trigram_query(rule.pattern) else F.lit(True))
        for n, rule in enumerate(rules)])
    rows = marked.select("doc_id", "row", F.inline(found))
    # The text between matches and the matches so far add up to each position.
    order = Window.partitionBy("row", "rule").orderBy("place")
    return (rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(order))
            .where("real").select("doc_id", "rule", (F.col("end") - F.col("length")).alias("start"), "end"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = BASE_RULES + MORE_RULES
    run = new_run_dir(spark, "secrets")
    find_secrets(docs, rules).write.parquet(run)
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    text = F.concat_ws(":", F.get(kinds, F.col("rule")), F.col("start"), F.col("end"))
    spans = (spark.read.parquet(run).groupBy("doc_id")
             .agg(F.sort_array(F.collect_set(F.struct("start", "rule", text.alias("span")))).alias("s")))

    def joined(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda x: x["span"]), ",")

    def count(place: int) -> Column:
        return F.size(F.filter("s", lambda x: x["rule"] == place)).cast("bigint")

    found = docs.select("doc_id").join(spans, "doc_id", "left").withColumn(
        "s", F.coalesce("s", F.array().cast(spans.schema["s"].dataType)))
    counts = [count(n).alias(f"n_{r.kind}") for n, r in enumerate(BASE_RULES)]
    base = joined(F.filter("s", lambda x: x["rule"] < len(BASE_RULES)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        joined(F.col("s")).alias("spans"))
