"""Judge URLs by site rules, and the rest by token combinations mined from what those rules block.

A site rule names a host and the start of a path. It also holds for the host's subdomains, and the longest fitting
rule decides. URLs that no rule covers are judged by association rules: Spark's FP-growth finds combinations of URL
tokens, and those that are nearly always blocked are kept. They are matched through an inverted index
that files each rule under its rarest token.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.common import read, written

BLOCK, ALLOW = "block", "allow"
# URLs that rules are mined from: about this many, chosen by a hash of the URL.
SAMPLE = 1_000_000
# Tokens of a URL that combinations are drawn from, those that tell most about it.
TELLING = 8


class SiteRule(NamedTuple):
    host: str
    path: str
    verdict: str


class TokenRule(NamedTuple):
    tokens: frozenset[str]
    confidence: float


# Sites that a crawl blocks or allows whatever else is known about them.
SITE_RULES = (SiteRule("net", "/", BLOCK), SiteRule("example.net", "/en/", ALLOW), SiteRule("example.com", "/de/", BLOCK), SiteRule("org", "/fr/", ALLOW))


def url_host(url: str = "url") -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _site_rule(rules: Sequence[SiteRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its text and verdict; NULL if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith("path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens() -> Column:
    """Distinct parts of ``host``, each ending in a point, and words of ``path``; parts without letters are left out."""
    parts = F.transform(F.split("host", r"\."), lambda x: F.concat(x, F.lit(".")))
    return F.array_distinct(F.filter(F.concat(parts, F.split(F.lower("path"), r"[^\p{L}\p{N}]+")), lambda x: x.rlike(r"\p{L}")))


def mine_rules(labelled: DataFrame, support: float = 0.001, confidence: float = 0.9, least: int = 20) -> list[TokenRule]:
    """Combinations of tokens that are blocked in at least ``confidence`` of the URLs that hold them.

    ``labelled`` has ``url, tokens, blocked``. A combination must occur in a share ``support`` of the URLs and in ``least`` of
    them. Rules that hold no better than one with fewer of their tokens are left out. The number of rules is bounded by
    2 ** ``TELLING`` / ``support``, whatever the number of URLs. The mining sees about ``SAMPLE`` URLs.
    """
    total = labelled.count()
    if total < least:
        return []
    drawn = labelled.filter(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE / total))
    drawn = written(drawn.select(F.monotonically_increasing_id().alias("row"), "tokens", F.col("blocked").cast("int").alias("blocked")), "labelled-urls")
    size, blocked = drawn.agg(F.count(F.lit(1)), F.avg("blocked")).first()
    support = max(support, least / max(size, 1))
    if support > 1 or not blocked:
        return []
    tokens = drawn.select("row", "blocked", F.explode("tokens").alias("token"))
    share = tokens.groupBy("token").agg(F.avg("blocked").alias("share"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= support * size)
    telling = F.struct((-F.abs(F.col("share") - blocked)).alias("by"), "token")
    known = tokens.join(F.broadcast(share), "token").groupBy("row", "blocked").agg(F.slice(F.array_sort(F.collect_list(telling)), 1, TELLING).alias("top"))
    label = F.when(F.col("blocked") == 1, F.array(F.lit(BLOCK))).otherwise(F.array().cast("array<string>"))
    baskets = written(known.select(F.concat("top.token", label).alias("items")), "url-baskets")
    # URLs without a frequent token are in no basket, so the support is restated as a share of the baskets.
    held = baskets.count()
    if not held:
        return []
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, support * size * confidence / held), minConfidence=confidence).fit(baskets)
    mined = model.associationRules.filter(F.col("consequent") == F.array(F.lit(BLOCK))).select("antecedent", "confidence").collect()
    sure = {frozenset(r["antecedent"]): r["confidence"] for r in mined}
    return [
        TokenRule(rule, c) for rule, c in sorted(sure.items(), key=lambda x: (len(x[0]), sorted(x[0])))
        if not any(sure.get(frozenset(part), 0) >= c for n in range(1, len(rule)) for part in combinations(rule, n))
    ]


def match_rules(urls: DataFrame, rules: list[TokenRule]) -> DataFrame:
    """``urls`` with ``matched``: the tokens of the surest rule that ``tokens`` holds, the shortest if equally sure; NULL if none."""
    uses = Counter(t for rule in rules for t in rule.tokens)
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (uses[t], t))].append((-rule.confidence, len(rule.tokens), sorted(rule.tokens), rule.tokens))
    shipped = urls.sparkSession.sparkContext.broadcast(dict(index))
    at = urls.columns.index("tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filed = shipped.value
        for b in batches:
            found = []
            for tokens in b.column(at).to_pylist():
                held = set(tokens)
                fitting = [rule[:3] for token in tokens for rule in filed.get(token, ()) if rule[3] <= held]
                found.append(" ".join(min(fitting)[2]) if fitting else None)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, pa.string())], [*b.schema.names, "matched"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.mapInArrow(run, f"{fields}, matched string")


def judge_urls(pages: DataFrame, site_rules: Sequence[SiteRule] = SITE_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, matched`` for every row of ``page_id, url``.

    ``rule`` is the site rule that decided, or NULL. Without one, a URL is blocked if it holds a mined combination of tokens, named
    in ``matched``, and allowed otherwise. The combinations are learned from the same URLs: what site rules block counts as blocked, all
    else as allowed. A NULL URL and one without ``://`` have an empty host and path and are allowed. Other columns are left out.
    """
    urls = pages.select("page_id", "url", url_host().alias("host"), url_path().alias("path")).withColumn("site", _site_rule(site_rules)).withColumn("tokens", url_tokens())
    rules = mine_rules(urls.select("url", "tokens", F.coalesce(F.col("site.verdict") == BLOCK, F.lit(False)).alias("blocked")))
    judged = match_rules(urls.select("page_id", "host", "path", "site.rule", F.col("site.verdict").alias("verdict"), "tokens"), rules)
    matched = F.when(F.col("rule").isNull(), F.col("matched"))
    verdict = F.coalesce("verdict", F.when(matched.isNotNull(), BLOCK).otherwise(ALLOW))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), matched.alias("matched"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read(spark, folder, "pages"))
