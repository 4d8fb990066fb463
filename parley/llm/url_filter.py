"""Decide which urls to crawl or keep: host rules first, then a character model for the rest.

Two character models are learned, from urls that the rules accept and from those they reject.
Each mixes contexts of up to three characters, longer ones counting as far as they were seen.  A url
without a rule is blocked if it looks more like the rejected ones, by the difference of the two
log-likelihoods for each character, beyond a limit set on accepted urls kept out of the counts.
All work is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.groups import stored

ORDER = 4
HELD_OUT = 5
FALSE_BLOCKS = 0.01


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring({0}, instr({0}, '://') + 3)".format("url"))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path joined) that fits, or null.  A rule covers all subdomains."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _model(grams: DataFrame) -> DataFrame:
    """For each run of ORDER characters, log P(last | before) if rejected minus the same if accepted."""
    levels = [grams]
    for _ in range(ORDER - 1):
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    chars = levels.pop()
    sums = chars.agg(*(F.sum(c).alias(f"{c}_n") for c in ("allow", "block")), F.count("*").alias("v"))
    known = chars.crossJoin(F.broadcast(sums)).select("gram", *(((F.col(c) + 1) / (F.col(f"{c}_n") + F.col("v") + 1)).alias(f"{c}_p") for c in ("allow", "block")))
    while levels:
        w = Window.partitionBy(F.expr("substring(gram, 1, length(gram) - 1)"))
        level = levels.pop().select("*", *(F.sum(c).over(w).alias(f"{c}_n") for c in ("allow", "block")), *(F.sum((F.col(c) > 0).cast("int")).over(w).alias(f"{c}_t") for c in ("allow", "block")))
        shorter = known.select(F.col("gram").alias("tail"), F.col("allow_p").alias("allow_q"), F.col("block_p").alias("block_q"))
        level = level.join(shorter, F.expr("substring(gram, 2)") == F.col("tail"))
        known = level.select("gram", *(F.when(F.col(f"{c}_n") > 0, (F.col(c) + F.col(f"{c}_t") * F.col(f"{c}_q")) / (F.col(f"{c}_n") + F.col(f"{c}_t"))).otherwise(F.col(f"{c}_q")).alias(f"{c}_p") for c in ("allow", "block")))
    return known.select("gram", F.log(F.col("block_p") / F.col("allow_p")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """Per row of ``pages``: key, host, path, rule, verdict (allow or block) and ``score``.

    ``rules`` maps ``host/path`` to allow or block; it is a short hand-kept list.  ``score`` is the
    mean log-likelihood difference for each character (above 0: more like rejected urls), null for
    urls that a rule decides.  The limit lets at most one in a hundred held-out accepted urls be
    blocked.  If the rules accept or reject no url at all there is nothing to learn, and urls
    without a rule are allowed; so are urls without a host.  Rows are never dropped; other columns
    are ignored; an empty table gives an empty result.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url")).select("key", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    rows = rows.withColumn("ruled", ruled).withColumn("name", F.concat("host", "path"))
    names = rows.filter("host <> ''").groupBy("name").agg(F.max("ruled").alias("ruled"), F.count("*").alias("n"))
    names = names.withColumn("held", F.pmod(F.xxhash64("name"), F.lit(HELD_OUT)) == 0)
    padded = F.concat(F.lit("^" * (ORDER - 1)), F.col("name"), F.lit("$"))
    each = F.expr(f"explode(transform(sequence(1, length(padded) - {ORDER - 1}), k -> substring(padded, k, {ORDER})))")
    grams = stored(names.withColumn("padded", padded).select("name", "ruled", "held", "n", each.alias("gram")).groupBy("name", "ruled", "held", "n", "gram").agg(F.count("*").alias("times")))
    seen = [F.sum(F.when((F.col("ruled") == c) & ~F.col("held"), F.col("times") * F.col("n")).otherwise(0)).alias(c) for c in ("allow", "block")]
    model = _model(stored(grams.groupBy("gram").agg(*seen)))
    needed = grams.filter("ruled is null or (ruled = 'allow' and held)")
    scores = stored(needed.join(model, "gram").groupBy("name", "ruled").agg((F.sum(F.col("ratio") * F.col("times")) / F.sum("times")).alias("score")))
    both = grams.filter("ruled is not null and not held").agg(F.count_distinct("ruled")).first()[0] == 2
    limit = scores.filter("ruled = 'allow'").agg(F.percentile_approx("score", 1 - FALSE_BLOCKS, 10000)).first()[0]
    limit = max(limit or 0.0, 0.0) if both else float("inf")
    found = rows.join(scores.filter("ruled is null").select("name", "score"), "name", "left")
    verdict = F.coalesce("ruled", F.when(F.col("score") > limit, "block").otherwise("allow"))
    return found.select(F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"), "score")
