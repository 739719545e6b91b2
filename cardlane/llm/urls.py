"""Allow or block web pages by their addresses: by rule, else by how the address is written.

Two character models learn the addresses that rules allow and those that they block. An address
without a rule is judged by how much likelier one model makes it than the other, per character. Each
character is predicted from as many characters before it as are common enough to tell something.
A part of the hosts is kept from the models, to set the limit between the verdicts on addresses that
they don't know.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlane.llm.storage import stored
from cardlane.session import table_path

#: Host, path and verdict. A rule holds for its host and all subdomains, where the page's path
#: starts with the rule's. The longest one wins.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Characters that the longest context has.
ORDER = 5
#: A context is used if it stands before at least one in so many characters. So there are no more than
#: this of each length, with 33 characters after each at most, and the models always fit into memory.
CONTEXTS = 20_000
#: Weight of the shorter context's estimate, in characters seen.
PRIOR = 5.0
#: One in so many hosts is kept from the models.
HELD_OUT = 5
#: Long addresses are cut into pieces of so many characters.
PIECE = 200
KINDS = ("allow", "block")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; empty where there is no ``://``."""
    take = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(take(r"(?s)^.*?://([^/?#]*)"), UPPER, LOWER), take(r"(?s)^.*?://[^/?#]*([^?#]*)")


def rule_of(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, of columns ``host`` and ``path``."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def character_models(grams: DataFrame) -> list[DataFrame]:
    """Log-likelihood difference (allow less block) of each character after contexts of 0, 1, ... ``ORDER``
    characters: one table (gram, difference) per length, for the contexts that are common enough.

    ``grams``: gram (context and character), allow, block, seen (times among the allowed, the blocked and
    all addresses). Each estimate leans on that of the next shorter context, the more so the less it
    was seen.
    """
    least = (grams.agg(F.sum("seen")).first()[0] or 0) / CONTEXTS
    models: list[DataFrame] = []
    for order in range(ORDER + 1):
        level = grams.groupBy(F.substring("gram", ORDER + 1 - order, order + 1).alias("gram")).agg(*[F.sum(c).alias(c) for c in (*KINDS, "seen")])
        context = Window.partitionBy(F.substring("gram", 1, order))
        level = level.select("gram", *KINDS, *[F.sum(c).over(context).alias(f"{c}_before") for c in (*KINDS, "seen")])
        if order:
            shorter = models[-1].select(F.col("gram").alias("ending"), *[F.col(f"{k}_share").alias(f"{k}_shorter") for k in KINDS])
            level = level.where(F.col("seen_before") >= least).join(shorter, F.substring("gram", 2, order) == F.col("ending"))
            share = lambda k: (F.col(k) + PRIOR * F.col(f"{k}_shorter")) / (F.col(f"{k}_before") + PRIOR)
        else:
            share = lambda k: (F.col(k) + 1) / (F.col(f"{k}_before") + 32)
        models.append(stored(level.select("gram", *[share(k).alias(f"{k}_share") for k in KINDS]), "url-model"))
    return [m.select("gram", F.log(F.col("allow_share") / F.col("block_share")).alias("difference")) for m in models]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, score and held_out of every row.

    A null address has an empty host and path and no rule. Without any address that a rule allows,
    or any that one blocks, there is nothing to compare, and the rest is allowed. ``held_out`` marks
    addresses with a rule that the models haven't learnt, so their scores show how well they judge.
    """
    host, path = parts(F.col("url"))
    rule, verdict = rule_of(rules)
    ruled = pages.select("page_id", host.alias("host"), path.alias("path")).select("*", rule.alias("rule"), verdict.alias("ruled"))
    kept_back = F.col("ruled").isNotNull() & (F.pmod(F.xxhash64("host"), F.lit(HELD_OUT)) == 0)
    # 31 characters are told apart: letters, 0 for digits, ./- and _ for others; ^ and $ are the ends.
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.concat("host", "path")), "[0-9]", "0"), "[^a-z0./-]", "_")
    written = F.concat(F.lit("^" * ORDER), plain, F.lit("$"))
    ruled = stored(ruled.select("*", kept_back.alias("held_out"), written.alias("written"), F.monotonically_increasing_id().alias("row")), "urls")

    pieces = F.expr(f"transform(sequence(1, length(written) - {ORDER}, {PIECE}), i -> substring(written, i, {PIECE + ORDER}))")
    each = F.expr(f"transform(sequence(1, length(piece) - {ORDER}), i -> substring(piece, i, {ORDER + 1}))")
    learnt = F.when(~F.col("held_out"), F.col("ruled")).alias("learnt")
    grams = ruled.select("row", learnt, F.explode(pieces).alias("piece")).select("row", "learnt", F.explode(each).alias("gram"))
    counts = grams.groupBy("gram").agg(*[F.count_if(F.col("learnt") == k).alias(k) for k in KINDS], F.count("*").alias("seen"))

    scored = grams.select("row", "gram")
    for order, model in enumerate(character_models(stored(counts, "url-grams"))):
        model = model.select(F.col("gram").alias(f"gram{order}"), F.col("difference").alias(f"d{order}"))
        scored = scored.join(F.broadcast(model), F.substring("gram", ORDER + 1 - order, order + 1) == F.col(f"gram{order}"), "left")
    longest = F.coalesce(*[F.col(f"d{order}") for order in reversed(range(ORDER + 1))])
    judged = stored(ruled.join(scored.groupBy("row").agg(F.avg(longest).alias("score")), "row"), "url-scores")

    # Half-way between the typical allowed and the typical blocked address, of hosts not learnt if there are any.
    typical = lambda kind, seen: F.percentile_approx(F.when((F.col("ruled") == kind) & seen, F.col("score")), 0.5, 10_000)
    limit = judged.agg(sum(F.coalesce(typical(k, F.col("held_out")), typical(k, F.lit(True))) for k in KINDS) / 2).first()[0]
    likely = F.when(F.col("score") < F.lit(limit).cast("double"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", likely).alias("verdict"), "score", "held_out")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of the folder's pages."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")))
