"""URL filter: host and path rules first, a character language model for everything else.

URLs that the rules accept and reject are the examples.  Each class gets a variable-order Markov
model over URL characters: the probability of a character after its context is smoothed with the
one after the context shortened by a character, down to single characters.  An unruled URL is
judged by the difference of its log-likelihoods under both models, averaged over its
characters, against a threshold that best separates examples kept out of training.

The models are plain counts over all examples, held as one table per context length.  URL
characters are folded to ``len(ALPHABET)`` symbols, so the longest contexts have at most
``len(ALPHABET) ** (MAX_CONTEXT + 1)`` rows however many URLs there are, and the tables can be
broadcast.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.llm.common import staged
from lodgekit.sources.tables import read_table

# Symbols URLs are written in after folding: small letters, digits, common marks, and * for
# anything else.  ^ opens every URL.
ALPHABET = string.ascii_lowercase + string.digits + "/.-_?=&#%:*^"
MAX_CONTEXT = 2
# How many observations the shorter context counts for.
SMOOTHING = 4.0
# One in so many example URLs, chosen by hash, sets the threshold instead of training.
CALIBRATION_SHARE = 5
BINS_PER_UNIT = 100


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs of ``site``, written ``host/path``, and of its subdomains."""

    verdict: str
    site: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return self.site[len(self.host) :]


SITE_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    folded = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(folded, F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES) -> DataFrame:
    """``pages`` plus ``host``, ``path``, and ``rule`` and ``verdict`` of the longest fitting rule."""
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})

    def fits(rule: UrlRule) -> Column:
        site = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        return site & F.col("path").startswith(rule.path)

    by_length = sorted(rules, key=lambda rule: -len(rule.site))
    found = F.coalesce(
        *[F.when(fits(r), F.struct(F.lit(r.site).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in by_length]
    )
    return pages.withColumn("_found", found).withColumns(
        {"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}
    ).drop("_found")


def _folded(url: Column) -> Column:
    return F.concat(F.lit("^"), F.regexp_replace(F.lower(url), r"[^a-z0-9/.\-_?=&#%:]", "*"))


def _characters(urls: DataFrame) -> DataFrame:
    """One row per character of each URL, with its contexts: ``g0`` is the character alone."""
    text = urls.withColumn("folded", _folded(F.col("url"))).where(F.length("folded") > 1)
    at = text.select(*urls.columns, "folded", F.explode(F.sequence(F.lit(2), F.length("folded"))).alias("at"))
    grams = {
        f"g{k}": F.expr(f"substring(folded, greatest(at - {k}, 1), least({k} + 1, at))")
        for k in range(MAX_CONTEXT + 1)
    }
    return at.select(*urls.columns, *[gram.alias(name) for name, gram in grams.items()])


def character_models(examples: DataFrame) -> list[DataFrame]:
    """Log-likelihood differences ``rejected - accepted`` per context length, shortest first.

    ``examples`` has ``url``, ``rejected`` (boolean) and ``n``, how often the URL occurs.  The
    k-th table holds every gram of k + 1 characters seen in either class and its ``score``.
    """
    classes = {"a": ~F.col("rejected"), "r": F.col("rejected")}
    chars = _characters(examples)
    lengths = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"g{k}").alias("gram")) for k in range(MAX_CONTEXT + 1)]))
    counts = staged(
        chars.select("rejected", "n", lengths.alias("of"))
        .groupBy("of.k", "of.gram")
        .agg(*[F.sum(F.when(mine, F.col("n")).otherwise(0)).alias(c) for c, mine in classes.items()]),
        "url-grams",
    )
    tables: list[DataFrame] = []
    for k in range(MAX_CONTEXT + 1):
        # At a URL's start the longest context may be shorter than k; it counts as it stands.
        grams = counts.where(F.col("k") == k).withColumn("context", F.expr("left(gram, length(gram) - 1)"))
        context = Window.partitionBy("context")
        totals = {f"total_{c}": F.sum(c).over(context) for c in classes}
        if k:
            shorter = tables[-1].select(F.col("gram").alias("short"), *[F.col(f"p_{c}").alias(f"q_{c}") for c in classes])
            grams = grams.withColumn("short", F.when(F.length("gram") == k + 1, F.expr("substring(gram, 2)")).otherwise(F.col("gram")))
            grams = grams.join(shorter, "short", "left")
        else:
            grams = grams.withColumns({f"q_{c}": F.lit(1 / len(ALPHABET)) for c in classes})
        smooth = {
            f"p_{c}": (F.col(c) + SMOOTHING * F.col(f"q_{c}")) / (F.col(f"total_{c}") + SMOOTHING) for c in classes
        }
        table = grams.withColumns(totals).withColumns(smooth).select("gram", *smooth)
        tables.append(staged(table.withColumn("score", F.log("p_r") - F.log("p_a")), f"url-model-{k}"))
    return [table.select("gram", "score") for table in tables]


def scored(urls: DataFrame, models: list[DataFrame]) -> DataFrame:
    """``urls`` (distinct ``url``) with ``score``, the mean log-likelihood difference per character.

    Each character counts with the longest context the examples know.
    """
    chars = _characters(urls)
    for k, model in enumerate(models):
        table = model.select(F.col("gram").alias(f"g{k}"), F.col("score").alias(f"s{k}"))
        chars = chars.join(F.broadcast(table), f"g{k}", "left")
    longest = F.coalesce(*[F.col(f"s{k}") for k in reversed(range(len(models)))], F.lit(0.0))
    return chars.groupBy(*urls.columns).agg(F.avg(longest).alias("score"))


def best_threshold(scores: DataFrame) -> float:
    """The score above which rejecting separates both classes best, by balanced accuracy.

    Scores are counted in bins of a hundredth, a few thousand at most.
    """
    bins = scores.groupBy(F.floor(F.col("score") * BINS_PER_UNIT).alias("bin")).agg(
        F.sum(F.when(F.col("rejected"), F.col("n")).otherwise(0)).alias("r"),
        F.sum(F.when(~F.col("rejected"), F.col("n")).otherwise(0)).alias("a"),
    )
    rows = sorted(tuple(row) for row in bins.collect())
    total_r, total_a = sum(r for _, r, _ in rows), sum(a for _, _, a in rows)
    if not total_r or not total_a:
        return 0.0

    def step(state: tuple, row: tuple) -> tuple:
        best, r_below, a_below = state
        bin_, r, a = row
        r_below, a_below = r_below + r, a_below + a
        gain = a_below / total_a - r_below / total_r
        return max(best, (gain, (bin_ + 1) / BINS_PER_UNIT)), r_below, a_below

    return reduce(step, rows, ((0.0, rows[0][0] / BINS_PER_UNIT), 0, 0))[0][1]


def judged_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``verdict`` is ``allow`` or ``block``: the rule's, else the model's.  ``score`` is null
    where a rule decided.  Without examples of both classes, and for missing or empty URLs,
    the model allows.  Repeated rows stay repeated.
    """
    ruled = with_rule(pages, rules)
    urls = staged(
        ruled.where("url IS NOT NULL").groupBy("url").agg(F.first("verdict").alias("verdict"), F.count("*").alias("n")), "urls"
    )
    examples = urls.where("verdict IS NOT NULL").select("url", "n", (F.col("verdict") == "block").alias("rejected"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_SHARE)) == 0
    models = character_models(examples.where(~held_out))
    threshold = best_threshold(scored(examples.where(held_out), models))
    unruled = scored(urls.where("verdict IS NULL").select("url"), models)
    verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return ruled.join(unruled, "url", "left").withColumn("verdict", F.coalesce("verdict", verdict))


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judged_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
