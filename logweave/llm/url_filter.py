"""Allow or block pages by URL: listed rules first, boosted trees on lexical features for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm import boosting
from logweave.llm.boosting import BoostedTrees
from logweave.llm.storage import stored

FEATURES = ["length", "host_length", "depth", "host_parts", "digit_share", "entropy", "parameters", "hyphens", "suffix_share", "suffix_count"]
FOLDS = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path.

    The host runs from the first :// to the next /, ?, # or the end, with A-Z
    lower-cased; the path from there to the next ?, # or the end.  Both are
    empty for null and for text without ://.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = F.coalesce(F.when(url.contains("://"), F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1)), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1), upper, lower), F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule (verdict, "host/path") that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains, where the path begins with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, name in sorted(rules, key=lambda r: len(r[1])):
        site, _, start = name.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


class UrlModel:
    """Boosted trees with the share of blocked URLs per host suffix in the labelled ones."""

    def __init__(self, trees: BoostedTrees, suffixes: DataFrame):
        self.trees, self.suffixes = trees, suffixes

    @classmethod
    def fit(cls, labelled: DataFrame, url: str = "url", label: str = "blocked", rows: int | None = None, precision: float = 0.95) -> UrlModel:
        """Fit on every labelled URL; rows without a label are left out.

        With `rows`, about that many URLs of each label are used, chosen by a
        hash of the URL and weighted by how many they stand for.
        """
        known = labelled.select(F.col(url).alias("url"), F.col(label).cast("int").alias("blocked")).filter("blocked IS NOT NULL")
        share = F.lit(1.0)
        if rows is not None:
            for value, n in known.groupBy("blocked").count().collect():
                share = F.when(F.col("blocked") == value, min(1.0, rows / n)).otherwise(share)
            known = known.filter(boosting.chosen("url", share))
        some = stored(known.withColumn("weight", 1 / share), "labelled-urls")
        some = some.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
        folds = some.groupBy(_suffix(url_parts(F.col("url"))[0]).alias("suffix"), "fold").agg(F.sum(F.col("blocked") * F.col("weight")).alias("b"), F.sum("weight").alias("n"))
        folds = stored(folds, "suffix-folds")
        whole = folds.groupBy("suffix").agg(F.sum("b").alias("all_b"), F.sum("n").alias("all_n"))
        suffixes = stored(whole.select("suffix", (F.col("all_b") / F.col("all_n")).alias("suffix_share"), F.col("all_n").alias("suffix_count")), "suffixes")
        # A row learns from the other folds how its suffix is judged: its own label must not be among its features.
        rest = F.col("all_n") - F.col("n")
        others = folds.join(whole, "suffix").filter(rest > 0).select("suffix", "fold", ((F.col("all_b") - F.col("b")) / rest).alias("suffix_share"), rest.alias("suffix_count"))
        others = stored(others, "other-folds")
        trees = boosting.fit(_with_features(some, others, ["suffix", "fold"]), "blocked", FEATURES, precision, "url", weight="weight")
        return cls(trees, suffixes)

    def score(self, urls: DataFrame) -> DataFrame:
        """urls with one more column, score; it must have a column url."""
        return _with_features(urls, self.suffixes).withColumn("score", self.trees.score(F.col)).drop(*FEATURES, "suffix")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: UrlModel, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per row of pages: page_id, host, path, rule, verdict, score.

    verdict is that of the longest rule that fits; without one, the model's:
    block from its threshold on, else allow.  Null and odd URLs have an empty
    host and path and are judged by the model.  Other columns are ignored.
    """
    scored = model.score(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")))
    host, path = url_parts(F.col("url"))
    parts = scored.select("page_id", host.alias("host"), path.alias("path"), "score")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    guess = F.when(F.col("score") >= model.trees.threshold, "block").otherwise("allow")
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, guess).alias("verdict"), "score")


def labels_from_words(urls: DataFrame, blocked: Sequence[str]) -> DataFrame:
    """Rows (url, blocked): whether a part of the URL's host is one of a list of words that give such sites away."""
    return urls.select("url", url_parts(F.col("url"))[0].rlike(r"(?:^|[.-])(?:" + "|".join(blocked) + r")(?:$|[.-])").alias("blocked"))


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def _with_features(urls: DataFrame, suffixes: DataFrame, on: Sequence[str] = ("suffix",)) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = url_parts(url)
    n = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(letters, F.lit(0.0), lambda total, c: total + _information((F.length(url) - F.length(F.replace(url, c))) / n))
    rows = urls.select(
        "*", _suffix(host).alias("suffix"), F.length(url).alias("length"), F.length(host).alias("host_length"),
        F.size(F.split(path, "/")).alias("depth"), F.size(F.split(host, r"\.")).alias("host_parts"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / n).alias("digit_share"), entropy.alias("entropy"),
        F.size(F.regexp_extract_all(url, F.lit("[?&]"), F.lit(0))).alias("parameters"),
        (F.length(host) - F.length(F.replace(host, F.lit("-")))).alias("hyphens"))
    # The suffixes grow with the labelled URLs, so their stored size decides how they are joined.
    return rows.join(suffixes, list(on), "left").fillna(0.0, ["suffix_share", "suffix_count"])


def _information(share: Column) -> Column:
    return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)
