"""Allowing and blocking URLs by rules, and by the words in them where no rule fits.

Names are often written together. A unigram model of the words in all URLs
splits them by the most likely segmentation (Viterbi); its counts are estimated
anew from the split names a few times. Multinomial naive Bayes scores the words
of host and path. URLs whose words include one from a
short list of unwanted subjects are the model's examples of what to block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.storage import stored
from voltaic.runtime import bounded_broadcast, checkpoint_root

#: Subjects that make a URL an example of what to block.
UNWANTED = (
    "ad", "ads", "adult", "bet", "bets", "betting", "bonus", "casino", "cheap", "clicks", "crack", "dating", "escort", "farm", "free",
    "gambling", "jackpot", "keygen", "loan", "loans", "payday", "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam",
    "torrent", "track", "tracker", "viagra", "warez", "win", "xxx",
)
#: Longest word that segmentation looks for.
LONGEST = 24
#: How often names are split and words counted anew.
ROUNDS = 3
#: What each letter of an unknown word costs, and the count that all unknown words have together.
LETTER, UNSEEN = math.log(10), 10_000
#: Most words or names that are sent to all executors; more are joined by a shuffle.
SENT_WORDS = 500_000

Rule = tuple[str, str]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null where none fits.

    A rule such as ``example.org/en/`` fits its host and all subdomains where the
    path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


class Segmenter:
    """Splits names into the most likely words of a unigram model.

    ``counts`` needs only the words that occur in the names; ``total`` is the
    count of all words.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        self.unknown = math.log((sum(counts.values()) if total is None else total) + UNSEEN)
        self.cost = {w: self.unknown - math.log(n) for w, n in counts.items()}

    def split(self, name: str) -> list[str]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            # An unknown word may be of any length, a known one has at most LONGEST letters.
            found = [(best[start] + self.unknown + LETTER * (end - start), start) for start in {0, *range(max(0, end - LONGEST), end)}]
            found += [(best[start] + self.cost[name[start:end]], start) for start in range(max(0, end - LONGEST), end) if name[start:end] in self.cost]
            cost, start = min(found)
            best.append(cost)
            back.append(start)
        out, end = [], len(name)
        while end:
            out.append(name[back[end]:end])
            end = back[end]
        return out[::-1]


def split_names(names: DataFrame) -> DataFrame:
    """The words of each name: ``name, words``.

    ``names`` has distinct names and ``n``, in how many places each was seen. As a
    name written together would else be a word for itself, one place is left out
    of a name's own count when it is split.
    """
    spark = names.sparkSession
    unwanted = spark.createDataFrame([(w,) for w in UNWANTED], "word string")
    parts = names.select("name", F.explode(F.array_distinct(F.expr(
        f"flatten(transform(sequence(1, length(name)), i -> transform(sequence(1, least({LONGEST}, length(name) - i + 1)), k -> substring(name, i, k))))"
    ))).alias("word"))
    counts = names.select(F.col("name").alias("word"), "n")
    for _ in range(ROUNDS):
        size = counts.agg(F.sum("n").alias("total"), F.count("*").alias("words")).first()
        total = size["total"] or 0
        typical = max(1, total // max(1, size["words"]))
        counts = counts.unionByName(unwanted.withColumn("n", F.lit(typical).cast("long"))).groupBy("word").agg(F.max("n").alias("n"))
        own = (F.col("word") == F.col("name")) & ~F.col("word").isin(*UNWANTED)
        known = parts.join(bounded_broadcast(counts, SENT_WORDS), "word").withColumn("n", F.col("n") - own.cast("int")).where("n > 0")
        known = known.groupBy("name").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("counts"))

        def split(batches: Iterator[pa.RecordBatch], total=total) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = zip(*(batch.column(c).to_pylist() for c in ("name", "known", "counts")))
                words = [Segmenter(dict(zip(k or (), n or ())), total).split(name) for name, k, n in known]
                yield pa.RecordBatch.from_arrays([batch.column("name"), batch.column("n"), pa.array(words, pa.list_(pa.string()))], ["name", "n", "words"])

        done = stored(names.join(known, "name", "left").mapInArrow(split, "name string, n long, words array<string>"), "split-names")
        counts = done.select(F.explode("words").alias("word"), "n").groupBy("word").agg(F.sum("n").alias("n"))
    return done.select("name", "words")


def judge_urls(pages: DataFrame, id_col: str, url_col: str, rules: list[Rule]) -> DataFrame:
    """A verdict for every URL: ``page_id, host, path, rule, verdict`` and ``score``.

    ``rules`` are ``(verdict, host/path)`` pairs; the longest fitting one decides.
    Elsewhere the verdict is ``block`` where the naive Bayes ``score`` (log odds of
    being unwanted) is above 0. A null URL, or one without ``://``, has an empty
    host and path and is allowed. Every input row gives one row; other columns are
    ignored.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host_names, path_names = (F.regexp_extract_all(c, F.lit(r"(\p{L}+)"), F.lit(1)) for c in (
        F.regexp_extract("host", r"^(.*)\.", 1), F.lower("path")))
    rows = stored(pages.select(F.col(id_col).cast("long").alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path")).select(
        F.monotonically_increasing_id().alias("row"), "page_id", "host", "path", host_names.alias("host_names"), path_names.alias("path_names")), "urls")
    # A name counts once for all hosts named so, and once for each other host with such a path.
    places = rows.select(F.lit("").alias("place"), F.explode("host_names").alias("name")).unionByName(
        rows.select("host", F.explode("path_names").alias("name")).select(
            F.when(F.col("host").contains(F.col("name")), "").otherwise(F.col("host")).alias("place"), "name"))
    names = stored(places.distinct().groupBy("name").agg(F.count("*").alias("n")), "url-names")
    words_of = bounded_broadcast(split_names(names), SENT_WORDS)
    found = rows.select("row", F.explode(F.concat("host_names", "path_names")).alias("name")).join(words_of, "name")
    found = found.groupBy("row").agg(F.flatten(F.collect_list("words")).alias("words"))
    unwanted = F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED)))
    rows = stored(rows.join(found, "row", "left").select(
        "page_id", "host", "path", F.coalesce("words", F.array().cast("array<string>")).alias("words"), F.coalesce(unwanted, F.lit(False)).alias("unwanted"),
        "row"), "url-words")
    classes = {r["unwanted"]: r["count"] for r in rows.groupBy("unwanted").count().collect()}
    seen = stored(rows.select("unwanted", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.when(F.col("unwanted"), 1)).alias("bad"), F.count(F.when(~F.col("unwanted"), 1)).alias("good")), "url-word-counts")
    size = seen.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("words")).first()
    bad, good = ((size[c] or 0) + size["words"] + 1 for c in ("bad", "good"))
    odds = seen.select("word", (F.log((F.col("bad") + 1) / bad) - F.log((F.col("good") + 1) / good)).alias("odds"))
    prior = math.log((classes.get(True, 0) + 1) / (classes.get(False, 0) + 1))
    scores = rows.select("row", F.explode("words").alias("word")).join(bounded_broadcast(odds, SENT_WORDS), "word").groupBy("row").agg(
        F.array_sort(F.collect_list("odds")).alias("odds"))  # in order, so that sums are the same in every run
    score = F.aggregate("odds", F.lit(prior), lambda total, x: total + x)
    scored = rows.join(scores, "row", "left").select("page_id", "host", "path", F.coalesce(score, F.lit(0.0)).alias("score"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return scored.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
