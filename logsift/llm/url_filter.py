"""Judging web addresses: explicit rules first, then the words in host and path.

Host names run words together, so they are first split into words: the split whose words
have the highest product of unigram probabilities, found by the Viterbi algorithm. A
multinomial naive Bayes classifier then weighs the words. It has no labelled addresses to
learn from; hosts that contain one of a short list of unmistakable words serve as examples
of unwanted ones, and what else these hosts have in their addresses is learned from them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from logsift.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words that hardly occur in the addresses of other than gambling, pill, sex, spam, fraud and advertising sites.
UNWANTED = """
ads adserver adult baccarat betting bets bingo blackjack bukkake camgirls casino casinos cialis clickbait cracks
erotic escort escorts gambling hentai jackpot keygen levitra lottery malware milf nude payday phishing pills poker
porn porno pornstar roulette sexcam sexy slots spam sportsbook spyware steroids tramadol viagra wager warez
webcams xanax xxx
""".split()
# Words that are often part of ordinary host names.
ORDINARY = """
about account app art auto baby bank best big blog blue book books business car care chat cheap city class cloud club
code community company cook daily data design digital direct doctor dream easy eco education energy expert family
farm fashion film first fit food forum free fresh fun game games garden gift global gold good great green group guide
health help home host hotel house image info inside job kids lab land law learn life link list live local love magazine
mail map market media medical mobile money movie music my net network news now office online open page paper park
party pet phone photo planet play plus point post power press pro project radio real review sale school science search
service shop site smart social soft solar space sport star start store story studio style super support team tech
test the time today tool top town toy track trade travel video view visit voice water way web week wiki win wine
woman work world your zone
""".split()
LONGEST_WORD = 24
SMOOTHING = 300.0
UNSEEN_COUNT = 0.05
SHORTEST_WORD = min(map(len, (*UNWANTED, *ORDINARY)))
EXAMPLES_PER_WORD = 2


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty for null and without ``://``."""
    def part(group: int) -> Column:
        return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)([^?#]*)", group)

    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits, or null.

    ``rules`` holds (verdict, rule) such as ("block", "example.com/en/"). A rule fits its
    host and all subdomains if the path starts with the rule's.
    """
    def fits(verdict: str, rule: str) -> Column:
        name, slash, start = rule.partition("/")
        fitting = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        return F.when(fitting, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))

    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.array_max(F.array(none, *[fits(*r) for r in rules]))


def split_letters(letters: str, known: dict[str, int], total: int) -> list[str]:
    """Split run-together letters into their likeliest words, given the counts of all ``known`` words in them."""
    def chance(word: str) -> float:
        if word in known:
            return math.log(known[word] / total)
        return -math.log(total) - 2.3 * len(word)  # a new word: ten times less likely with each letter

    best = [(0.0, 0)]
    for end in range(1, len(letters) + 1):
        best.append(max((best[s][0] + chance(letters[s:end]), s) for s in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(letters)
    while end:
        words.append(letters[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def _pieces(host: str, path: str) -> Column:
    return F.filter(F.split(F.lower(F.concat_ws("/", host, path)), "[^a-z]+"), lambda piece: piece != "")


def split_pieces(pieces: DataFrame) -> DataFrame:
    """The ``words`` of every distinct ``piece``, split by how many hosts use each word on its own."""
    common = pieces.where(F.length("piece").between(3, LONGEST_WORD)).groupBy(F.col("piece").alias("word")).agg(
        F.count("*").alias("n")).where("n > 1")
    sums = common.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    typical = max(10, sums[0] // (sums[1] + 1))
    given = [(word, typical) for word in sorted({*UNWANTED, *ORDINARY})]
    total = sums[0] + typical * len(given)
    counts = stored(common.union(pieces.sparkSession.createDataFrame(given, "word string, n long")).groupBy("word").agg(
        F.sum("n").alias("n")), "url-counts")

    @arrow_udf("array<string>")
    def split(letters: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([split_letters(text, {k["word"]: k["n"] for k in found or ()}, total)
                         for text, found in zip(letters.to_pylist(), known.to_pylist())], pa.list_(pa.string()))

    distinct = pieces.select("piece").distinct()
    lengths = F.sequence(F.lit(SHORTEST_WORD), F.lit(LONGEST_WORD))
    parts = F.flatten(F.transform(F.sequence(F.lit(1), F.length("piece")), lambda start: F.transform(
        F.filter(lengths, lambda n: start + n <= F.length("piece") + 1), lambda n: F.col("piece").substr(start, n))))
    known = distinct.select("piece", F.explode(F.array_distinct(parts)).alias("word")).join(counts, "word").groupBy("piece").agg(
        F.collect_list(F.struct("word", "n")).alias("known"))
    return stored(distinct.join(known, "piece", "left").select("piece", split("piece", "known").alias("words")), "url-splits")


def address_odds(urls: DataFrame) -> DataFrame:
    """Log odds that an address is unwanted, for every distinct ``host`` and ``path``.

    Words and their weights are learned from all addresses. Every host counts once for each of
    its words, however many pages it has.
    """
    addresses = urls.select("host", "path").distinct()
    pieces = stored(addresses.select("host", F.explode(_pieces("host", "path")).alias("piece")).distinct(), "url-pieces")
    splits = split_pieces(pieces)
    used = stored(pieces.join(splits, "piece").select("host", F.explode("words").alias("word")).distinct(), "url-host-words")
    unwanted = used.groupBy("host").agg(F.max(F.col("word").isin(UNWANTED)).alias("unwanted"))
    hosts = unwanted.agg(F.count_if("unwanted"), F.count_if(~F.col("unwanted"))).first()
    prior = math.log((hosts[0] + 1) / (hosts[1] + 1))
    seen = stored(used.join(unwanted, "host").groupBy("word").agg(
        F.sum(F.col("unwanted").cast("long")).alias("bad"), F.sum((~F.col("unwanted")).cast("long")).alias("good")), "url-words")
    sizes = seen.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    bad, good, distinct = sizes[0] + EXAMPLES_PER_WORD * len(UNWANTED), sizes[1], sizes[2] + len(UNWANTED)
    in_bad = F.col("bad") + F.when(F.col("word").isin(UNWANTED), EXAMPLES_PER_WORD).otherwise(0)
    ordinary = (F.col("good") + UNSEEN_COUNT) / (good + UNSEEN_COUNT * distinct)
    weights = seen.select("word", F.log((in_bad + SMOOTHING * ordinary) / (bad + SMOOTHING) / ordinary).alias("weight"))
    weighed = stored(splits.select("piece", F.explode("words").alias("word")).join(weights, "word").groupBy("piece").agg(
        F.sum("weight").alias("weight")), "url-weights")
    sums = addresses.select("host", "path", F.explode(_pieces("host", "path")).alias("piece")).join(weighed, "piece").groupBy(
        "host", "path").agg(F.sum("weight").alias("weight"))
    return addresses.join(sums, ["host", "path"], "left").select(
        "host", "path", (F.lit(prior) + F.coalesce("weight", F.lit(0.0))).alias("log_odds"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Verdict on the ``url`` of every page: page_id, host, path, rule, verdict (allow or block) and log_odds.

    The longest fitting rule decides; without one the classifier does. Log odds above 0 mean
    unwanted. An address without host and path is allowed.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = urls.join(address_odds(urls), ["host", "path"]).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("log_odds") > 0, "block").otherwise("allow")).alias("verdict"), "log_odds")
