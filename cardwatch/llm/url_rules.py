"""Allow and block rules for page addresses, looked up through a blocked Bloom filter.

A rule names a host and the beginning of a path. It fits that host and all its subdomains, and
the longest fitting rule decides. Every address has a few rules that could fit: each ending of
its host with each beginning of its path. A Bloom filter of the listed rules discards nearly all
of these, and an exact hash join with the list removes its false positives. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_WORDS = 4  # a block of the filter is four longs, 256 bits
BITS_PER_RULE = 16
# The filter and the list are broadcast up to this many rules; longer lists are joined by shuffling.
BROADCAST_RULES = 200_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z as a-z."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    """The address behind its first ``://``; empty for null and for text without one."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """The host, path, deciding rule and verdict of every page address.

    ``rules`` has the string columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). Rules
    with a null are ignored, and ``block`` wins where one rule is listed with both verdicts.

    Returns one row per input row: ``id``, ``host``, ``path``, ``rule`` (host and path of the longest
    fitting rule, else null) and ``verdict`` (the rule's, else ``otherwise``). An address that is null
    or has no ``://`` has an empty host and path.
    """
    listed = (
        rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
        .dropna()
        .groupBy("rule_host", "rule_path")
        .agg(F.max("verdict").alias("rule_verdict"))
    )
    # One row: the size of the list, and the few shapes (labels in the host, length of the path) in it.
    labels, length = F.size(F.split("rule_host", r"\.")), F.length("rule_path")
    size, shapes = listed.agg(F.count("*"), F.collect_set(F.struct(labels.alias("labels"), length.alias("length")))).first()
    small = F.broadcast if size <= BROADCAST_RULES else (lambda df: df)

    judged = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    addresses = judged.select("host", "path").distinct()
    possible = _could_fit(addresses, shapes)
    blocks = max(1, -(-size * BITS_PER_RULE // (64 * BLOCK_WORDS)))
    hits = _pass_filter(possible, small(_bloom_filter(listed, blocks)), blocks)
    # Fitting rules of one address have different lengths or hosts, so one of them is the longest.
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    decided = hits.join(small(listed), ["rule_host", "rule_path"]).groupBy("host", "path").agg(F.max(rank).alias("best"))
    # Dealt anew before the join: adaptive execution splits a hot address only in a shuffle made for the join.
    return judged.join(decided.repartition("host", "path", "best.rule"), ["host", "path"], "left").select(
        "id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def _could_fit(addresses: DataFrame, shapes: list) -> DataFrame:
    """Each address with the hosts and paths of all rules, of the listed shapes, that would fit it."""
    by_labels: dict[int, list[int]] = {}
    for shape in shapes:
        by_labels.setdefault(shape.labels, []).append(shape.length)
    shape_rows = F.array(
        *(
            F.struct(F.lit(n).alias("labels"), F.array(*map(F.lit, sorted(lengths))).alias("lengths"))
            for n, lengths in sorted(by_labels.items())
        )
    ) if shapes else F.expr("array_repeat(struct(0 as labels, array(0) as lengths), 0)")
    found = addresses.withColumn("shape", F.explode(shape_rows)).withColumn("parts", F.split("host", r"\."))
    found = found.filter(F.size("parts") >= F.col("shape.labels"))
    return found.select(
        "host",
        "path",
        F.array_join(F.slice("parts", -F.col("shape.labels"), F.col("shape.labels")), ".").alias("rule_host"),
        F.explode(F.filter("shape.lengths", lambda n: n <= F.length("path"))).alias("length"),
    ).select("host", "path", "rule_host", F.substring(F.col("path"), F.lit(1), F.col("length")).alias("rule_path"))


def _slots(blocks: int) -> list[Column]:
    """The filter block of a rule, and its two bits in each word of the block."""
    spread = F.xxhash64("rule_path", "rule_host")
    words = []
    for k in range(BLOCK_WORDS):
        first, second = (F.shiftrightunsigned(spread, 12 * k + s).bitwiseAND(F.lit(63)).cast("int") for s in (0, 6))
        words.append(F.call_function("shiftleft", F.lit(1).cast("long"), first).bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), second)).alias(f"bits{k}"))
    return [F.pmod(F.xxhash64("rule_host", "rule_path"), F.lit(blocks)).alias("block"), *words]


def _bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The blocks of the filter that hold a bit, each with its words."""
    words = [F.bit_or(f"bits{k}").alias(f"word{k}") for k in range(BLOCK_WORDS)]
    return listed.select(*_slots(blocks)).groupBy("block").agg(*words)


def _pass_filter(possible: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The possible rules whose bits are all set."""
    probes = possible.select("*", *_slots(blocks))
    hit = F.lit(True)
    for k in range(BLOCK_WORDS):
        hit &= F.col(f"word{k}").bitwiseAND(F.col(f"bits{k}")) == F.col(f"bits{k}")
    return probes.join(bloom, "block").filter(hit).select("host", "path", "rule_host", "rule_path")
