"""URL rules: a blocked Bloom filter passes possible hits on to an exact hash join.

A rule names a host and the start of a path.  It fits the host and its
subdomains.  Each URL has a few canonical forms that a rule could have, one for
each host length and path length among the rules.  The filter is a table of
64-bit blocks; a form survives if its bits are set in its block, and the exact
join with the rules then removes false positives.  Everything is DataFrame
expressions and joins.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 4
RULES_PER_BLOCK = 4


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Lower-cased host and path; both are empty for null or where ``://`` is missing."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _place(blocks: int) -> tuple[F.Column, F.Column]:
    """A form's block and the bits that stand for it there."""
    key = F.xxhash64("rule_host", "rule_path")
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        shift = F.shiftrightunsigned(key, 6 * i).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), shift))
    return F.pmod(F.shiftrightunsigned(key, 24), F.lit(blocks)), bits


def bloom_blocks(rules: DataFrame, blocks: int) -> DataFrame:
    """The filter: one row for each block that has any bit set."""
    block, bits = _place(blocks)
    return rules.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(
        F.bit_or("bits").alias("filled"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, the rule that decides and its verdict.

    ``rules`` needs rule_host, rule_path and verdict.  The longest fitting rule (host and path
    together, then the longer host, then a block) wins; ``default`` holds where none
    fits.  Rows with null or repeated ids or URLs are each judged.  ``pages`` may not have columns
    called host, path, rule or verdict.
    """
    rules = rules.dropDuplicates(["rule_host", "rule_path", "verdict"])
    shape = rules.agg(
        F.count("*").alias("n"),
        F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.collect_set(F.length("rule_path")).alias("lengths")).first()  # distinct lengths only
    blocks = shape["n"] // RULES_PER_BLOCK + 1
    host, path = split_url(F.col("url"))
    parted = pages.withColumns({"host": host, "path": path})
    hosts = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in sorted(shape["labels"]))))
    paths = F.array_distinct(F.array(*(F.substring("path", 1, n) for n in sorted(shape["lengths"]))))
    hosts, paths = hosts.cast("array<string>"), paths.cast("array<string>")  # also without any rule
    forms = (parted.select("host", "path").distinct()
             .withColumn("rule_host", F.explode(hosts)).withColumn("rule_path", F.explode(paths)))
    block, bits = _place(blocks)
    possible = (forms.withColumns({"block": block, "bits": bits}).join(bloom_blocks(rules, blocks), "block")
                .where(F.col("filled").bitwiseAND(F.col("bits")) == F.col("bits")))
    ranked = F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"),
                      F.length("rule_host").alias("host_size"), (F.col("verdict") == "block").alias("blocks"),
                      F.concat("rule_host", "rule_path").alias("rule"), "verdict")
    decided = (possible.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path")
               .agg(F.max(ranked).alias("best")))
    return (parted.join(decided, ["host", "path"], "left")
            .select(*(parted[c] for c in pages.columns), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
