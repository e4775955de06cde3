"""Allowing and blocking of web addresses by a list of hosts and paths.

An address can only match a listed entry if one of its keys is listed: a suffix of its host
with a prefix of its path.  A blocked Bloom filter of the listed keys (a table of 256-bit
blocks; a key sets eight bits of one block) lets through the few keys that may be listed, and
an exact join removes those that only seemed so.  The filter's size has a fixed bound; a list
beyond it only lets more keys through to the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from adoptlens.llm.lineage import cut

#: Blocks of the largest filter: 32 MB of bits.
MAX_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 16


def host_of(url: Column) -> Column:
    """From the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _words(key: Column) -> list[Column]:
    """The four 64-bit words of a key's block, with the key's two bits in each."""
    bit = lambda k: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {6 * k}) & 63 as int))")
    return [bit(2 * k).bitwiseOR(bit(2 * k + 1)).alias(f"w{k}") for k in range(4)]


def _hashed(df: DataFrame, blocks: int) -> DataFrame:
    return (df.withColumn("hash", F.xxhash64("key"))
            .withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(blocks)).cast("int")))


def filter_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """Pages with `host`, `path`, the longest matching `rule` and its `verdict`.

    `listed` has canonical `host`, `path` and `verdict`.  An entry matches its host and all
    subdomains, if the address's path starts with the entry's.  Of several, the longest wins; an
    entry listed with two verdicts blocks.  Addresses that match nothing, null ones included,
    have a null rule and the `default` verdict.  Columns of `pages` with those names are
    replaced."""
    entries = cut(listed.where("host is not null and path is not null").groupBy(F.concat("host", "path").alias("key"))
                  .agg(F.max("verdict").alias("listed_verdict"), F.max(F.length("path")).alias("path_length")))
    size = entries.count()
    blocks = max(1, min(MAX_BLOCKS, size // KEYS_PER_BLOCK))
    # Lengths of listed paths: no more of them than characters in the longest one.
    lengths = sorted(r[0] for r in entries.select("path_length").distinct().collect())
    bloom = (_hashed(entries, blocks).select("block", *_words(F.col("hash")))
             .groupBy("block").agg(*[F.bit_or(f"w{k}").alias(f"has{k}") for k in range(4)]))

    taken = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    packed = pages.select(F.struct(*taken).alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # The same address on many pages is judged once.
    hosts = F.expr("transform(filter(sequence(1, length(host)), i -> i = 1 or substring(host, i - 1, 1) = '.'),"
                   " i -> substring(host, i))")
    keys = (packed.where("host != ''").select("host", "path").distinct()
            .select("host", "path", F.explode(hosts).alias("suffix"))
            .select("host", "path", "suffix", F.explode(F.array(*[F.lit(n) for n in lengths] or [F.lit(-1)])).alias("n"))
            .where((F.col("n") >= 0) & (F.length("path") >= F.col("n")))
            .select("host", "path", F.expr("concat(suffix, substring(path, 1, n))").alias("key")))
    maybe = (_hashed(keys, blocks).select("host", "path", "key", "block", *_words(F.col("hash")))
             .join(F.broadcast(bloom), "block").where(" and ".join(f"w{k} & has{k} = w{k}" for k in range(4))))
    best = (maybe.select("host", "path", "key").join(entries, "key").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("key").alias("n"), F.col("key").alias("rule"), "listed_verdict")).alias("best"))
            .select(F.xxhash64("host", "path").alias("address"), F.col("host").alias("h"), F.col("path").alias("p"), "best"))
    same = (F.xxhash64(packed["host"], packed["path"]) == best["address"]) & (packed["host"] == best["h"]) & (packed["path"] == best["p"])
    return packed.join(best, same, "left").select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.listed_verdict", F.lit(default)).alias("verdict"))
