"""Judge page addresses by rules and a block list of hosts and paths, however long they are.

Rules decide first and compare urls as they are written.  Other urls are
brought to a canonical form and looked up in the block list.  For both, a
blocked Bloom filter of the listed addresses passes the few parts
of a url that may be listed to an exact hash join, which removes the false
positives.  The filter is at most ``MOST_BLOCKS`` words of 64 bits, whatever
the length of the list, so it can go to every task; a longer list only sends
more candidates to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import text as T

#: Words of the filter at most (8 MB), and bits set for each listed address.
MOST_BLOCKS = 1 << 20
BITS = 4
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Canonical addresses of spam, gambling, advertising and adult sites; subdomains count too.
BLOCKED = [
    (f"{site}.{domain}", "/")
    for site in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for domain in ("example.com", "example.net", "example.org")
]
#: Verdict for an address that neither a rule nor the block list holds.
UNLISTED = "allow"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z) and path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    plain = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(plain, F.lit("")), F.coalesce(path, F.lit(""))


def _decoded(part: Column) -> Column:
    """The part with its %-escapes resolved, or as it is if they are broken."""
    return F.when(F.contains(part, F.lit("%")), F.coalesce(F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))), part)).otherwise(part)


def canonical(host: Column, path: Column) -> tuple[Column, Column]:
    """One form for all spellings of an address.

    The host loses user name, port and needless dots and is in lower case; the
    path starts with a slash and has no escapes, empty folders, ``.`` or ``..``.
    """
    host = F.lower(_decoded(F.regexp_replace(F.regexp_replace(host, r"^(?s:.*)@", ""), r":[0-9]*$", "")))
    host = F.regexp_replace(F.regexp_replace(host, r"\.{2,}", "."), r"^\.|\.$", "")
    path = F.concat(F.lit("/"), F.regexp_replace(_decoded(path), r"^/", ""))
    steps = F.split(path, "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
    walked = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", up(done)).when(step.isin("", "."), done).otherwise(F.array_append(done, step)),
    )
    end = F.when((F.size(walked) > 0) & F.element_at(steps, -1).isin("", ".", ".."), "/").otherwise("")
    plain = F.concat(F.lit("/"), F.array_join(walked, "/"), end)
    return host, F.when(path.rlike(r"//|/\."), plain).otherwise(path)


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"^(?s:.*)/", 0)


def _key(host: Column, folder: Column) -> Column:
    return F.xxhash64(host, folder)


def _mask(key: Column) -> Column:
    """The bits of an address inside its word of the filter."""
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(key, 6 * k).bitwiseAND(63).cast("int")) for k in range(BITS)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return mask


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """The filter as rows of block number and 64-bit word."""
    key = F.col("key")
    block = F.pmod(F.shiftrightunsigned(key, 32), F.lit(blocks))
    return rules.select(_key(F.col("rule_host"), F.col("rule_folder")).alias("key")).groupBy(block.alias("block")).agg(F.bit_or(_mask(key)).alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """Host, path, longest fitting rule and verdict for each page.

    ``rules`` has the columns host, path and verdict.  A rule fits its host and
    all subdomains where the url's path starts with the rule's.  The longest
    rule wins; of equally long ones the longer host, then the first by name
    and verdict.  A url that no rule fits is blocked if its canonical form lies
    at or below an address of ``blocked`` (columns host and path); its rule
    stays null.  A url that is null or has no ``://`` fits none.  Rules and
    addresses with a null host or path are left out.  Each distinct page_id and url gives one
    row for each time it occurs; other columns are ignored.
    """
    host, path = canonical(F.col("host"), F.col("path"))
    addresses = blocked.select(host.alias("host"), path.alias("path"), F.lit("block").alias("verdict"), F.lit(True).alias("listed"))
    path = F.col("path")
    rules = rules.select("host", "path", "verdict", F.lit(False).alias("listed")).union(addresses.distinct())
    rules = rules.where("host is not null and path is not null").select(
        F.col("host").alias("rule_host"), path.alias("rule_path"), _folder(path).alias("rule_folder"), F.col("verdict").alias("rule_verdict"), "listed"
    )
    size = rules.agg(
        F.count("*").alias("n"),
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("rule_folder", "/"))), F.lit(0)).alias("depth"),
    ).first()
    blocks = min(MOST_BLOCKS, 1 << max(4, (int(size.n) // 4).bit_length()))

    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    # No rule has more host labels or folders than the longest, so deeper parts of a url need no look.
    labels = F.split("look.host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(size.labels))), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    parts = F.split("look.path", "/")
    heads = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(size.depth))), lambda n: F.concat(F.array_join(F.slice(parts, 1, n - 1), "/"), F.when(n > 1, "/").otherwise("")))
    distinct = urls.select("host", "path").distinct()
    plain_host, plain_path = canonical(F.col("host"), F.col("path"))
    forms = [F.struct("host", "path", F.lit(False).alias("listed")), F.struct(plain_host.alias("host"), plain_path.alias("path"), F.lit(True).alias("listed"))]
    distinct = distinct.withColumn("look", F.explode(F.array(*forms))).withColumn("listed", F.col("look.listed"))
    if not size.n:
        distinct = distinct.limit(0)
        tails = heads = F.array(F.lit(""))
    looks = distinct.withColumn("rule_host", F.explode(tails)).withColumn("rule_folder", F.explode(heads))
    key = _key(F.col("rule_host"), F.col("rule_folder"))
    looks = looks.withColumn("mask", _mask(key)).withColumn("block", F.pmod(F.shiftrightunsigned(key, 32), F.lit(blocks)))
    possible = looks.join(F.broadcast(bloom_filter(rules, blocks)), "block").where("word & mask = mask")
    fits = possible.join(rules, ["rule_host", "rule_folder", "listed"]).where("startswith(look.path, rule_path)")
    rule = F.concat("rule_host", "rule_path")
    order = F.struct("listed", -F.length(rule), -F.length("rule_host"), rule, "rule_verdict")
    best = fits.groupBy("host", "path").agg(F.min_by(F.struct(F.when(~F.col("listed"), rule).alias("rule"), "rule_verdict"), order).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(UNLISTED)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the crawl's rules for hosts and paths and the block list."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    blocked = spark.createDataFrame(BLOCKED, "host string, path string")
    return judge_urls(T.read_table(spark, tables_dir, "pages"), rules, blocked)
