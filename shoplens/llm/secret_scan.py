"""Find credentials in texts: by their form, and by how random they look.

Three patterns find assigned values, access keys and long hexadecimal strings.
Other long tokens go through a battery of randomness tests for the encoding
they seem to be in: chi-squared uniformity over its alphabet, runs above and
below the middle of the alphabet, and serial correlation.  Ordinary tokens
fail them.  How small a p-value must be to call a token ordinary is settled
for each class of lengths over the whole corpus by the Benjamini-Hochberg
rule, so that at most ``MISSES`` of the tokens set aside are random ones.
Tokens that remain are reported as secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm import spans as S
from shoplens.llm import text as T
from shoplens.session import run_dir

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex"]
#: A token that may be an encoded secret: 20 characters or more with both a letter and a digit, touching nothing found before.
TOKEN = r"(?<![\x00A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}+(?!\x00)"
ENCODINGS = {
    "0123456789abcdef": r"^[0-9a-f]+$",
    "0123456789ABCDEF": r"^[0-9A-F]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": r"^[A-Z2-7]+$",
    "0123456789abcdefghijklmnopqrstuvwxyz": r"^[0-9a-z]+$",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz": r"^[0-9A-Za-z]+$",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/": r"^[0-9A-Za-z+/]+$",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_": r"^[0-9A-Za-z_-]+$",
}
#: Share of random tokens among those set aside as ordinary, at most.
MISSES = 0.01
#: Upper ends of the length classes; longer tokens are one more class.
LENGTHS = [24, 32, 48, 64, 128]
STEPS_PER_DECADE, LAST_STEP = 10, 200
MARK = "[SECRET]"


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to within 0.0002."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _uniformity(token: Column, alphabet: Column) -> Column:
    """P-value of the chi-squared test that all letters of the alphabet are equally likely."""
    k, n = F.length(alphabet), F.length(token)
    letters = F.transform(F.sequence(F.lit(1), k), lambda i: F.substring(alphabet, i, F.lit(1)))
    squares = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    free = k - 1
    cube = F.pow((squares * k / n - n) / free, F.lit(1 / 3))
    return _tail((cube - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))


def _order_tests(token: Column, alphabet: Column) -> Column:
    """The smaller p-value of the runs test and the lag-one serial correlation, each two-sided."""
    k, n = F.length(alphabet), F.length(token)
    middle = (k - 1) / 2.0
    values = F.transform(F.split(token, "(?!^)(?!$)"), lambda c: F.instr(alphabet, c) - 1 - middle)
    start = F.struct(F.lit(None).cast("double").alias("last"), *(F.lit(0.0).alias(x) for x in ("runs", "high", "sum", "square", "lag")))

    def add(a: Column, v: Column) -> Column:
        turn = F.when(a["last"].isNull() | ((a["last"] > 0) != (v > 0)), 1.0).otherwise(0.0)
        return F.struct(
            v.alias("last"), (a["runs"] + turn).alias("runs"), (a["high"] + (v > 0).cast("double")).alias("high"), (a["sum"] + v).alias("sum"),
            (a["square"] + v * v).alias("square"), (a["lag"] + F.coalesce(a["last"], F.lit(0.0)) * v).alias("lag"),
        )

    def finish(a: Column) -> Column:
        high, low = a["high"], n - a["high"]
        product = 2 * high * low
        spread = F.sqrt(product * (product - n) / (n * n * (n - 1.0)))
        runs = F.when(spread > 0, F.abs(a["runs"] - product / n - 1) / spread).otherwise(8.0)
        mean = a["sum"] / n
        variance = a["square"] / n - mean * mean
        serial = F.when(variance > 0, F.abs((a["lag"] / n - mean * mean) / variance) * F.sqrt(n.cast("double"))).otherwise(8.0)
        return F.least(F.lit(1.0), 2 * _tail(F.greatest(runs, serial)))

    return F.aggregate(values, start, add, finish)


def _tested(token: Column) -> Column:
    """Length class and step of the p-value of one token; the three tests share the error between them."""
    encoding = F.coalesce(*(F.when(token.rlike(form), F.lit(alphabet)) for alphabet, form in ENCODINGS.items()), F.lit(list(ENCODINGS)[4]))
    value = F.least(F.lit(1.0), 3 * F.least(_uniformity(token, encoding), _order_tests(token, encoding)))
    step = F.least(F.lit(LAST_STEP), F.floor(-F.log10(F.greatest(value, F.lit(1e-30))) * STEPS_PER_DECADE)).cast("int")
    group = sum(((F.length(token) > most).cast("int") for most in LENGTHS), F.lit(0))
    return F.struct(group.alias("group"), step.alias("step"))


def find_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``base`` and ``tokens``, the spans of each whole text before any decision, and the columns ``keep`` as ``document``."""
    text = F.coalesce("text", F.lit(""))
    assign = F.arrays_zip(S.find_all(text, ASSIGN).alias("span"), F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)).alias("secret"))
    assign = F.transform(F.filter(assign, lambda x: F.length(x["secret"]) >= 6), lambda x: x["span"])
    found = docs.select(F.struct(*keep).alias("document"), text.alias("text"), assign.alias("assign"), *(S.find_all(text, p).alias(n) for n, p in (("access", ACCESS), ("hex", HEX))))
    base = F.concat(*(S.of_kind(F.col(kind), kind, k) for k, kind in enumerate(KINDS)))
    found = found.select("document", "text", F.array_sort(F.transform(base, lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("base"))
    blanked = F.when(F.size("base") > 0, S.blank(F.col("text"), F.col("base"))).otherwise(F.col("text"))
    found = found.select("document", "base", blanked.alias("rest"))
    tokens = F.transform(S.find_all(F.col("rest"), TOKEN), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), _tested(t["value"]).alias("test")))
    return found.select("document", "base", tokens.alias("tokens"))


def ordinary_from(found: DataFrame) -> dict[int, int]:
    """For each length class, the step of the p-value from which a token counts as ordinary."""
    counts = found.select(F.explode("tokens.test").alias("test")).groupBy("test.group", "test.step").count()
    # One row for each class and step at most, so the windows below are small whatever the corpus.
    smaller = Window.partitionBy("group").orderBy(F.desc("step"))
    share = F.sum("count").over(smaller) / F.sum("count").over(Window.partitionBy("group"))
    limit = F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_DECADE) <= MISSES * share
    rows = counts.withColumn("rejected", limit).where("rejected").groupBy("group").agg(F.min("step").alias("step")).collect()
    return {r.group: r.step for r in rows}


def scan_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``base`` and ``added``, arrays of spans, for each whole text, and the columns ``keep`` as ``document``.

    What the patterns find is written once to the shared folder, since the
    decision about other tokens needs counts over all of it.  A null text counts as empty and has no spans.  Each input row gives one
    row, repeated rows and rows without an id too.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "secret_scan")
    find_secrets(docs, keep).write.parquet(path)
    found = spark.read.parquet(path)
    limits = ordinary_from(found)
    ordinary = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.create_map(F.lit(-1), F.lit(0))
    kept = F.filter("tokens", lambda t: t["test"]["step"] < F.coalesce(ordinary[t["test"]["group"]], F.lit(LAST_STEP + 1)))
    added = F.transform(kept, lambda t: F.struct(t["start"].alias("start"), F.lit(len(KINDS)).alias("order"), t["end"].alias("end"), F.lit("random").alias("kind")))
    return found.select("document", "base", added.alias("added"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret in their texts replaced by a mark."""
    found = scan_secrets(docs, docs.columns)
    marked = F.transform(F.concat("base", "added"), lambda s: s.withField("kind", F.lit(MARK)))
    text = S.mask(F.col("document.text"), marked)
    return found.select(F.col("document").withField("text", text).alias("document")).select("document.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of all secrets in every document, with counts by kind."""
    found = scan_secrets(T.read_table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select(
        "document.doc_id",
        *(S.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(S.render(F.col("base")), 256).alias("base_sha256"),
        S.render(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )
