"""Secrets in texts: known formats, and tokens that pass as random.

Everything is a column expression. Texts are split at a pattern, and the lengths of the parts between
matches give each match its place in code points. Long tokens of letters and digits go through a battery
of randomness tests on the alphabet they seem to be written in: chi-squared for even use of the alphabet,
runs above and below its middle, and serial correlation. Tokens with both cases or marks are also tested for
the habits of ordinary names: letters that are common in words, and few changes between words and numbers. Tokens for which randomness is rejected are ordinary text, with the false discovery rate held over each document's tokens (Benjamini-Hochberg). A token
too short for the tests to tell ordinary text apart is not reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.sources.tables import scan_raw

# Kinds in their order of report: pattern (group 1 is the value), and the least length of the value.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM = "random"
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings from the narrowest: a token is taken for the first that has all its letters.
_ENCODINGS = [
    ("^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", _UPPER + "234567"),
    ("^[A-Za-z0-9]+$", _UPPER + _LOWER + _DIGITS),
    ("^[A-Za-z0-9_-]+$", _UPPER + _LOWER + _DIGITS + "-_"),
    ("", _UPPER + _LOWER + _DIGITS + "+/-_"),
]
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
REJECT_RATE = 0.01
_ORDINARY_REPEAT = 0.1  # chance that two letters of an ordinary token are equal
_ORDINARY_HABIT = 0.86  # what each letter of an ordinary name adds to the test of habits, in standard deviations
# How common letters are in words, in percent, a to z.
_COMMON = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1]
_FOLLOWS = (3 * 26**2 + 10**2) / 62**2  # chance that two random letters go on with a word or number
_ONE_CASE_LENGTH = 20  # without both cases, shorter tokens are too often ordinary names


def _least_length(alphabet: str) -> int:
    """The length from which the tests tell random tokens of an alphabet from ordinary ones."""
    k = len(alphabet)
    even = 3.5 * math.sqrt(2 * (k - 1)) / (k * _ORDINARY_REPEAT - 1)
    if not {"A", "a"} <= set(alphabet):
        return max(math.ceil(even), _ONE_CASE_LENGTH)
    return math.ceil(max(even, (3.4 / _ORDINARY_HABIT) ** 2))


_LEAST = {letters: _least_length(letters) for _, letters in _ENCODINGS}
_TOKEN_LENGTH = min(_LEAST.values())
_TOKEN = rf"([A-Za-z0-9+/_-]{{{_TOKEN_LENGTH},}})"
MASK = "[secret]"


def find_spans(text: Column, kind: str, rank: int, pattern: str, least: int) -> Column:
    """Places of the leftmost matches whose value has ``least`` characters."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"),
    )

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value")))
        good = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], span.cast(_SPAN))).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(_SPAN)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _tail(z: Column) -> Column:
    """The upper tail of the normal distribution, by its logistic approximation."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), 1.5976 * z + 0.07056 * z * z * z))))


def randomness(value: Column) -> Column:
    """``p`` (how well the token passes as random) and ``telling`` (long enough to tell), as a struct."""
    alphabet = F.coalesce(*[F.when(value.rlike(pattern), F.lit(letters)) for pattern, letters in _ENCODINGS])
    n, k = F.length(value).cast("double"), F.length(alphabet).cast("double")
    letters = F.split(value, "")
    places = F.transform(letters, lambda c: F.position(c, alphabet) - 1)
    zero = F.lit(0.0)
    squares = F.aggregate(F.array_distinct(letters), zero, lambda s, c: s + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    free = k - 1
    chi = F.pow((k / n * squares - n) / free, F.lit(1 / 3))
    uneven = (chi - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    pairs = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    crossings = F.aggregate(pairs, zero, lambda s, p: s + ((p["a"] * 2 >= k) != (p["b"] * 2 >= k)).cast("double"))
    runs = F.abs(crossings - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    middle = (k - 1) / 2
    serial = F.aggregate(pairs, zero, lambda s, p: s + (p["a"] - middle) * (p["b"] - middle)) / ((k * k - 1) / 12) / F.sqrt(n - 1)
    # Marks between the words of a name are of no kind.
    kinds = F.regexp_replace(F.translate(value, "+/_-", ""), "[A-Z]", "A")
    kinds = F.regexp_replace(F.regexp_replace(kinds, "[a-z]", "a"), "[0-9]", "0")
    size = F.length(kinds).cast("double")
    changes = size - F.length(F.regexp_replace(kinds, "A(?=0)|a(?=[A0])|0(?=[Aa])", "")).cast("double")
    steps = F.greatest(size - 1, F.lit(1.0))
    steady = (steps * (1 - _FOLLOWS) - changes) / F.sqrt(steps * _FOLLOWS * (1 - _FOLLOWS))
    logs = [math.log(c) for c in _COMMON]
    mean = sum(logs) / 26
    spread = math.sqrt(sum((x - mean) ** 2 for x in logs) / 26)
    weights = F.array(F.lit(0.0), *[F.lit((x - mean) / spread) for x in logs])
    common = F.aggregate(F.split(F.lower(value), ""), zero, lambda s, c: s + F.get(weights, F.position(c, F.lit(_LOWER))))
    common = common / F.sqrt(F.greatest(F.length(F.replace(kinds, F.lit("0"), F.lit(""))), F.lit(1)))
    mixed = value.rlike("[A-Z]") & value.rlike("[a-z]") | value.rlike("[+/_-]")
    least = F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(F.abs(serial)))
    enough = F.coalesce(*[F.when(alphabet == letters, F.lit(length)) for letters, length in _LEAST.items()])
    telling = F.when(mixed, size >= enough).otherwise(n >= F.greatest(enough, F.lit(_ONE_CASE_LENGTH)))
    return F.struct(F.least(F.lit(1.0), 3 * least, F.when(mixed, _tail((steady + common) / math.sqrt(2)))).alias("p"), telling.alias("telling"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secret_spans``: start, end (exclusive, in code points) and kind of each secret in ``text``.

    A NULL text has none. All columns and repeated rows are kept; a column named ``secret_spans`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(*[find_spans(text, kind, i, *rule) for i, (kind, rule) in enumerate(PATTERNS.items())])
    tokens = F.filter(
        find_spans(text, RANDOM, len(PATTERNS), _TOKEN, _TOKEN_LENGTH),
        lambda t: t["value"].rlike("[0-9]") & t["value"].rlike("[A-Za-z]"),
    )
    names = [c for c in docs.columns if c != "secret_spans"]
    row = F.struct(*names).alias("row")
    found = docs.select(row, known.alias("known"), tokens.alias("tokens"))
    apart = F.filter("tokens", lambda t: ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    found = found.select("row", "known", apart.alias("tokens"))
    found = found.select("row", "known", F.transform("tokens", lambda t: F.struct(t.alias("span"), randomness(t["value"]).alias("test"))).alias("tokens"))
    ranked = F.array_sort(F.transform("tokens", lambda t: t["test"]["p"]))
    found = found.withColumn("ranked", ranked)
    limits = F.transform("ranked", lambda p, i: F.when(p <= REJECT_RATE * (i + 1) / F.size("ranked"), p).otherwise(-1.0))
    found = found.withColumn("rejected", F.coalesce(F.array_max(limits), F.lit(-1.0)))
    random = F.filter("tokens", lambda t: t["test"]["telling"] & (t["test"]["p"] > F.col("rejected")))
    spans = F.array_sort(F.concat("known", F.transform(random, lambda t: t["span"])))
    return found.select("row.*", F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("secret_spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; texts without secrets stay as they are."""

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.struct(span["end"].alias("at"), F.concat(done["out"], before, F.lit(MASK)).alias("out"))
        inside = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))
        return F.when(span["start"] < done["at"], inside).otherwise(new)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("secret_spans", start, cut, lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    found = secret_spans(docs)
    return found.withColumn("text", F.when(F.size("secret_spans") > 0, masked).otherwise(F.col("text"))).drop("secret_spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each of ``documents``."""
    found = secret_spans(scan_raw(spark, folder, "documents").select("doc_id", "text"))
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("secret_spans", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *counts, F.sha2(write(base), 256).alias("base_sha256"), write(F.col("secret_spans")).alias("spans"))
