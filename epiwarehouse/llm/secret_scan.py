"""Secrets in texts: known formats, and tokens that are too random to be anything else.

Known formats are matched by pattern. For the rest, every long token with a letter and a digit
takes three tests of randomness under the encoding its characters suggest (hexadecimal, base 32 or
base 64): whether the parts of the alphabet are used evenly (chi-squared), whether characters
change between letter cases and digits as often as chance has it (runs), and whether neighbouring
characters are unrelated (serial correlation). The three p-values are combined by Fisher's method.
A token is set aside as ordinary text when its p-value is at or below a limit; what remains is
reported as a secret. Two controls of false discoveries set the limit within each class of token
lengths, because short tokens give weaker evidence than long ones. The Benjamini-Hochberg procedure
keeps random tokens from being set aside. The other keeps ordinary tokens from being reported:
p-values of random tokens spread evenly, so any surplus of low ones comes from ordinary text, and
the limit rises until little of that surplus is left. Universally unique identifiers are random by
design but name things openly, so they are not tested.

Everything is built-in functions; texts are read once and never moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwarehouse.llm.documents import whole_text
from epiwarehouse.llm.text_spans import coverage, is_covered, of_kind, spans
from epiwarehouse.operators import materialize

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"
# Long tokens of the usual encodings that hold a digit and a letter.
TOKEN = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}"
)

# Equal-sized or known parts of each alphabet, whose use is compared with chance.
PARTS = {
    "hex": ["0123", "4567", "89", "abAB", "cdefCDEF"],
    "base32": ["ABCDEFGHI", "JKLMNOPQR", "STUVWXYZ", "0123456789"],
    "base64": [
        "ABCDEFGHIJKLM", "NOPQRSTUVWXYZ", "abcdefghijklm", "nopqrstuvwxyz", "0123456789",
    ],
}
# Chance of each part for one random character of the encoding.
SHARES = {
    "hex": [4 / 16, 4 / 16, 2 / 16, 2 / 16, 4 / 16],
    "base32": [9 / 32, 9 / 32, 8 / 32, 6 / 32],
    "base64": [13 / 62, 13 / 62, 13 / 62, 13 / 62, 10 / 62],
}
# Chance that two neighbouring random characters are of different sorts (upper, lower, digit).
CHANGES = {
    "hex": 1 - (10 / 16) ** 2 - (6 / 16) ** 2,
    "base32": 1 - (26 / 32) ** 2 - (6 / 32) ** 2,
    "base64": 1 - 2 * (26 / 62) ** 2 - (10 / 62) ** 2,
}
UUID = "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
LENGTH_CLASSES = (24, 32, 48, 64)
# Bins of p-values: bin n begins at exp(-n / 4) and goes down. Nearly all tokens in the first
# ``EVEN_BINS`` (p above 0.47) are random.
P_BINS = 400
EVEN_BINS = 3


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, by a logistic approximation."""
    z = F.least(F.greatest(z, F.lit(-12.0)), F.lit(12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _by_encoding(encoding: Column, values: dict[str, Column]) -> Column:
    chosen = F.when(encoding == "hex", values["hex"]).when(encoding == "base32", values["base32"])
    return chosen.otherwise(values["base64"])


def encoding_of(token: Column) -> Column:
    """The narrowest encoding that has all characters of a token."""
    return (
        F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
        .when(token.rlike("^[A-Z0-9]+=*$"), "base32")
        .otherwise("base64")
    )


def _chi_squared(token: Column, length: Column, name: str) -> Column:
    total = F.lit(0.0)
    for part, share in zip(PARTS[name], SHARES[name], strict=True):
        used = length - F.length(F.translate(token, part, ""))
        total = total + F.pow(used - length * share, 2) / (length * share)
    freedom = len(PARTS[name]) - 1
    spread = 2 / (9 * freedom)
    return _tail((F.cbrt(total / freedom) - (1 - spread)) / math.sqrt(spread))


def randomness(token: Column) -> Column:
    """Fisher's combined p-value of the three tests; small when a token is not random."""
    token = F.regexp_replace(token, "[^A-Za-z0-9]", "")
    length, encoding = F.length(token), encoding_of(token)
    chi = _by_encoding(encoding, {n: _chi_squared(token, length, n) for n in PARTS})

    changes = F.regexp_count(token, F.lit("[A-Z]+|[a-z]+|[0-9]+")) - 1
    chance = _by_encoding(encoding, {n: F.lit(c) for n, c in CHANGES.items()})
    expected = (length - 1) * chance
    runs = 2 * _tail(F.abs(changes - expected) / F.sqrt(expected * (1 - chance) + 0.5))

    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / length
    apart = F.transform(codes, lambda c: c - mean)
    power = F.aggregate(apart, F.lit(0.0), lambda a, c: a + c * c)
    product = F.zip_with(
        F.slice(apart, F.lit(1), length - 1), F.slice(apart, F.lit(2), length - 1),
        lambda a, b: a * b,
    )
    related = F.aggregate(product, F.lit(0.0), lambda a, c: a + c) / F.greatest(power, F.lit(1e-9))
    serial = 2 * _tail(F.abs(related) * F.sqrt(length))

    half = -F.log(chi) - F.log(F.least(runs, F.lit(1.0))) - F.log(F.least(serial, F.lit(1.0)))
    return F.exp(-half) * (1 + half + half * half / 2)


def length_class(length: Column) -> Column:
    """Number of the class of lengths a token belongs to."""
    return sum(((length >= bound).cast("int") for bound in LENGTH_CLASSES), F.lit(0))


def _surely_ordinary(counts: list[int], false_discoveries: float) -> float:
    """The Benjamini-Hochberg limit: the p-value up to which randomness is rejected, or 0."""
    total, rejected, limit = sum(counts), 0, 0.0
    for place in range(P_BINS, -1, -1):
        rejected += counts[place]
        if rejected and math.exp(-place / 4) * total <= false_discoveries * rejected:
            limit = math.exp(-place / 4)
    return limit


def _mostly_random(counts: list[int], ordinary_share: float) -> float:
    """The lowest p-value above which at most ``ordinary_share`` of the tokens are ordinary.

    The number of random tokens is estimated from those with high p-values. One standard error of that
    estimate is allowed for, so that chance does not hide a few secrets.
    """
    even = sum(counts[:EVEN_BINS])
    rate = 1 - math.exp(-EVEN_BINS / 4)
    above, limit = even, math.exp(-EVEN_BINS / 4)
    for place in range(EVEN_BINS, P_BINS + 1):
        above += counts[place]
        lowest = math.exp(-(place + 1) / 4) if place < P_BINS else 0.0
        expected = (even * (1 - lowest) + math.sqrt(even * (1 - rate))) / rate
        if above * (1 - ordinary_share) <= expected:
            limit = lowest
    return limit


def ordinary_limits(
    tokens: DataFrame, false_discoveries: float, ordinary_share: float
) -> dict[int, float]:
    """For each length class of ``tokens(class, p)``, the p-value up to which a token is ordinary.

    Tokens are counted in fixed bins of the logarithm of p, so only ``P_BINS`` numbers per class are
    ever looked at.
    """
    counts = tokens.groupBy(
        "class", F.least(F.floor(-F.log(F.greatest("p", F.lit(1e-40))) * 4), F.lit(P_BINS)).alias("bin")
    ).count()
    by_class: dict[int, list[int]] = {}
    for row in counts.collect():
        by_class.setdefault(row["class"], [0] * (P_BINS + 1))[max(row["bin"], 0)] += row["count"]
    return {
        number: max(_surely_ordinary(bins, false_discoveries), _mostly_random(bins, ordinary_share))
        for number, bins in by_class.items()
    }


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_value: int = 12,
    false_discoveries: float = 0.01,
    ordinary_share: float = 0.05,
) -> DataFrame:
    """One row per document with the spans of its secrets.

    ``known`` holds the matches of known formats: ``assign`` (a value of ``min_value`` or more
    characters given to a password, secret, token or key), ``access`` (cloud access key ids) and
    ``hex`` (16 or more lower-case hexadecimal digits). ``random`` holds further tokens that pass
    as random and touch no known match; about ``ordinary_share`` of them may be ordinary text, and
    ``false_discoveries`` of what is set aside may be random. Both are arrays of ``start, kind_order,
    stop, kind``.
    A missing or empty text has none, repeated rows are scanned each, and an empty table gives an
    empty result.
    """
    text = whole_text(text_col)
    digits = text.rlike("[0-9]")
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        spans(text, ASSIGN, 1, text.rlike("(?i:passw|secret|token|api_?key)")).alias("assign"),
        spans(text, ACCESS, present=F.contains(text, F.lit("AKIA"))).alias("access"),
        spans(text, HEX, present=text.rlike(HEX)).alias("hex"),
        spans(text, TOKEN, present=digits & text.rlike(TOKEN)).alias("tokens"),
    )

    def long_enough(match: Column) -> Column:
        return F.length(match["part"]) >= min_value

    known = F.concat(
        of_kind(F.filter("assign", long_enough), "assign", 0), of_kind(F.col("access"), "access", 1),
        of_kind(F.col("hex"), "hex", 2),
    )
    covered = F.array(
        coverage(F.col("assign"), long_enough), coverage(F.col("access")), coverage(F.col("hex"))
    )
    found = found.select("doc_id", "tokens", known.alias("known"), covered.alias("covered"))
    scored = materialize(
        found.select(
            "doc_id", "known",
            F.transform(
                F.filter("tokens", lambda t: ~is_covered(t, F.col("covered")) & ~t["hit"].rlike(UUID)),
                lambda t: F.struct(
                    t["start"].alias("start"), t["stop"].alias("stop"),
                    length_class(F.length(t["hit"])).alias("class"), randomness(t["hit"]).alias("p"),
                ),
            ).alias("tokens"),
        ),
        "secret-tokens",
    )
    limits = ordinary_limits(
        scored.select(F.explode("tokens").alias("t")).select("t.class", "t.p"),
        false_discoveries,
        ordinary_share,
    )
    pairs = [x for number, value in limits.items() for x in (F.lit(number), F.lit(value))]
    table = F.create_map(*pairs) if pairs else F.create_map(F.lit(-1), F.lit(0.0))
    secret = F.filter("tokens", lambda t: t["p"] > F.coalesce(table[t["class"]], F.lit(0.0)))
    return scored.select("doc_id", "known", of_kind(secret, "random", 3).alias("random"))
