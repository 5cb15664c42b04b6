"""Personal data in texts: fixed formats, and identifiers found by the labels before them.

E-mail addresses, IP addresses, payment cards and phone numbers are matched by format. They then
serve as seeds. The last one, two and three words of a label such as ``Mobile no:`` before a seed
are lexical patterns; a pattern that mostly stands before identifiers is trusted, and what stands after a trusted pattern
is an identifier too, whatever its format. Patterns and instances form a graph, and Spark passes
scores along it a few times, so patterns learnt from found instances can find more.

Only built-in functions are used; texts are read once and never moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwarehouse.llm.documents import whole_text
from epiwarehouse.llm.text_spans import coverage, is_covered, of_kind, spans
from epiwarehouse.operators import materialize

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep matching linear and off the stack on very long runs.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
IP_IN_RANGE = rf"^{_PART}(?:\.{_PART}){{3}}$"

# An identifier of any format: a token of four or more characters with at least three digits. It
# starts after white space or right after a label's last sign, a quote or a bracket. Parentheses belong
# to it only where it goes on behind the closing one.
IDENTIFIER = (
    r"(?<![^\x20\x09-\x0D:=#\"'(\[{<])(?!\((?![^\x20\x09-\x0D)]*+\)[A-Za-z0-9./-]))"
    r"(?=(?:[A-Za-z@._%+/()-]*+[0-9]){3})"
    r"[A-Za-z0-9@._%+/()-]{3,}[A-Za-z0-9](?![A-Za-z0-9@_%+/(-]|\)[A-Za-z0-9])"
)
# A label: up to three words, the last of them followed by a colon, an equals sign or a hash.
LABEL = r"((?:[^\x20\x09-\x0D]+\x20+){0,2}[^\x20\x09-\x0D]*[:=#])\x20*[\"'(\[{<]?$"
LABEL_CHARS = 80


def digits_of(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def weighted(char: Column, place: Column) -> Column:
        value = F.ascii(char) - 48
        doubled = 2 * value - F.when(value > 4, 9).otherwise(0)
        return F.when(place % 2 == 1, doubled).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), weighted)
    return F.aggregate(terms, F.lit(0), lambda a, v: a + v) % 10 == 0


def format_matches(text: Column) -> dict[str, Column]:
    """All matches of each kind's pattern, valid or not."""
    digits = text.rlike("[0-9]")
    return {
        "email": spans(text, EMAIL, present=F.contains(text, F.lit("@"))),
        "ip": spans(text, IP, present=digits & text.rlike(IP)),
        "card": spans(text, CARD, present=digits & text.rlike(CARD)),
        "phone": spans(text, PHONE, present=F.contains(text, F.lit("+"))),
    }


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern meets the kind's further conditions."""
    digits = digits_of(match["hit"])
    if kind == "ip":
        return match["hit"].rlike(IP_IN_RANGE)
    if kind == "card":
        return F.length(digits).between(16, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _in_context(found: Column, seed: bool) -> Column:
    """Spans with the label before them (empty without one) and the identifier itself."""
    return F.transform(
        found,
        lambda s: F.struct(
            s["start"].alias("start"), s["stop"].alias("stop"),
            F.lower(F.regexp_extract(F.right(s["before"], F.lit(LABEL_CHARS)), LABEL, 1)).alias("label"),
            F.lower(s["hit"]).alias("instance"), F.lit(seed).alias("seed"),
        ),
    )


def label_tails(label: Column) -> Column:
    """The last one, two and three words of a label, each with the next longer tail (``wider``)."""
    words = F.split(label, r"\x20+")

    def tail(count: Column) -> Column:
        return F.array_join(F.slice(words, F.size(words) - count + 1, count), " ")

    return F.transform(
        F.sequence(F.lit(1), F.size(words)),
        lambda n: F.struct(
            tail(n).alias("label"), F.when(n < F.size(words), tail(n + 1)).alias("wider")
        ),
    )


def trusted_labels(
    pairs: DataFrame, passes: int, min_score: float, min_seeds: int
) -> DataFrame:
    """Scores the graph of ``pairs(label, wider, instance, seed)`` and returns the labels to trust.

    A label's score is the mean score of its distinct instances, pulled towards zero by two
    missing ones; a seed always scores one and any other instance as high as its best label. Both
    sides are aggregated before they are joined, so a label or an instance that holds a large
    share of the pairs costs no more than others.

    A label that stands before seeds only as the end of one longer label is not trusted by itself:
    ``mobile no:`` says nothing about ``no:``.
    """
    edges = materialize(
        pairs.groupBy("label", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed")),
        "label-graph",
    )
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(passes):
        labels = scored.groupBy("label").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 2)).alias("label_score"),
            F.sum("seed").alias("seeds"),
        )
        labels = materialize(labels, "label-scores")
        best = edges.join(labels, "label").groupBy("instance").agg(F.max("label_score").alias("best"))
        scored = edges.join(best, "instance").withColumn("score", F.greatest("seed", "best"))
    general = pairs.where("seed").groupBy("label").agg(
        (F.max(F.col("wider").isNull()) | (F.min("wider") < F.max("wider"))).alias("general")
    )
    trusted = labels.where((F.col("label_score") >= min_score) & (F.col("seeds") >= min_seeds))
    return trusted.join(general.where("general"), "label", "left_semi")


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    passes: int = 3,
    min_score: float = 0.6,
    min_seeds: int = 5,
) -> DataFrame:
    """One row per document with the spans of its personal data.

    ``known`` holds the matches of the formats in ``KINDS`` and ``labelled`` the further
    identifiers that follow a trusted label (kind ``labelled``) and touch no known match. A label
    is trusted with a score of ``min_score`` and ``min_seeds`` distinct seeds. A missing or empty
    text has no spans, repeated rows are searched each, and an empty table gives an empty result.
    """
    text = whole_text(text_col)
    matches = format_matches(text)
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        *[matches[kind].alias(kind) for kind in KINDS],
        F.when(text.rlike("[:=#]"), spans(text, IDENTIFIER, present=text.rlike("[0-9]")))
        .alias("tokens"),
    )

    def valid(kind: str) -> Callable[[Column], Column]:
        return lambda match: is_valid(kind, match)

    covered = F.array(*[coverage(F.col(kind), valid(kind)) for kind in KINDS])
    found = found.withColumns(
        {"covered": covered, **{kind: F.filter(kind, valid(kind)) for kind in KINDS}}
    )
    known = F.concat(*[of_kind(F.col(k), k, i) for i, k in enumerate(KINDS)])
    places = materialize(
        found.withColumn("known", known).select(
            "row", "doc_id", "known",
            F.filter(
                F.concat(
                    *[_in_context(F.col(k), True) for k in KINDS],
                    _in_context(
                        F.filter(
                            F.coalesce("tokens", F.array().cast(found.schema["tokens"].dataType)),
                            lambda t: ~is_covered(t, F.col("covered")),
                        ),
                        False,
                    ),
                ),
                lambda s: s["label"] != "",
            ).alias("labelled"),
        ),
        "personal-data",
    )
    labelled = places.select("row", F.explode("labelled").alias("s")).select(
        "row", "s.start", "s.stop", "s.instance", "s.seed", F.inline(label_tails(F.col("s.label")))
    )
    trusted = trusted_labels(labelled, passes, min_score, min_seeds)
    further = (
        labelled.where("NOT seed")
        .join(trusted.select("label"), "label")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("further"))
    )
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    return places.join(further, "row", "left").select(
        "doc_id", "known",
        of_kind(F.coalesce("further", none), "labelled", len(KINDS)).alias("labelled"),
    )
