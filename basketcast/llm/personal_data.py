"""Find personal data in documents: e-mail addresses, IP addresses, payment cards and phone numbers.

Fixed patterns find the plain cases.  They miss others, such as a phone number and a card number that stand so
close that they read as one long number.  For those, looser patterns propose candidates, and several labelers
vote on each: the format, a checksum or value range, lists of known prefixes and endings, and the words around
it.  Expectation-maximisation estimates from the votes alone how reliable each labeler is and how likely each
combination of votes marks personal data; a logistic regression learned from these likelihoods decides.
"""

from __future__ import annotations

from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Each pattern only starts where a match can start and never gives characters back, so texts are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

# Looser or differently cut forms, in the order of KINDS.
PROPOSALS = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\s?[\[(](?:at|AT)[\])]\s?[A-Za-z0-9-]{1,63}+"
    r"(?:(?:\.|\s?[\[(](?:dot|DOT)[\])]\s?)[A-Za-z0-9-]{1,63}+){1,8}+",
    r"(?<![0-9A-Za-z:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![0-9A-Za-z:])",
    r"(?<![0-9A-Za-z+=.])(?:[0-9]{4}[\x20-]?){3}[0-9]{4}(?:[\x20-]?[0-9]{1,3})?(?![0-9A-Za-z])",
    r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{3,4}(?![0-9])",
)
CARD_PREFIX = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5|2))"
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
CUES = r"(?i)mail|write|call|phone|tel|fax|contact|kontakt|card|visa|pay|address|adresse|server|host|login|from|@|\+[0-9]"
CONTEXT = 40


def _spans(text: Column, pattern: str) -> Column:
    """All matches from left to right: array of (start, end, value), in code points, end exclusive.

    Each step of the search takes the text before a match and the match, whose lengths give the positions.
    """
    steps = F.lit(f"(?s)(.*?)({pattern}|\\z)")
    parts = F.arrays_zip(F.regexp_extract_all(text, steps, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, steps, F.lit(2)).alias("hit"))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["hit"] == "", state["spans"]).otherwise(
            F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans")), step,
                       lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn checksum."""
    backwards = F.split(F.reverse(_digits(value)), "")

    def digit(x: Column, at: Column) -> Column:
        doubled = x.try_cast("int") * (1 + at % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(F.coalesce(doubled, F.lit(0)))

    return F.aggregate(F.transform(backwards, digit), F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """The value rule of each kind: parts of an IP at most 255, card and phone lengths, card checksum."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _votes(kind: Column, value: Column, around: Column) -> list[Column]:
    """One vote per labeler: 1 for personal data, -1 against, 0 for no opinion."""

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    card, phone = kind == "card", kind == "phone"
    n_digits = F.length(_digits(value))
    grouped = value.rlike(r"^(?:[0-9]{16}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$")
    known = F.when(card, _digits(value).rlike(CARD_PREFIX)).when(phone, value.rlike(COUNTRY_CODE)).otherwise(
        value.rlike(r"(?i)(?:com|org|net|edu|de|fr|es|uk)$|:"))
    technical = around.rlike(r"(?i)(?:version|token|key|isbn|serial|order|hash|id)\W{0,4}$")
    return [
        vote(F.when(card, grouped).when(phone, n_digits.between(10, 13)).otherwise(True), card | phone),
        vote(F.when(card, _luhn(value)).when(phone, ~_digits(value).rlike(r"^[0-9]{0,3}([0-9])\1+$")), card | phone),
        vote(known, ~known),
        vote(around.rlike(CUES), technical),
    ]


def find_spans(docs: DataFrame) -> DataFrame:
    """Plain spans and candidates of every document (doc_id, text); a null text counts as empty.

    Returns doc_id, base (array of kind number, start, end) and candidates (the same with votes), without those
    that overlap a plain span of their kind.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    for kind in KINDS:
        rows = rows.withColumn(kind, F.when(F.col("text").rlike(NEEDED[kind]), _spans(F.col("text"), PATTERNS[kind]))
                               .otherwise(none))
    for number, kind in enumerate(KINDS):
        rows = rows.withColumn(f"more_{kind}", F.when(
            F.col("text").rlike(PROPOSALS[number]), _spans(F.col("text"), PROPOSALS[number])).otherwise(none))

    def valid(kind: str) -> Column:
        return F.transform(F.filter(kind, lambda s: _valid(kind, s["value"])), lambda s: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    rows = rows.withColumn("base", F.concat(*map(valid, KINDS)))

    def proposed(number: int) -> Column:
        def candidate(s: Column) -> Column:
            first = F.greatest(s["start"] - CONTEXT, F.lit(0))
            around = F.concat(F.substring("text", s["end"].cast("int") + 1, F.lit(CONTEXT)), F.lit(" "),
                              F.substring("text", first.cast("int") + 1, (s["start"] - first).cast("int")))
            votes = _votes(F.lit(KINDS[number]), s["value"], around)
            return F.struct(F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                            F.array(*votes).alias("votes"))

        new = F.filter(f"more_{KINDS[number]}", lambda s: ~F.exists("base", lambda b: (
            b["kind"] == number) & (b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.transform(new, candidate)

    return rows.select("doc_id", "base", F.concat(*map(proposed, range(len(KINDS)))).alias("candidates"))


def labeler_likelihoods(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Likelihood that each combination of votes marks personal data, by expectation-maximisation.

    ``patterns`` holds (votes, number of candidates).  Labelers are taken to err independently.  The start is the
    majority of votes, and labelers count as better than chance.
    """
    truth = {votes: 1 / (1 + exp(-sum(votes))) for votes, _ in patterns}
    for _ in range(rounds):
        weight = [sum(n * (truth[v] if side else 1 - truth[v]) for v, n in patterns) for side in (0, 1)]
        prior = [(w + 1) / (sum(weight) + 2) for w in weight]

        def chance(labeler: int, vote: int, side: int) -> float:
            agrees = 1.0 if vote == (1 if side else -1) else 0.25
            seen = sum(n * (truth[v] if side else 1 - truth[v]) for v, n in patterns if v[labeler] == vote)
            return (seen + 4 * agrees) / (weight[side] + 6)

        odds = {v: log(prior[1] / prior[0]) + sum(
            log(chance(k, x, 1) / chance(k, x, 0)) for k, x in enumerate(v)) for v, _ in patterns}
        truth = {v: 1 / (1 + exp(-max(-30.0, min(30.0, x)))) for v, x in odds.items()}
    return truth


def _decision(found: DataFrame):
    """Fit the final classifier to all candidates' votes; returns the test that a candidate's votes must pass.

    There are at most 3 ** 4 combinations of votes, whatever the number of documents.
    """
    spark = found.sparkSession
    counts = found.select(F.explode("candidates").alias("c")).groupBy("c.votes").count().collect()
    patterns = [(tuple(row["votes"]), row["count"]) for row in counts]
    likely = labeler_likelihoods(patterns)
    examples = [([float(x) for x in votes], float(side), n * (p if side else 1 - p))
                for votes, n in patterns for p in [likely[votes]] for side in (0, 1)]
    if not examples:
        return lambda votes: F.lit(False)
    table = spark.createDataFrame(examples, "votes array<double>, label double, weight double")
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(
        table.select(array_to_vector("votes").alias("features"), "label", "weight"))
    factors = model.coefficients.toArray().tolist()
    return lambda votes: sum((votes[k] * f for k, f in enumerate(factors)), F.lit(model.intercept)) > 0


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text): doc_id, base and spans.

    Both are arrays of (kind, start, end), ordered by kind as in ``KINDS`` and start, in code points with the end
    exclusive.  ``base`` has the plain cases, ``spans`` also what the classifier adds.
    """
    found = materialize(find_spans(docs), "personal-data")
    accepts = _decision(found)
    more = F.transform(F.filter("candidates", lambda c: accepts(c["votes"])),
                       lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select("doc_id", F.array_sort("base").alias("base"), F.array_sort(F.concat("base", more)).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    Spans are written ``kind:start:end`` and joined by commas; the counts and the hash cover the plain cases.
    """
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{KINDS[number]}")

    counts = map(count, range(len(KINDS)))
    return personal_spans(docs).select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"),
                                       joined("spans").alias("spans"))
