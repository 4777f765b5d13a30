"""Personal data in texts: fixed patterns, and a classifier trained by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers of fixed formats
are always reported.  Other candidates (numbers in groups, spelled-out
addresses) are judged by labelers that vote or abstain: formats, a gazetteer of
words for personal data, and the surroundings.  How far each labeler can be
trusted is estimated by expectation-maximisation from their agreement, without
any labelled data; its probabilities then train a naive Bayes classifier on the
candidates' own shape, which decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.spans import apart, find, joined
from ratingkit.workspace import store

# The lookbehinds only skip starts that cannot be the leftmost one; they keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_VALID = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

NUMBER = r"(?<![A-Za-z0-9.+-])[0-9(]++(?:[ ().-]{1,2}[0-9]++){1,6}(?![A-Za-z0-9])"
SPELLED = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[(\[](?:at|@)[)\]] ?[A-Za-z0-9-]++(?: ?[(\[](?:dot|\.)[)\]] ?[A-Za-z0-9-]++)++"
#: Words that announce personal data, in English, German, French and Spanish.
GAZETTEER = (
    "phone tel telephone mobile cell call fax ssn passport iban account card mail email contact "
    "telefon handy anruf ausweis konto karte kontakt téléphone portable appel passeport compte carte "
    "teléfono móvil llamar pasaporte cuenta tarjeta correo contacto"
).split()
#: Words that announce other numbers.
OTHER = "version page chapter section figure table isbn year since between license lizenz seite página".split()
CONTEXT = 40
LABELERS = 4
STEPS = 30
ACCEPT = 0.9


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def add(total: Column, digit: Column, k: Column) -> Column:
        twice = digit.cast("int") * (1 + k % 2)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    reversed_digits = F.transform(F.split(F.reverse(number), ""), lambda d, k: F.struct(d.alias("d"), k.alias("k")))
    return F.aggregate(reversed_digits, F.lit(0), lambda total, x: add(total, x.d, x.k)) % 10 == 0


def votes(x: Column) -> Column:
    """What each labeler says of a candidate: 1 personal, -1 not, 0 abstains."""
    n, before = F.length(digits(x.text)), F.lower(x.before)
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    return F.array(
        # Format: groups as in phone, social security or account numbers, or a spelled-out address.
        vote(x.text.rlike(r"^(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$|[(\[](?:at|@)[)\]]"), (n < 7) | (n > 19)),
        # Gazetteer: a word for personal data, or for another number, shortly before.
        vote(before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(GAZETTEER)})(?!\p{{L}})"), before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(OTHER)})(?!\p{{L}})")),
        # Context: a colon or number sign leads to it; signs of calculation or money do not.
        vote(before.rlike(r"[:#] ?$"), before.rlike(r"[=$€£*/<>%] ?$")),
        # Repetition: personal numbers are not runs of one digit.
        vote(F.lit(False), digits(x.text).rlike(r"^([0-9])\1*$")),
    )


def shape(x: Column) -> Column:
    """A candidate's own looks as one of 64 numbers: digits, separators and brackets."""
    n = F.least(F.length(digits(x.text)), F.lit(15))
    return n * 4 + x.text.contains("-").cast("int") * 2 + x.text.rlike(r"[(\[]").cast("int")


def reliabilities(patterns: list[tuple[list[int], int]], steps: int = STEPS) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over vote patterns and their numbers.

    Returns the share of personal candidates and, per labeler, how often a vote
    on a personal and on another candidate is 1 (abstentions say nothing).
    """
    prior, rates = 0.2, [(0.8, 0.2)] * LABELERS
    for _ in range(steps):
        weighed = [(v, n, posterior(v, prior, rates)) for v, n in patterns]
        total = sum(n for _, n, _ in weighed)
        if not total:
            break
        prior = min(0.95, max(0.01, (sum(n * p for _, n, p in weighed) + 0.2) / (total + 1)))
        rates = []
        for k in range(LABELERS):
            yes = [sum(n * q(p) for v, n, p in weighed if v[k] == 1) for q in (lambda p: p, lambda p: 1 - p)]
            all_ = [sum(n * q(p) for v, n, p in weighed if v[k]) for q in (lambda p: p, lambda p: 1 - p)]
            rates.append(((yes[0] + 8) / (all_[0] + 10), (yes[1] + 2) / (all_[1] + 10)))
    return prior, rates


def posterior(vote: list[int], prior: float, rates: list[tuple[float, float]]) -> float:
    odds = math.log(prior / (1 - prior))
    for v, (personal, other) in zip(vote, rates):
        if v:
            odds += math.log(personal / other) if v > 0 else math.log((1 - personal) / (1 - other))
    return 1 / (1 + math.exp(-odds))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    Reads ``doc_id`` and ``text`` (null: empty); other columns are ignored and
    every input row gives one row: ``doc_id``; ``email``, ``ip``, ``card`` and
    ``phone``, the spans of the fixed patterns; ``personal``, further spans
    that the classifier accepts and that overlap none of these.  A span has
    ``start``, ``end`` (code points, end exclusive), ``text`` and ``before``.
    """
    text, number = F.col("text"), F.col("text").rlike("[0-9]")
    keep = lambda spans, test: F.filter(spans, lambda s: test(s.text))
    length = lambda s: F.length(digits(s))
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.select(
        "doc_id",
        find(text, EMAIL, text.contains("@")).alias("email"),
        keep(find(text, IP, number), lambda s: s.rlike(IP_VALID)).alias("ip"),
        keep(find(text, CARD, number), lambda s: length(s).between(14, 19) & luhn(digits(s))).alias("card"),
        keep(find(text, PHONE, text.contains("+")), lambda s: length(s).between(10, 15)).alias("phone"),
        F.concat(find(text, NUMBER, number, CONTEXT), find(text, SPELLED, text.rlike(r"[(\[]"), CONTEXT)).alias("candidates"),
    )
    base = F.concat("email", "ip", "card", "phone")
    judged = F.transform(apart(F.col("candidates"), base), lambda x: F.struct(x.alias("span"), votes(x).alias("votes"), shape(x).alias("shape")))
    found = store(found.withColumn("candidates", judged), "personal_data")

    # At most 3 ** LABELERS vote patterns in 64 shapes, whatever the input.
    counted = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.shape").agg(F.count("*").alias("n")).collect()
    prior, rates = reliabilities([(row.votes, row.n) for row in counted])
    weights: dict[int, list[float]] = {}
    for row in counted:
        p = posterior(row.votes, prior, rates)
        own = weights.setdefault(row["shape"], [prior, 1 - prior])
        own[0] += row.n * p
        own[1] += row.n * (1 - p)
    by_shape = F.create_map(*[F.lit(x) for k, (yes, no) in weights.items() for x in (k, math.log(yes / no))]) if weights else None
    # The classifier adds what the votes say of this candidate to what its shape says of all like it.
    odds = lambda c: sum(
        (
            F.when(c.votes[k] == 1, math.log(a / b)).when(c.votes[k] == -1, math.log((1 - a) / (1 - b))).otherwise(0.0)
            for k, (a, b) in enumerate(rates)
        ),
        by_shape[c["shape"]],
    )
    accepted = F.filter("candidates", lambda c: odds(c) >= math.log(ACCEPT / (1 - ACCEPT))) if weights else F.col("candidates")
    return found.select("doc_id", "email", "ip", "card", "phone", F.transform(accepted, lambda c: c.span).alias("personal"))


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Numbers of spans per document, a checksum of the fixed patterns' spans, and all spans as text."""
    base = {kind: F.col(kind) for kind in ("email", "ip", "card", "phone")}
    return found.select(
        "doc_id",
        *(F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in base.items()),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(base | {"personal": F.col("personal")}).alias("spans"),
    )
