"""Secrets in texts: fixed patterns, and strings of high entropy.

Assignments of credentials, access keys and long hexadecimal strings are always
reported.  Other long strings with digits, or of letters in mixed case, are scanned
by a window of ``WINDOW`` characters.  The window's Shannon entropy is kept up to date from
character counts as it moves, and compared with a bound for the character class
of the string (hexadecimal, letters, or letters and digits).  Well-known harmless
strings are on an allow-list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.spans import apart, find, joined
from ratingkit.workspace import store

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"[0-9a-f]{24,}+"
WINDOW = 20
PIECE = 256
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
#: Letters alone, with a capital behind a small letter and twice two capitals at most one letter apart: unlike most words and joined names.
LETTERS = r"^(?=.*[a-z][A-Z])(?=(?:.*[A-Z][a-z]?[A-Z]){2})[A-Za-z]+=*$"
#: Least bits per character of a window; 20 random characters have about 3.4, 3.9 and 4.1.
LEAST_BITS = {"^[0-9A-Fa-f]+$": 3.0, LETTERS: 3.7, "": 3.8}
#: Identifiers, documentation examples, alphabets, and words or dates joined by signs.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$|(?i:example|sample|placeholder|x{6,}|abcdefgh|12345678|qwertz|qwerty)"
    r"|^(?:[A-Za-z]++|[0-9]{1,8})(?:[-_/+=](?:[A-Za-z]++|[0-9]{1,8}))++[-_/+=]*$|^[0-9_/+=-]+$"
)


def most_bits(text: Column) -> Column:
    """The highest entropy of any window of a string, in bits per character."""
    weights = F.lit([n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)])

    def step(state: Column, code: Column) -> Column:
        """Drop the window's oldest character, then add the new one; only their two counts change."""
        full, old = F.size(state.window) == WINDOW, F.get(state.window, F.lit(0))
        count = lambda window, c: F.size(F.filter(window, lambda x: x == c))
        n_old = count(state.window, old)
        kept = F.when(full, F.slice(state.window, 2, WINDOW - 1)).otherwise(state.window)
        n_new = count(state.window, code) - F.when(full & (old == code), 1).otherwise(0)
        left = state.total + F.when(full, F.get(weights, n_old - 1) - F.get(weights, n_old)).otherwise(0.0)
        total = left + F.get(weights, n_new + 1) - F.get(weights, n_new)
        # Bits only count once the window is full; the first such total follows WINDOW - 1 characters.
        least = F.when(F.size(state.window) >= WINDOW - 1, F.least(state.least, total)).otherwise(state.least)
        return F.struct(F.concat(kept, F.array(code)).alias("window"), total.alias("total"), least.alias("least"))

    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    most = WINDOW * math.log2(WINDOW)
    first = F.struct(F.array().cast("array<int>").alias("window"), F.lit(0.0).alias("total"), F.lit(most).alias("least"))
    return F.aggregate(codes, first, step, lambda state: (most - state.least) / WINDOW)


def some_window_has(text: Column, bits: float) -> Column:
    """Whether any window reaches the entropy.  Long strings are scanned in pieces that overlap, up to the first that does."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - WINDOW + 1, F.lit(1)), F.lit(PIECE - WINDOW + 1))
    return F.exists(starts, lambda at: most_bits(F.substring(text, at, F.lit(PIECE))) >= bits)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Spans of secrets in every whole text.

    Reads ``doc_id`` and ``text`` (null: empty); other columns are ignored and
    every input row gives one row: ``doc_id``; ``assign``, ``access`` and
    ``hex``, the spans of the fixed patterns; ``entropy``, further strings that
    overlap none of these.  Each span has ``start`` and ``end`` (code points,
    end exclusive), ``text`` and ``before``.
    """
    text = F.col("text")
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    secret = lambda s: F.regexp_extract(s, ASSIGN, 1)
    found = texts.select(
        "doc_id",
        F.filter(find(text, ASSIGN, text.rlike("[:=]")), lambda s: F.length(secret(s.text)) >= 6).alias("assign"),
        F.filter(find(text, ACCESS, text.contains("AKIA")), lambda s: F.length(s.text) >= 20).alias("access"),
        find(text, HEX).alias("hex"),
        F.filter(
            find(text, CANDIDATE, text.rlike("[0-9]|[a-z][A-Z]")),
            lambda s: (s.text.rlike("[0-9]") & s.text.rlike("[A-Za-z]") | s.text.rlike(LETTERS)) & ~s.text.rlike(ALLOWED),
        ).alias("candidates"),
    )
    found = store(found, "secrets")
    random = lambda s: F.coalesce(*(F.when(s.text.rlike(kind), some_window_has(s.text, least)) for kind, least in LEAST_BITS.items()))
    others = apart(F.col("candidates"), F.concat("assign", "access", "hex"))
    return found.select("doc_id", "assign", "access", "hex", F.filter(others, random).alias("entropy"))


def secret_digest(found: DataFrame) -> DataFrame:
    """Numbers of spans per document, a checksum of the fixed patterns' spans, and all spans as text."""
    base = {kind: F.col(kind) for kind in ("assign", "access", "hex")}
    return found.select(
        "doc_id",
        *(F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in base.items()),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(base | {"entropy": F.col("entropy")}).alias("spans"),
    )
