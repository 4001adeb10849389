"""Personal data in texts.

Patterns propose spans, checks confirm them (the Luhn sum of card numbers, the mod-97
remainder of bank accounts, sizes of the parts), and words nearby raise their score. A
span is reported if its score reaches a limit.

Four kinds are reported wherever their pattern and check hold, whatever stands around
them: ``email``, ``ip``, ``card`` and ``phone``. Four more are found beside them:

- ``iban``: bank accounts;
- ``inner_card``: card numbers that touch other numbers, so that the longer run of digits fails its check;
- ``local_phone`` and ``social_security``: numbers that only the words nearby tell from others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*PLAIN_KINDS, "iban", "inner_card", "local_phone", "social_security"]
SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
# A number starts where no digit stands before it: any later start inside it would end in the same way.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
INNER_CARD = re.compile(r"(?<![0-9])(?:(?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}|[0-9]{14,19})(?![0-9])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]){11,30}")
LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Length of bank account numbers by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "BR": 29, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18,
    "EE": 20, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26,
    "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25,
    "RO": 24, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26, "UA": 29,
}

WORDS_NEARBY = {
    "email": {"email", "mail", "contact", "write", "correo", "courriel"},
    "ip": {"ip", "address", "server", "host", "login"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "karte", "kreditkarte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "handy", "téléphone", "teléfono"},
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "social_security": {"ssn", "social", "security"},
}
WORDS_NEARBY |= {"inner_card": WORDS_NEARBY["card"], "local_phone": WORDS_NEARBY["phone"]}
REACH = 50  # code points on each side in which words count as nearby
NEARBY_GAIN = 0.3
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Rule:
    """A kind of personal data: its confirmed spans in a text, and their score without words nearby."""

    kind: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float


def passes_luhn(digits: str) -> bool:
    """True if the digits' Luhn sum, with every second digit from the right doubled, is a multiple of 10."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """True if a bank account number has the length of its country and its check digits are right."""
    turned = account[4:] + account[:4]
    return len(account) == IBAN_LENGTHS.get(account[:2]) and int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@``: the part before it reaches back to the last address at most."""
    last = 0
    for domain in DOMAIN.finditer(text):
        at = domain.start()
        if at > last and LOCAL_PART.match(text[at - 1]):
            before = LOCAL_PART.match(text[last:at][::-1])
            yield at - before.end(), domain.end()
            last = domain.end()


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for found in ADDRESS.finditer(text):
        parts = (part.lstrip("0") or "0" for part in found[0].split("."))
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield found.span()


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def cards(text: str) -> Iterator[tuple[int, int]]:
    return (found.span() for found in DIGIT_RUN.finditer(text) if is_card(found[0]))


def inner_cards(text: str) -> Iterator[tuple[int, int]]:
    """Card numbers, written in the usual groups, inside a longer run of digits that is no card number itself."""
    for run in DIGIT_RUN.finditer(text):
        if len(run[0]) > 14 and not is_card(run[0]):
            yield from (found.span() for found in INNER_CARD.finditer(text, *run.span()) if found[0][0] in "3456" and is_card(found[0]))


def phones(text: str) -> Iterator[tuple[int, int]]:
    return (found.span() for found in PHONE.finditer(text) if 10 <= len(digits_of(found[0])) <= 15)


def bank_accounts(text: str) -> Iterator[tuple[int, int]]:
    for found in IBAN.finditer(text):
        # What follows the account number may look like more of it.
        places = [place for place in range(*found.span()) if text[place] != " "][: IBAN_LENGTHS.get(found[0][:2], 0)]
        if places and passes_mod_97("".join(text[place] for place in places)):
            yield places[0], places[-1] + 1


def every(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (found.span() for found in pattern.finditer(text))


RULES = [
    Rule("email", emails, 0.7),
    Rule("ip", ip_addresses, 0.6),
    Rule("card", cards, 0.6),
    Rule("phone", phones, 0.6),
    Rule("iban", bank_accounts, 0.7),
    Rule("inner_card", inner_cards, 0.5),
    Rule("local_phone", every(LOCAL_PHONE), 0.3),
    Rule("social_security", every(SOCIAL_SECURITY), 0.3),
]


def nearby_words(text: str, start: int, end: int) -> set[str]:
    around = f"{text[max(0, start - REACH):start]} {text[end:end + REACH]}"
    return {word.lower() for word in WORD.findall(around)}


def spans_in(text: str, least_score: float) -> list[dict]:
    """Spans of all kinds by start, then by the order of ``KINDS``; the further kinds only where no other span is."""
    found, covered = [], bytearray(len(text))
    for rule in RULES:
        for start, end in rule.find(text):
            if rule.kind not in PLAIN_KINDS and 1 in covered[start:end]:
                continue
            score = rule.score + NEARBY_GAIN * bool(WORDS_NEARBY[rule.kind] & nearby_words(text, start, end))
            if score >= least_score:
                covered[start:end] = b"\1" * (end - start)
                found.append({"kind": rule.kind, "start": start, "end": end, "score": score})
    return sorted(found, key=lambda span: (span["start"], KINDS.index(span["kind"])))


def find_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Personal data in every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id`` and
    ``spans`` (kind, start, end and score; code points, the end is exclusive) for every
    row, repeated ones too. A null or empty text has no spans. Texts of any length are
    searched whole, in time that grows with their length.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            spans = [spans_in(text.as_py() or "", least_score) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kinds)], ["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(search, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def add(done: Column, span: Column) -> Column:
        between = F.substring(text, done["upto"] + 1, F.greatest(span["start"] - done["upto"], F.lit(0)).cast("int"))
        mark = F.when(span["start"] >= done["upto"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        upto = F.greatest(done["upto"], span["end"].cast("int"))
        return F.struct(F.concat(done["out"], between, mark).alias("out"), upto.alias("upto"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["upto"] + 1, F.char_length(text)))

    return F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("upto")), add, finish)


def span_digest(found: DataFrame) -> DataFrame:
    """Counts of the plain kinds, a checksum of their spans, and all spans as text."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"].isin(PLAIN_KINDS))
    return found.select("doc_id", *map(count_of, PLAIN_KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
