"""Strict PII pattern matching, candidate span generation, and feature extraction for classifying candidates."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

from matchloom.llm.spans import SpanCoverage, Span

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "ssn",
    "iban",
    "birthdate",
    "name",
    "address",
    "id_number",
)

# Formats that count as PII in any context if they pass ``is_valid``. The lookbehinds do not affect the results: they
# avoid retrying the match from every character of a run that has already failed.
STRICT_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT_PATTERN = r"(?: ?[\[({<]at[\])}>] ?| at | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[({<]dot[\])}>] ?| dot |\.)"
_DOMAIN_PATTERN = rf"[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{2,63}}+){{1,4}}"
_UPPER = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]"
_CAPITALISED_WORD_PATTERN = rf"{_UPPER}(?<![\w'-].)(?:'{_UPPER})?{_LOWER}{{1,24}}+(?:-?{_UPPER}{_LOWER}{{1,24}}+)?(?![\w])"
_NAME_PARTICLES_PATTERN = r"(?:(?:[A-Z]\.|da|de|del|der|des|di|du|la|le|van|von) ){0,2}"
_HOUSE_NUMBER_PATTERN = r"[0-9](?<![\w.,:/-].)[0-9]{0,4}+[A-Za-z]?(?!\w)"

_DIGIT_PATTERN = re.compile("[0-9]")


class CandidateGenerator(NamedTuple):
    """A high-recall pattern. ``needs`` is a prefilter: every match contains it, so texts without it can be skipped."""

    kind: str
    pattern: str
    needs: re.Pattern | None = _DIGIT_PATTERN
    overlapping: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        search, start = re.compile(self.pattern).search, 0
        while match := search(text, start):
            yield Span(*match.span(), self.kind)
            start = match.start() + 1 if self.overlapping else match.end()


# These patterns overlap and produce many false positives, which the model has to filter out.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT_PATTERN}{_DOMAIN_PATTERN}",
        re.compile(rf"(?i){_AT_PATTERN}{_DOMAIN_PATTERN}"),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}(?![\w:])",
        re.compile(":"),
    ),
    CandidateGenerator("card", r"[0-9](?<![0-9]{2})(?:[ .-]?[0-9]){12,18}(?![0-9])"),
    CandidateGenerator(
        "card", r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", r"[+(0-9](?<![0-9+].)(?:[ ./()-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "ssn", r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
    ),
    CandidateGenerator(
        "birthdate",
        r"[0-9](?<![0-9]{2})[0-9]{0,3}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])",
    ),
    CandidateGenerator(
        "name",
        rf"{_CAPITALISED_WORD_PATTERN} {_NAME_PARTICLES_PATTERN}{_CAPITALISED_WORD_PATTERN}",
        None,
        overlapping=True,
    ),
    CandidateGenerator(
        "name",
        rf"{_CAPITALISED_WORD_PATTERN} {_CAPITALISED_WORD_PATTERN} {_CAPITALISED_WORD_PATTERN}",
        None,
        overlapping=True,
    ),
    CandidateGenerator(
        "address",
        rf"{_HOUSE_NUMBER_PATTERN},?(?: {_LOWER}{{3,9}})?(?: {_NAME_PARTICLES_PATTERN}{_CAPITALISED_WORD_PATTERN}){{1,4}}",
    ),
    CandidateGenerator(
        "address",
        rf"{_CAPITALISED_WORD_PATTERN}(?: {_NAME_PARTICLES_PATTERN}{_CAPITALISED_WORD_PATTERN}){{0,2}},? {_HOUSE_NUMBER_PATTERN}",
        overlapping=True,
    ),
    CandidateGenerator(
        "id_number",
        r"[A-Z0-9](?<![\w-].)(?=[A-Z0-9-]{0,12}[0-9]{2})[A-Z0-9-]{5,18}+(?<!-)(?!\w)",
    ),
)

# Context keywords that suggest each kind of PII, followed by negative keywords that suggest a non-PII value.
CONTEXT_KEYWORDS = {
    "email": "address, contact, email, mail, reach, reply, send, write",
    "ip": "address, client, from, host, ip, ipv6, login",
    "card": "amex, card, carte, charge, credit, debit, karte, mastercard, tarjeta, visa",
    "phone": "call, cell, contact, dial, fax, mobile, phone, reach, ring, tel, telefon, teléfono, téléphone, text",
    "ssn": "security, social, ssn, tax, taxpayer",
    "iban": "account, bank, compte, cuenta, iban, konto, transfer, wire",
    "birthdate": "birth, birthday, born, dob, geboren, nacimiento, naissance",
    "name": (
        "am, attn, called, colleague, contact, customer, dear, dr, employee, frau, herr, holder, madame, miss, "
        "monsieur, mr, mrs, ms, name, named, patient, prof, regards, señor, señora, signed, sincerely, tenant, yours"
    ),
    "address": "address, adresse, deliver, dirección, home, live, lives, living, moved, resides, ship, wohnt",
    "id_number": "ausweis, identity, insurance, licence, license, national, pasaporte, passeport, passport, permit",
}
NEGATIVE_KEYWORDS = (
    "amount, article, barcode, build, count, date, id, invoice, isbn, item, order, parcel, population, price, "
    "published, ref, released, score, serial, sku, ticket, time, timestamp, total, tracking, updated, version, visit"
)

# Keywords that may appear inside a candidate span and help classify it.
SPAN_KEYWORDS = {
    "street": (
        "allee, ave, avenida, avenue, blvd, boulevard, calle, chemin, close, court, crescent, drive, gasse, lane, "
        "paseo, place, platz, plaza, rd, road, rue, square, st, strasse, straße, street, terrace, via, way, weg"
    ),
    "no_person": (
        "agency, bank, center, centre, city, college, committee, company, council, department, foundation, group, "
        "hospital, inc, institute, license, ltd, manager, new, office, school, service, states, support, team, "
        "united, university"
    ),
    "common": (
        "a, an, and, are, at, available, for, from, hello, here, hi, in, is, it, look, me, more, my, now, of, on, "
        "online, or, our, please, that, the, them, this, to, us, we, with, you, your"
    ),
    "domain": "biz, co, com, de, edu, es, eu, fr, gov, info, io, it, net, nl, org, uk",
}
CONTEXT_LENGTH = 48

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split(", ")) for kind, words in CONTEXT_KEYWORDS.items()
}
_SPAN_KEYWORD_SETS = {
    name: frozenset(words.split(", ")) for name, words in SPAN_KEYWORDS.items()
}
_NEGATIVE_KEYWORD_SET = frozenset(NEGATIVE_KEYWORDS.split(", "))
_DIGIT_RUN_PATTERN = re.compile(r"[0-9]+")
_WORD_PATTERN = re.compile(r"[^\W\d_]\w*")
_OBFUSCATED_EMAIL_PATTERN = re.compile(r"[\[({<](?:at|dot)[\])}>]", re.I)
# Matches a trunk or country prefix, an area code in parentheses, or North American digit grouping.
_PHONE_FORMAT_PATTERN = re.compile(
    r"(?:\(?0|\+|\([0-9]{2,4}\))[0-9]*[ ./)-].*|(?:1[ .-])?[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"
)
_STREET_FOLLOWS_PATTERN = re.compile(
    r"(?:, |\n|(?: [a-z]+){1,2} )(?:[0-9]+[a-z]?,? \w|[A-Z][^.\n]{3,30} [0-9])"
)
_STREET_SUFFIXES = ("allee", "gasse", "platz", "strasse", "straße", "weg")


def find_strict_matches(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each strict pattern that pass validation."""
    has_digit = _DIGIT_PATTERN.search(text)
    return [
        Span(*match.span(), kind)
        for kind, pattern in STRICT_PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(kind, match[0])
    ]


def is_valid(kind: str, value: str) -> bool:
    digit_groups = _DIGIT_RUN_PATTERN.findall(value)
    digits = "".join(digit_groups)
    if kind == "ip":
        return all(
            len(octet := group.lstrip("0")) < 3 or len(octet) == 3 and octet <= "255"
            for group in digit_groups
        )
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind != "phone" or 8 <= len(digits) <= 15


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def generate_candidates(text: str, known_spans: list[Span]) -> list[Span]:
    """Return the generators' matches, excluding those that lie within or partially overlap ``known_spans``."""
    passed_prefilters = {None} | {
        prefilter
        for prefilter in {generator.needs for generator in CANDIDATE_GENERATORS}
        - {None}
        if prefilter.search(text)
    }
    candidates = {
        span
        for generator in CANDIDATE_GENERATORS
        if generator.needs in passed_prefilters
        for span in generator.spans(text)
    }
    coverage = SpanCoverage(len(text), known_spans)
    return sorted(
        span
        for span in candidates
        if not coverage.contains(span) and not coverage.is_cut_by(span)
    )


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate's format and the surrounding words and punctuation."""
    start, end, kind = span
    value = text[start:end]
    left_context = text[max(0, start - CONTEXT_LENGTH) : start]
    right_context = text[end : end + CONTEXT_LENGTH]
    digit_groups = _DIGIT_RUN_PATTERN.findall(value) or [""]
    digits = "".join(digit_groups)
    left_words = _WORD_PATTERN.findall(left_context.lower())[::-1]
    right_words = _WORD_PATTERN.findall(right_context.lower())
    span_words = [
        word
        for word in _WORD_PATTERN.findall(value.lower())
        if word not in ("at", "dot")
    ] or [""]
    street_words = _SPAN_KEYWORD_SETS["street"] | {
        word for word in span_words + right_words if word.endswith(_STREET_SUFFIXES)
    }
    previous_token = (
        left_context[:-1].rpartition(" ")[2] if left_context.endswith(" ") else ""
    )
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        len(digits),
        len(set(digits)) <= 2,
        digits.startswith("0"),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        *(value.count(char) for char in " .-/(+@"),
        len(_OBFUSCATED_EMAIL_PATTERN.findall(value)),
        _has_valid_checksum(kind, value, digits),
        span_words[-1] in _SPAN_KEYWORD_SETS["domain"],
        value[-1].isdigit(),
        span_words[0] in street_words
        or span_words[-1] in street_words
        and (value[0].isdigit() or kind == "name"),
        *(
            not keywords.isdisjoint(span_words)
            for keywords in (
                _SPAN_KEYWORD_SETS["no_person"],
                _SPAN_KEYWORD_SETS["common"],
                _CONTEXT_KEYWORD_SETS[kind],
            )
        ),
        left_context[-1:].isalnum() or right_context[:1].isalnum(),
        left_context[-2:-1].isdigit() or right_context[1:2].isdigit(),
        right_context[:1] == " " and right_context[1:2].isupper(),
        previous_token.isalpha()
        and previous_token.istitle()
        and previous_token.lower() not in _CONTEXT_KEYWORD_SETS[kind],
        left_context.rstrip()[-1:] in ("$", "€", "£", "#", "="),
        _keyword_distance(right_words, street_words),
        bool(_STREET_FOLLOWS_PATTERN.match(right_context))
        and not street_words.isdisjoint(right_words[:6]),
        *(
            _keyword_distance(words, keywords)
            for words in (left_words, right_words)
            for keywords in (_CONTEXT_KEYWORD_SETS[kind], _NEGATIVE_KEYWORD_SET)
        ),
    ]


def has_pii_signal(text: str, span: Span) -> bool:
    """Return whether a candidate's format, or a context keyword just before it, suggests that it may be PII."""
    start, end, kind = span
    value = text[start:end]
    left_words = _WORD_PATTERN.findall(
        text[max(0, start - CONTEXT_LENGTH) : start].lower()
    )
    span_words = _WORD_PATTERN.findall(value.lower())
    format_signals = {
        "email": _OBFUSCATED_EMAIL_PATTERN.search(value),
        "ssn": value.count("-") == 2,
        "address": any(
            word in _SPAN_KEYWORD_SETS["street"] or word.endswith(_STREET_SUFFIXES)
            for word in span_words
        ),
    }
    has_context_keyword = not _CONTEXT_KEYWORD_SETS[kind].isdisjoint(left_words[-3:])
    return (
        has_context_keyword
        or bool(format_signals.get(kind))
        or _has_valid_checksum(kind, value, "".join(_DIGIT_RUN_PATTERN.findall(value)))
    )


def _keyword_distance(words: list[str], keywords: frozenset[str]) -> int:
    return next(
        (index for index, word in enumerate(words) if word in keywords), CONTEXT_LENGTH
    )


def _has_valid_checksum(kind: str, value: str, digits: str) -> bool:
    if kind == "ip":
        try:
            return bool(ipaddress.IPv6Address(value))
        except ValueError:
            return False
    if kind == "phone":
        return (
            bool(_PHONE_FORMAT_PATTERN.fullmatch(value))
            and 10 <= len(digits) <= 15
            and len(set(digits)) > 2
        )
    return (
        passes_luhn(digits)
        if kind == "card"
        else kind == "iban" and iban_remainder(value) == 1
    )
