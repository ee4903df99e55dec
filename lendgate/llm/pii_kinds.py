"""Definitions of each PII kind: candidate patterns, validation rules, gazetteers and context cues.

Patterns are Java regular expressions. They use possessive quantifiers and are anchored at the start
of a character run, so matching takes linear time and constant stack space on texts of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

from lendgate.functions.expressions import literal


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        needs: SQL prefilter on ``text`` and ``has_digit``; false means the text has no candidates.
        well_formed: SQL that validates a candidate's ``value`` and ``digits``; null if no check applies.
        certain: Whether a well-formed candidate is always PII, regardless of other votes.
        known: Gazetteer regex for values that are PII.
        harmless: Gazetteer regex for values that are not PII.
        cues: Context words that indicate this kind of PII when they precede a candidate.
    """

    name: str
    pattern: str
    needs: str = "has_digit"
    well_formed: str = "NULL"
    certain: bool = False
    known: str | None = None
    harmless: str | None = None
    cues: str = ""


def any_word_pattern(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated ``words`` as a whole word."""
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _value_matches(pattern: str) -> str:
    return f"value RLIKE {literal(f'^(?:{pattern})$')}"


# Multilingual gazetteers of common given names, family names and words in non-person names.
GIVEN_NAMES = """Ahmed Ali Amit Ana Andrea Andreas Anita Anna Antonio Barbara Carlos Carmen Charles Claire
    Daniel David Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean
    Jennifer John José Joseph Juan Julia Karen Klaus Laura Linda Lisa Luis Manuel Maria María Marie Mark
    Martin Mary Michael Michel Mohammed Monika Nathalie Olga Patricia Paul Pedro Peter Pierre Priya Rahul
    Richard Robert Sabine Sarah Sophie Stefan Sunita Susan Thomas Ursula Wei William Wolfgang"""
FAMILY_NAMES = """Bernard Brown Chen Davis Dubois Fernández Fischer Garcia García González Johnson Jones
    Khan Kumar López Martínez Meyer Miller Moreau Müller Nguyen Patel Pérez Rodríguez Schmidt Schneider
    Sharma Singh Smith Taylor Wang Weber Williams Wilson"""
NON_PERSON_WORDS = """Avenue Bank City College Commons Company Corporation Foundation Group Hotel Inc
    Institute Lake License Ltd Mount New Park Public River Road Saint San Santa School Software Street
    United University"""
TITLES = "Mr Mrs Ms Miss Dr Prof Dear Contact Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"

STREET_TYPES = "Street St Avenue Ave Road Rd Lane Boulevard Blvd Drive Court Place Way"

# Context words indicating that the following number or code is a non-personal identifier.
NEGATIVE_CUES = """build checksum commit digest invoice isbn md5 order release serial sha1 sha256 sku ticket
    version"""

LUHN = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + term - if(term > 9, 9, 0)) % 10 = 0"""

IBAN_REMAINDER = """aggregate(
    split(replace(concat(substring(value, 5), left(value, 4)), ' '), ''),
    0, (rest, symbol) -> (rest * if(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97)"""

PHONE_CUES = (
    "call cell fax mobile phone tel telephone telefon téléphone teléfono whatsapp"
)

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        well_formed="true",
        certain=True,
        known=r"(?i)\.(?:com|org|net|edu|gov|io|de|es|fr|in|uk)$",
        harmless=r"(?i)^(?:admin|info|no-?reply|postmaster|sales|support|webmaster)@",
        cues="contact correo courriel email kontakt mail mailto write",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        well_formed="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        certain=True,
        harmless=r"^(?:0|10|127|192\.168|255)\.",
        cues="address client from host ip login",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        well_formed=f"if(length(digits) <= 19, {LUHN}, false)",
        certain=True,
        known=r"^(?:4\d{3}|5[1-5]\d\d|6011)(?:[ -]\d{4}){3}$|^3[47]\d\d[ -]\d{6}[ -]\d{5}$",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="contains(text, '+')",
        well_formed="length(digits) BETWEEN 9 AND 15",
        certain=True,
        known=r"^\+(?:1|7|3[0-49]|4[134689]|5[25]|61|8[16]|91)[ (-].{8,16}$",
        cues=PHONE_CUES,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+(])(?<![\d)][ .-])(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?![ .-]?\d)",
        well_formed=f"""nullif({_value_matches(r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}")}, false)""",
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)",
        cues=PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])(?:\d{3}-\d\d-\d{4}|[A-Z]{5}\d{4}[A-Z])(?![\w-])",
        well_formed=_value_matches(
            r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}|[A-Z]{3}P.*"
        ),
        cues="id identity pan security social ssn tax taxpayer",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}+(?: ?\d[A-Z0-9]{0,2})?\b",
        well_formed=f"{IBAN_REMAINDER} = 1",
        known=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        cues="account compte cuenta iban konto transfer",
    ),
    PiiKind(
        "secret",
        r"(?<![\w/+-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+(?![@/])",
        well_formed=f"""nullif({_value_matches(r"(?:[A-Za-z]{2,6}[_-]){0,2}[A-Za-z0-9]{32,}")}, false)""",
        known=r"^(?:AIza|AKIA|gh[opsu]_|glpat-|[ps]k_live_|sk-|xox[abps]-)",
        harmless=r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        cues="apikey auth bearer credential key passwd password secret token",
    ),
    PiiKind(
        "birth_date",
        r"(?<![\w./-])(?:\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)(?![\w/-])",
        cues="birth birthday born dob geboren nacida nacido naissance",
    ),
    PiiKind(
        "address",
        rf"(?<![\w.-])\d{{1,5}}+(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {any_word_pattern(STREET_TYPES)}",
        known=any_word_pattern("Street Avenue Road Lane Boulevard"),
        cues="address home lives resides ship",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{any_word_pattern(TITLES)})\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}+",
        needs="true",
        known=f"{any_word_pattern(GIVEN_NAMES)} | {any_word_pattern(FAMILY_NAMES)}",
        harmless=any_word_pattern(NON_PERSON_WORDS),
        cues=f"{TITLES} name named signed",
    ),
)
