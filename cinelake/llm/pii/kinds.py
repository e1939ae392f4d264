"""PII entity types: the regex recognizers that find candidate spans, and the labeler configuration.

Patterns use possessive quantifiers and match only at the start of a character run, so they take
linear time and avoid stack overflows, even on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PatternRecognizer:
    """Finds candidate spans: the leftmost matches of ``pattern`` in texts that match ``trigger``.

    A match that passes a ``decisive`` ``check`` is always treated as PII. Other matches go to the
    classifier if they have at least ``min_length`` characters.
    """

    pattern: str
    trigger: str
    check: Callable[[Column], Column] | None = None
    min_length: int = 1
    decisive: bool = True


@dataclass(frozen=True)
class EntityType:
    """A PII entity type, with each labeler's criteria for a positive or negative vote on a span.

    * regex: the span matches ``typical`` (positive) or ``atypical`` (negative);
    * gazetteer: one of its lowercased ``keys`` is in ``listed`` or ``unlisted``, respectively;
    * context: one of the words just before it is in ``cues`` or ``NEGATIVE_CUES``, respectively.
    """

    name: str
    finders: tuple[PatternRecognizer, ...]
    typical: str
    atypical: str
    keys: str
    listed: str
    unlisted: str
    cues: str


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_email(value: Column) -> Column:
    return value.contains("@")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}+\z")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_LEFT_BOUNDARY = r"(?<![\w+.()-])(?<![0-9)] )"
_PHONE_BEFORE_A_NUMBER = (
    r"\+[0-9]{1,3} \([0-9]{2,5}\) ?[0-9]{3,4}[ .-][0-9]{4}(?= [0-9])"
)
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_HAS_LETTER_AND_DIGIT = "(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])"
_ASSIGNED_VALUE = r"(?<=[:=] ?[\"']?)[\w!#$%&*+-]{6,}+"
_HONORIFICS = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
_NAME_PART = r"\p{Lu}\p{Ll}++"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way"

# Context words that suggest the following number or name is not PII.
NEGATIVE_CUES = (
    "build checksum commit hash invoice isbn licence license licensed md5 order release revision "
    "serial sha sha1 sha256 sku tracking version"
)

ENTITY_TYPES = (
    EntityType(
        "email",
        finders=(
            PatternRecognizer(
                rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                trigger="@",
                check=_is_email,
            ),
            PatternRecognizer(
                rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
                trigger=r"[\[(]at[\])]",
            ),
        ),
        typical=r"[ .\])][A-Za-z]{2,6}\z",
        atypical=r"[0-9]\z",
        keys="[a-z]+",
        # Positive: email providers and top-level domains. Negative: file extensions.
        listed="com edu gmail gmx gov hotmail icloud net org outlook proton yahoo",
        unlisted="css gif jpg js png svg",
        cues="contact correo courriel email mail mailto reach write",
    ),
    EntityType(
        "ip",
        finders=(
            PatternRecognizer(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGIT, _is_ip),
            PatternRecognizer(
                r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?+){2,7}+[0-9A-Fa-f]{1,4}(?![\w:])",
                ":",
            ),
        ),
        typical=r"\A(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}|::|(?::\w++){7}",
        atypical=r"\A[0-9]{1,2}(?::[0-9]{2}){2}\z",
        keys=r"\A\w+",
        # Positive: private and common global address prefixes. Negative: non-host prefixes.
        listed="10 172 192 2001 2600 2a00 2a01 2a02 fe80",
        unlisted="0 127 255",
        cues="addr address client host ip ipv4 ipv6 login server",
    ),
    EntityType(
        "card",
        finders=(
            PatternRecognizer(
                r"[0-9](?:[\x20-]?[0-9])++", _DIGIT, _is_card, min_length=13
            ),
            # Match a card number next to another number; the first pattern merges the two.
            PatternRecognizer(
                r"(?<![0-9])[0-9]{15,16}+(?= [0-9])|(?<=[0-9] )[0-9]{15,16}+(?![0-9])",
                _DIGIT,
                _is_card,
                decisive=False,
            ),
        ),
        typical=r"\A(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4} [0-9]{6} [0-9]{5})\z",
        atypical=r"\A(?:[0-9]{1,3}[ -]|(?:(?:19|20)[0-9]{2}[ -]){3}|.{24})|0{8}",
        keys=r"\A(?:[0-14]|[0-9]{2})",
        # Positive: major card issuer prefixes. Negative: prefixes that no bank card uses.
        listed="34 35 37 4 51 52 53 54 55 60 62 65",
        unlisted="0",
        cues="amex card carte credit debit kreditkarte mastercard payment tarjeta visa",
    ),
    EntityType(
        "phone",
        finders=(
            PatternRecognizer(
                r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", _is_phone, min_length=8
            ),
            PatternRecognizer(
                rf"{_LEFT_BOUNDARY}(?:\([0-9]{{2,5}}\) ?|[0-9]{{3,5}}[ ./-])[0-9]{{3,4}}[ .-][0-9]{{4}}"
                rf"(?![ .-]?[0-9])|{_PHONE_BEFORE_A_NUMBER}",
                _DIGIT,
            ),
        ),
        typical=r"\A(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\z|\A\+[0-9]{1,3} \(",
        atypical=r"\A\+[0-9]+\.[0-9]+\z|.{25}|000[ .-]0000",
        keys=r"\A\+?[0-9]+",
        # Positive: calling codes of large countries. Negative: toll-free (business) prefixes.
        listed="+1 +33 +34 +39 +44 +49 +52 +55 +61 +81 +86 +91",
        unlisted="800 833 844 855 866 877 888",
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp",
    ),
    EntityType(
        "account",
        finders=(
            PatternRecognizer(
                rf"{_LEFT_BOUNDARY}(?:[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}"
                r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?+)(?![\w-])",
                _DIGIT,
            ),
        ),
        typical=r"\A(?:[0-8][0-9]{2}-|[A-Z]{2}[0-9]{2} ?(?:[A-Z]{4})?[0-9 ]+\z)",
        atypical=r"\A(?:000|666|9)|-00-|-0000",
        keys=r"\A[a-z]{2}",
        # IBAN country codes.
        listed="at be ch de es fr gb ie it nl pl pt se",
        unlisted="",
        cues="account bank compte cuenta iban konto security ssn taxpayer",
    ),
    EntityType(
        "secret",
        finders=(
            PatternRecognizer(
                rf"(?<![\w-])(?:{_HAS_LETTER_AND_DIGIT}(?:[\w-]{{20,}}+|{_ASSIGNED_VALUE})|AKIA[A-Z]{{16}}\b)",
                trigger=f"{_DIGIT}|AKIA",
            ),
        ),
        typical=r"\A(?:[0-9a-f]{32,}+|[A-Z0-9]{20}|(?:[a-z]{2,6}[_-]){1,2}[A-Za-z0-9]{20,}+)\z",
        atypical=r"(?:[_-][a-z]{3,}+){3}",
        keys=r"\A(?:akia|aiza|[a-z]+(?=[_-]))",
        # Prefixes of well-known access keys.
        listed="aiza akia gho ghp ghs glpat hf pk sk xoxb xoxp",
        unlisted="",
        cues="apikey auth authorization bearer credential key passwd password secret token",
    ),
    EntityType(
        "name",
        finders=(
            PatternRecognizer(
                rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:Dear|Contact|Call|Ask|The)\b)"
                rf"(?:(?:{_HONORIFICS})\.? {_NAME_PART}(?: {_NAME_PART})?+"
                rf"|{_NAME_PART}(?: \p{{Lu}}\.)?+(?: {_NAME_PART}){{1,2}}+)",
                trigger=r"\p{Lu}",
            ),
        ),
        typical=rf"\A(?:{_HONORIFICS})\b",
        atypical=r"\A(\p{L}++) \1\b",
        keys=r"\p{L}+",
        # Positive: common first and last names. Negative: organisation, place and licence terms.
        listed=(
            "alice anna antonio barbara brown carlos carmen charles daniel david dubois elizabeth "
            "emma fernández fischer garcía hans james jane jean jennifer john johnson jones josé "
            "juan klaus laura linda lópez maria marie maría mary michael miller müller patricia "
            "paul peter pierre richard robert rodríguez sarah schmidt schneider smith sophie susan "
            "thomas william williams wilson"
        ),
        unlisted=(
            "avenue bank city college commons company corporation county foundation inc institute "
            "license ltd public republic river road school states street university"
        ),
        cues="ask author call contact dear name named patient regards signed sincerely",
    ),
    EntityType(
        "address",
        finders=(
            PatternRecognizer(
                rf"(?<![\w.,])[0-9]{{1,5}}(?: {_NAME_PART}){{1,3}} (?:{_STREET_SUFFIXES})\b",
                _DIGIT,
            ),
        ),
        typical=r"\A[1-9][0-9]* \p{L}+ \p{L}+\z",
        atypical=r"\A0",
        keys=r"\p{L}+",
        # Positive: unambiguous street suffixes. Negative: Wall Street, often meaning the industry.
        listed="avenue boulevard lane road street",
        unlisted="wall",
        cues="address deliver lives living resides ship",
    ),
)
