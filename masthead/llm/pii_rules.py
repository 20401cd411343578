"""PII detection rules: base rules that always apply, and labeling functions that vote.

A vote is true (PII), false (not PII) or null (abstain). Individual labeling functions may be
noisy; ``masthead.llm.weak_labels`` estimates the reliability of each.

Patterns use possessive quantifiers and match only from the start of a character run, so they take
linear time and cannot overflow the stack on texts of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from masthead.llm.columns import total

# Prefilter: every PII kind except names requires one of these characters, and most texts have none.
TRIGGER_CHAR_PATTERN = r"[0-9@(\[]"

# Gazetteers: major email providers, role-based mailboxes, public DNS resolvers, card issuer
# prefixes, country calling codes, published sample SSNs, IBAN country codes, common given names,
# and suffixes of place or organization names.
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo".split()
)
ROLE_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support".split()
)
PUBLIC_RESOLVERS = (
    "1.0.0.1 1.1.1.1 8.8.4.4 8.8.8.8 9.9.9.9 2001:4860:4860::8888".split()
)
CARD_PREFIXES = "22 23 24 25 26 27 34 35 36 37 4 51 52 53 54 55 6011 62 65".split()
CALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 91".split()
)
SAMPLE_SSNS = "078-05-1120 123-45-6789 219-09-9999".split()
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE TR".split()
)
GIVEN_NAMES = """
    Alice Andreas Antonio Barbara Carlos Carmen Catherine Charles Daniel David Elizabeth Emma
    Francisco Hans Isabel Jacques James Jane Jean Jennifer John José Joseph Juan Julia Klaus Laura
    Linda Manuel Maria Marie Mary María Michael Michel Monika Nathalie Patricia Paul Peter Philippe
    Pierre Richard Robert Sabine Sarah Sophie Susan Thomas Ursula William Wolfgang
""".split()
SURNAME_STOPWORDS = """
    Airport Avenue Award Bay Center College County Foundation Hospital Inc Institute Island Museum
    Prize River Road School Square Station Street University
""".split()

# Context cues: titles and phrases that precede a name, and words that precede a non-PII number.
NAME_CUES = (
    "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
NAME_PHRASES = ["name is", "Name:", "appelle", "heiße", "llamo"]
NON_PII_CUES = """
    build chapter doi invoice isbn issn order part release section serial sku tracking version
""".split()

_MAILBOX_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

LabelingFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class BaseRule:
    """A regex whose leftmost matches are treated as PII if they pass a validation check."""

    pattern: str
    check: LabelingFunction


@dataclass(frozen=True)
class CandidateRule:
    """A high-recall regex for candidate spans, and the labeling functions that vote on them.

    Attributes:
        pattern: Regex that matches candidates.
        form: Labels a candidate by its format or checksum.
        gazetteer: Labels a candidate using lists of known values.
        cue: Regex for a positive context cue at the end of the preceding text.
        needs_mark: Whether a text must match ``TRIGGER_CHAR_PATTERN`` to contain a candidate.
    """

    pattern: str
    form: LabelingFunction
    gazetteer: LabelingFunction
    cue: str
    needs_mark: bool = True

    def context(self, preceding_text: Column) -> Column:
        """Label a candidate based on the text that precedes it."""
        return _vote(
            preceding_text.rlike(self.cue),
            preceding_text.rlike(_build_cue_pattern(NON_PII_CUES)),
        )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, False).when(is_positive, True)


def _any_of(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _build_cue_pattern(cues: Sequence[str]) -> str:
    return rf"(?iu)(?<!\p{{L}}){_any_of(cues)}(?!\p{{L}})[^0-9\n]{{0,20}}\z"


def _is_full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(_extract_digits(value)).between(min_digits, max_digits)


def _is_ipv4(value: Column) -> Column:
    return _is_full_match(value, rf"(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(i % 2 == 1, doubled).otherwise(digit)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term).cast(
        "array<int>"
    )
    return F.when(_has_digit_count(value, 12, 19), total(terms) % 10 == 0).otherwise(
        False
    )


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), r"\A(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _label_ip_format(value: Column) -> Column:
    is_ipv6 = _is_full_match(
        value, r"(?:\w+:){7}\w+|(?=.*[0-9])\w{4}(?::\w+)*::(?:\w+:)*\w+"
    )
    return _is_ipv4(value) | is_ipv6


def _label_phone_format(value: Column) -> Column:
    national_pattern = (
        r"(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[ .-]\d{4}"
        r"|0[1-9](?:[ .]\d\d){4}"
        r"|\(0\d{2,4}\) ?\d[\d -]+"
    )
    is_date = value.rlike(
        r"\A(?:\d{4}-\d\d-\d\d|\d\d[.-]\d\d[.-]\d{4}|[12]\d{3}-[12]\d{3})(?!\d)"
    )
    is_international = value.startswith("+") & _has_digit_count(value, 9, 15)
    is_non_phone = is_date | _is_ipv4(value) | ~_has_digit_count(value, 7, 15)
    return _vote(
        is_international | _is_full_match(value, national_pattern), is_non_phone
    )


def _build_name_pattern() -> str:
    full_name = (
        rf"{_any_of(GIVEN_NAMES)}(?: \p{{Lu}}\.)?(?: {_NAME_WORD_PATTERN}){{1,2}}"
    )
    name_after_cue = (
        rf"(?<={_NAME_CUE_PATTERN}){_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})?"
    )
    return rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{full_name}|{name_after_cue})(?!\p{{L}})"


_NAME_CUE_PATTERN = rf"(?<!\p{{L}})(?:{_any_of(NAME_CUES)}\.?|{_any_of(NAME_PHRASES)}) "

BASE_RULES = {
    "email": BaseRule(
        rf"(?:\G|(?<!{_MAILBOX_CHAR_PATTERN})){_MAILBOX_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": BaseRule(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4),
    "card": BaseRule(r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": BaseRule(
        r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: _has_digit_count(value, 9, 15)
    ),
}

CANDIDATE_RULES = {
    "email": CandidateRule(
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)"
        r"[\p{L}0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\p{L}0-9-]++)++",
        form=lambda value: value.rlike(r"[.)\] ]\p{L}{2,24}\z"),
        gazetteer=lambda value: _vote(
            value.rlike(rf"(?i)[@)\] ]{_any_of(MAIL_PROVIDERS)}[.(\[ ]"),
            value.rlike(rf"(?i)\A{_any_of(ROLE_MAILBOXES)}[@(\[ ]"),
        ),
        cue=_build_cue_pattern(
            "contact correo courriel e-mail email kontakt mail write".split()
        ),
    ),
    "ip": CandidateRule(
        r"(?<![\w.:])(?:\d{1,3}(?:\.\d{1,3}){3}|(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4})(?!\.?\w)",
        form=_label_ip_format,
        gazetteer=lambda value: F.when(value.isin(PUBLIC_RESOLVERS), False),
        cue=_build_cue_pattern(
            "address adresse client dirección host ip ipv4 ipv6 login".split()
        ),
    ),
    "card": CandidateRule(
        r"\d(?<![\w+]\d)(?<!\d[.,]\d)"
        r"(?:\d{12,18}|\d{3}(?:[ .-]\d{4}){3}|\d{3}[ .-]\d{6}[ .-]\d{5})(?!\w)",
        form=_is_card,
        gazetteer=lambda value: value.rlike(rf"\A{_any_of(CARD_PREFIXES)}"),
        cue=_build_cue_pattern(
            "amex card carte karte kreditkarte mastercard tarjeta visa".split()
        ),
    ),
    "phone": CandidateRule(
        r"(?=[0-9+(])(?<![\w.,+-])(?=[\d ().+-]{7})(?:\+\d{1,3}[ .-]?(?:\d[ .-])?|1[ .-])?"
        r"(?:\(\d{2,5}\) ?)?\d{2,12}+(?:[ .-]\d{2,8}+(?!\w)){0,4}(?!\w|[.,]\d)",
        form=_label_phone_format,
        gazetteer=lambda value: F.when(
            value.rlike(rf"\A\+{_any_of(CALLING_CODES)}")
            & _has_digit_count(value, 9, 15),
            True,
        ),
        cue=_build_cue_pattern(
            "call fax mobile móvil phone tel telefon teléfono tél téléphone".split()
        ),
    ),
    "ssn": CandidateRule(
        r"\d(?<![\w-]\d)\d\d-\d\d-\d{4}(?![\w-])",
        form=lambda value: _is_full_match(
            value, r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+"
        ),
        gazetteer=lambda value: F.when(value.isin(SAMPLE_SSNS), False),
        cue=_build_cue_pattern(["social security", "ssn", "taxpayer"]),
    ),
    "iban": CandidateRule(
        r"[A-Z](?<!\w[A-Z])[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        form=_is_iban,
        gazetteer=lambda value: F.left(value, F.lit(2)).isin(IBAN_COUNTRIES),
        cue=_build_cue_pattern("account compte cuenta iban konto".split()),
    ),
    "name": CandidateRule(
        _build_name_pattern(),
        form=lambda value: F.when(value.rlike(r"\A(\S+) \1(?!\S)"), False),
        gazetteer=lambda value: _vote(
            F.substring_index(value, " ", 1).isin(GIVEN_NAMES),
            F.substring_index(value, " ", -1).isin(SURNAME_STOPWORDS),
        ),
        cue=rf"{_NAME_CUE_PATTERN}\z",
        needs_mark=False,
    ),
}

PII_KINDS = tuple(CANDIDATE_RULES)
