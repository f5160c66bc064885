"""PII kinds, each with its candidate pattern and labeling rules.

Patterns use Java regex syntax. Group repetition is possessive or bounded so that no input can
overflow the stack, and matches start only at the beginning of a run of matching characters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from afterbell.llm.expressions import let

# Common given names and family names in English, French, German and Spanish.
_NAMES = """
    alejandro alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel
    david elizabeth emma francisco hans isabel james jean jennifer john jose juan julia karen klaus
    laura linda lucia manuel maria marie mary michael monika nathalie nicolas patricia paul peter
    philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    becker bernard brown davis dubois durand fernandez fischer garcia gonzalez johnson jones lopez
    martin martinez meyer miller moreau müller rodriguez sanchez schmidt schneider smith taylor
    weber williams wilson
"""
# Capitalised words that indicate an institution, a place or a sentence start, not a person.
_NON_NAME_WORDS = """
    bank city company corporation county das der des die el general group institute la las le les
    license los national new north public republic road south states street the this united
    university version
"""
_STREET_TYPES = "avenue boulevard court drive lane place road square street way"
_MAIL_HOSTS = "aol gmail gmx hotmail icloud mail outlook proton yahoo"
_CATALOGUE_CUES = (
    "article build invoice isbn item order ref serial sku ticket tracking version"
)
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_MAIL_CUES = "contact correo courriel email mail mailto reach write"


def any_word_pattern(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated ``words`` as a whole word."""
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidate spans from texts that match the cheaper prefilter ``needs``.
    ``well_formed`` is the regex labeler and returns true, false, or null to abstain. ``known`` and
    ``excluded`` are gazetteer patterns applied to the lowercased span. ``cues`` and
    ``counter_cues`` are positive and negative context words. Spans of a ``base`` kind are reported
    if and only if they are well formed.
    """

    name: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    counter_cues: str = _CATALOGUE_CUES
    known: str | None = None
    excluded: str | None = None
    needs: str | None = "[0-9]"
    base: bool = False


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _make_pattern_labeler(
    like: str | None = None, unlike: str | None = None
) -> Callable[[Column], Column]:
    return lambda span: vote_by_patterns(span, like, unlike)


def vote_by_patterns(
    text: Column, positive_pattern: str | None, negative_pattern: str | None
) -> Column:
    """Return false if the negative pattern matches, true if only the positive does, else null."""
    is_negative = text.rlike(negative_pattern) if negative_pattern else lit(False)
    return when(is_negative, False).when(
        text.rlike(positive_pattern) if positive_pattern else lit(False), True
    )


def _is_ip(span: Column) -> Column:
    return forall(
        split(span, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(span: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    def is_valid_number(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(span), is_valid_number)


def _is_iban(span: Column) -> Column:
    def mod97_step(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(span, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), mod97_step) == 1


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,30}+"

PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: lit(True),
        cues=_MAIL_CUES,
        known=f"@.*{any_word_pattern(_MAIL_HOSTS)}",
        needs="@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        cues="address client host ip login server",
        excluded=r"^(?:0|127|255)\.",
        base=True,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        known="^(?:3[47]|4|5[1-5]|6011).{12}",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: length(_extract_digits(span)).between(10, 15),
        cues=_PHONE_CUES,
        known=r"^\+(?:1|33|34|44|49|886)[ (.-]",
        base=True,
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++",
        _make_pattern_labeler(like=r"\W[a-z]{2,3}$"),
        cues=_MAIL_CUES,
        known=any_word_pattern(_MAIL_HOSTS),
        needs=r"[\[(]at[\])]",
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-])",
        _make_pattern_labeler(
            like=r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-", unlike="^[0-9 ]+$"
        ),
        cues=_PHONE_CUES,
        excluded=r"^\(?8(?:00|66|77|88)",
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="id identity security social ssn taxpayer",
    ),
    PiiKind(
        "bank_account",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
        cues="account bank compte cuenta iban konto transfer",
        known="^(?:at|be|ch|de|es|fr|gb|ie|it|nl|pl|pt)",
    ),
    PiiKind(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?!\w)",
        _make_pattern_labeler(unlike="(?!19|20)[0-9]{4}"),
        cues="birth birthday born dob geboren nacida nacido naissance née",
        counter_cues="due effective posted published released since until updated",
    ),
    PiiKind(
        "address",
        rf"(?<![\w.])[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}",
        _make_pattern_labeler(unlike="^(?:19|20)[0-9]{2} "),
        cues="address deliver home lives located resides ship",
        known=any_word_pattern(_STREET_TYPES),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        lambda span: span.rlike("(?:[0-9][A-Za-z].{0,40}?){2}[0-9]"),
        cues="apikey auth bearer key passwd password secret token",
        counter_cues="checksum commit digest hash md revision sha uuid",
        known="^(?:akia|gh[ops]_|sk[_-]|xox[bp]-)",
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}}){_NAME_PATTERN}(?: \p{{Lu}}\.)?(?: {_NAME_PATTERN}){{1,2}}(?!\p{{L}})",
        _make_pattern_labeler(like=r" \p{Lu}\. ", unlike=r"(?<!\S)(\S+) \1(?!\S)"),
        cues="dear dr frau herr madame monsieur mr mrs ms name named patient señor señora signed",
        counter_cues="in near the",
        known=any_word_pattern(_NAMES),
        excluded=any_word_pattern(_NON_NAME_WORDS),
        needs=None,
    ),
)
