"""Regex patterns for PII candidates, and the weak labelers that vote on each candidate.

A labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Two check the format of the value, one looks it
up in gazetteers, and two check the surrounding context. No labeler needs to be accurate on its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from leadflow.functions.evaluation import bind

LABELERS = ("format", "placeholder", "gazetteer", "cue", "surroundings")

_NEVER_MATCH_PATTERN = "(?!)"

# Gazetteers: common given names, email providers, shared mailboxes, organisation keywords, street suffixes,
# and card issuer and access key prefixes.
_GIVEN_NAMES = (
    "Ahmed|Alice|Andrea|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|Elizabeth|Emma|"
    "Fatima|Francisco|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Joseph|Juan|Julia|Klaus|Laura|Linda|"
    "Lucía|Lukas|Manuel|Maria|María|Marie|Mary|Michael|Michel|Mohammed|Monika|Nathalie|Olivia|Patricia|Paul|Peter|"
    "Philippe|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang|Yuki"
)
_MAIL_PROVIDERS = (
    "aol|gmail|gmx|hotmail|icloud|orange|outlook|proton|protonmail|web|yahoo"
)
_SHARED_MAILBOXES = (
    "abuse|admin|contact|info|no-?reply|postmaster|sales|support|webmaster"
)
_ORGANISATION_WORDS = "Avenue|Bank|Company|Foundation|Inc|Institute|License|Ltd|Public|Road|Street|University"
_STREET_WORDS = (
    "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|Square|St|Street|Way"
)
_CARD_PREFIXES = "34|37|4|5[1-5]|6011|65"
_KEY_PREFIXES = "AIza|AKIA|ghp_|glpat-|sk-|sk_live_|xox[abp]-"

# Context keywords: labels of non-PII identifiers, words that tie a value to a person, and units.
_IMPERSONAL_CUES = "build|checksum|commit|invoice|isbn|item|md5|order|part|serial|sha1|sha256|sku|tracking|version"
_PERSONAL_WORDS = "customer|employee|her|his|meine?|my|patient|their|your"
_UNITS = "bytes|dollars|eur|euros|kg|km|usd"


@dataclass(frozen=True)
class PiiKind:
    """Detection patterns and rules for one kind of PII.

    ``pattern`` extracts candidates from texts that match the cheaper ``hint`` prefilter. ``well_formed``
    and ``malformed`` trigger the format labeler's positive and negative votes; ``listed`` and
    ``listed_as_other`` do the same for the gazetteer labeler. ``cues`` are keywords that typically precede
    a value. If ``rule`` is set, it alone decides whether a span is reported, and votes only affect its score.
    """

    name: str
    pattern: str
    cues: str
    hint: str = "[0-9]"
    well_formed: str = _NEVER_MATCH_PATTERN
    malformed: str = _NEVER_MATCH_PATTERN
    listed: str = _NEVER_MATCH_PATTERN
    listed_as_other: str = _NEVER_MATCH_PATTERN
    rule: Callable[[Column], Column] | None = None

    def votes(self, value: Column, before: Column, after: Column) -> list[Column]:
        """Return the votes on a candidate in ``LABELERS`` order, given the text before and after it."""
        if self.rule:
            format_vote = when(self.rule(value), 1).otherwise(-1)
        else:
            format_vote = _vote(
                value.rlike(self.well_formed), value.rlike(self.malformed)
            )
        return [
            format_vote,
            _vote(
                lit(False),
                value.rlike(
                    r"(?i)(\w)\1{7}|123\W?45\W?6\W?789|^(\S++) \2$|^(?:john|jane)\Wdoe\b"
                ),
            ),
            _vote(value.rlike(self.listed), value.rlike(self.listed_as_other)),
            _vote(
                _is_preceded_by_cue(before, self.cues, 3),
                _is_preceded_by_cue(before, _IMPERSONAL_CUES, 1),
            ),
            _vote(
                _is_preceded_by_cue(before, _PERSONAL_WORDS, 3),
                after.rlike(rf"(?i)^ ?(?:{_UNITS})\b"),
            ),
        ]


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _is_preceded_by_cue(before: Column, cues: str, max_words_between: int) -> Column:
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}\P{{L}}*+$"
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid_number(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return bind(_extract_digits(value), is_valid_number)


# The lookbehinds and possessive quantifiers do not change what is matched. They keep matching linear-time
# and avoid stack overflows on long runs of letters or digits.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|correo|courriel|e-?mail|mail|write",
        hint="@",
        listed=rf"(?i)@(?:{_MAIL_PROVIDERS})\.",
        listed_as_other=rf"(?i)^(?:{_SHARED_MAILBOXES})@",
        rule=lambda value: lit(True),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="address|client|host|ip|login",
        listed_as_other=r"^(?:0|10|127|192\.168|255)\.",
        rule=_is_ip,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        cues="amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa",
        listed=f"^(?:{_CARD_PREFIXES})",
        rule=_is_card,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues="call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
        listed=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
        rule=_is_phone,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])"
        r"[0-9]{3,4}[ .-]?[0-9]{4}(?![ .-]?[0-9]|\w)",
        cues="call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
        well_formed=r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$",
        listed_as_other=r"^\(?0?8(?:00|66|77|88)\b",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues="social security|ssn|tax id|taxpayer",
        well_formed="^[0-8]",
        malformed="^(?:000|666|9)|-00-|-0000",
    ),
    PiiKind(
        "bank_account",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        cues="account|compte|cuenta|iban|konto|transfer",
        well_formed=r"^.{4}(?: ?[A-Z]{4})?[ 0-9]+$",
        listed="^(?:AT|CH|ES|FR|GB|IT|NL|PL|PT)|^(?:BE|DE)[ 0-9]+$",
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        cues="birth|birthday|born|dob|geboren|nacimiento|naissance",
        malformed="^(?!.*(?:19|20)[0-9]{2})",
    ),
    PiiKind(
        "street_address",
        rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{_STREET_WORDS})\b",
        cues="address|deliver|lives|resides|ship",
        listed=" (?:Avenue|Boulevard|Lane|Road|Street)$",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[0-9_-]*+[A-Za-z])[A-Za-z_-]*+[0-9][\w-]*+",
        cues="apikey|bearer|key|password|passwort|secret|token",
        well_formed="^(?=.*[a-z])(?=.*[A-Z])(?:[^0-9]*+[0-9]++){3}",
        listed=f"^(?:{_KEY_PREFIXES})",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll})",
        cues="author|dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|señora?|signed",
        hint="",
        listed=f"^(?:{_GIVEN_NAMES}) ",
        listed_as_other=rf"\b(?:{_ORGANISATION_WORDS})\b",
    ),
)
