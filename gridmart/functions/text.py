"""Text normalization for names, locations and labels."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat_ws,
    floor,
    get,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    try_element_at,
    upper,
    url_decode,
    when,
)

from gridmart.functions.constants import typed_literal

# Honorifics to remove from personal names.
HONORIFICS = ("sr", "sra", "srta", "dr", "dra", "prof", "profª")

# Unicode whitespace and the four ASCII separators, as a string and as a regex character class.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

_WORD_CLASS = r"[\p{L}\p{N}_]"
_HONORIFIC = f"(?<!{_WORD_CLASS})(?:{'|'.join(HONORIFICS)})(?!{_WORD_CLASS})"
_WORD_BREAK = "\x01 "

# A Hangul syllable has one of 19 initials, one of 21 vowels and optionally one of 27 finals.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_FINALS = range(0x11A8, 0x11C3)
# Code points from here up are rare in names, so their lookup runs only on strings containing one.
_FIRST_RARE_CODE_POINT = 0x900
_RARE_CHAR_CLASS = rf"[^\x00-\x{{{_FIRST_RARE_CODE_POINT - 1:x}}}]"


@cache
def _build_accent_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Build maps from common and rare characters to their NFD forms without nonspacing marks."""
    common, rare = {}, {}
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part for part in decomposed if unicodedata.category(part) != "Mn"
        )
        if base not in ("", char) and ord(char) not in _HANGUL_SYLLABLES:
            (common if ord(char) < _FIRST_RARE_CODE_POINT else rare)[char] = base
    return common, rare


def _decompose_rare(char: Column) -> Column:
    def get_jamo(code_points: range, index: Column) -> Column:
        return get(
            typed_literal(list(map(chr, code_points)), "array<string>"),
            index.cast("int"),
        )

    offset = F.ascii(char) - _HANGUL_SYLLABLES.start
    syllables_per_vowel = len(_FINALS) + 1
    jamo = concat_ws(
        "",
        get_jamo(_LEADS, floor(offset / (syllables_per_vowel * len(_VOWELS)))),
        get_jamo(_VOWELS, floor(offset / syllables_per_vowel) % len(_VOWELS)),
        get_jamo(_FINALS, offset % syllables_per_vowel - 1),
    )
    mapped = try_element_at(
        typed_literal(_build_accent_maps()[1], "map<string, string>"), char
    )
    return coalesce(
        when(offset.between(0, len(_HANGUL_SYLLABLES) - 1), jamo), mapped, char
    )


def trim(text: Column) -> Column:
    """Trim all surrounding whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip_accents(text: Column) -> Column:
    """Remove both precomposed and combining accents.

    Letters without a decomposition (ª, ø, Ł, ß) are unchanged.
    """
    common, _ = _build_accent_maps()
    decomposed = array_join(transform(split(text, ""), _decompose_rare), "")
    text = when(text.rlike(_RARE_CHAR_CLASS), decomposed).otherwise(text)
    plain = translate(text, "".join(common), "".join(common.values()))
    return regexp_replace(plain, r"\p{Mn}", "")


def strip_honorifics(lower_case: Column) -> Column:
    """Remove whole-word honorifics from lowercase text."""
    return regexp_replace(lower_case, _HONORIFIC, "")


def strip_special_characters(text: Column) -> Column:
    """Keep only ASCII letters, digits and whitespace."""
    return regexp_replace(text, f"[^a-zA-Z0-9{SPACE_CLASS}]", "")


def title_case(plain: Column) -> Column:
    """Capitalize each letter not preceded by a letter. Expects text without special characters.

    ``initcap`` only starts words after a space, so one is temporarily added at other word starts.
    """
    spaced = regexp_replace(plain, "(?<=[^a-zA-Z ])(?=[a-zA-Z])", _WORD_BREAK)
    return replace(initcap(spaced), lit(_WORD_BREAK))


# Order matters: strip honorifics before punctuation so they do not merge with the next word, and
# strip accents before special characters so accented letters are not dropped.
NAME_CLEANING_STEPS = {
    "null_to_empty": null_to_empty,
    "lower_case": lower,
    "strip_honorifics": strip_honorifics,
    "strip_accents": strip_accents,
    "strip_special_characters": strip_special_characters,
    "trim": trim,
    "title_case": title_case,
}


def clean_person_name(name: Column) -> Column:
    """Strip honorifics, accents and punctuation, then title-case: 'DRA.Inês' becomes 'Ines'."""
    for step in NAME_CLEANING_STEPS.values():
        name = step(name)
    return name


def normalize_city(city: Column) -> Column:
    """Trim a city name, strip its accents and uppercase it; null becomes ''."""
    return upper(strip_accents(trim(null_to_empty(city))))


def normalize_label(label: Column) -> Column:
    """Trim and uppercase a state or category label, preserving accents and nulls."""
    return upper(trim(label))


def normalize_header(name: Column) -> Column:
    """Trim and lowercase a column name, replacing each space with '_'."""
    return replace(lower(trim(name)), lit(" "), lit("_"))


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes in a URI or partition directory name, preserving '+'."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
