"""Unicode-aware text expressions."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    initcap,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    try_element_at,
    when,
)

# Characters with the Unicode White_Space property. Spark's trim only removes the ASCII space.
_LATIN_SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0)
_OTHER_SPACES = (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "".join(map(chr, _LATIN_SPACES + _OTHER_SPACES))

_CASED_LETTER_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_FIRST_WORD_PATTERN = r"^(\P{IsWhite_Space}++)\p{IsWhite_Space}++"
# Matches most names: capitalised Latin words and numbers, separated by at most one space or hyphen.
_NORMALIZED_WORD_PATTERN = "(?:[A-Z][a-zß-öø-ÿ]*+(?![A-Z])|[0-9.]++)"
_NORMALIZED_NAME_PATTERN = (
    rf"^{_NORMALIZED_WORD_PATTERN}(?:[ -]?+{_NORMALIZED_WORD_PATTERN})*+\z"
)
_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]+"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character; null for null input."""
    return text.rlike(r"\P{IsWhite_Space}")


def normalize_for_matching(text: Column) -> Column:
    """Trim and lowercase text so comparisons ignore case and surrounding whitespace."""
    return lower(strip(text))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: "arvel-doss 4x4" becomes "Arvel-Doss 4X4".

    `initcap` only treats spaces as word boundaries, so a temporary space is inserted before each run. The only
    letter whose capitalised form does not start with a cased letter is ŉ, which is special-cased.
    """
    spaced = regexp_replace(text, f"{_CASED_LETTER_PATTERN}+", " $0")
    return regexp_replace(initcap(spaced), f" (?={_CASED_LETTER_PATTERN}|ʼN)", "")


def tidy_name(name: Column) -> Column:
    """Trim and title-case a name, collapsing any whitespace after the first word to a single space.

    Most names are already normalized and skip the conversion.
    """
    normalized = title_case(regexp_replace(strip(name), _FIRST_WORD_PATTERN, "$1 "))
    return when(name.rlike(_NORMALIZED_NAME_PATTERN), name).otherwise(normalized)


def snake_case(text: Column) -> Column:
    """A header field as a column name: " Selling-Price *" becomes "selling_price"."""
    return btrim(regexp_replace(lower(text), _NON_ALPHANUMERIC_PATTERN, "_"), lit("_"))


def snake_case_name(name: str) -> str:
    """Apply the `snake_case` conversion to a Python string, such as a schema field name."""
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "_", name.lower()).strip("_")


def position_in(text: Column, values: Sequence[str]) -> Column:
    """Return the zero-based index of the text in a small list of values; null if not found."""
    keys = lit(list(values)).cast("array<string>")
    indices = lit(list(range(len(values)))).cast("array<int>")
    return try_element_at(map_from_arrays(keys, indices), text)


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in mapping order."""
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")
