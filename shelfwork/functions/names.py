"""Normalized matching keys for names and titles."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish accented letters and their lowercase ASCII equivalents.
_SPANISH_ACCENTED = "áéíóúüñÁÉÍÓÚÜÑ"
_SPANISH_UNACCENTED = "aeiouunaeiouun"

# All lowercase letters with a diacritic in the Latin-1 and Latin Extended-A blocks.
_ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def name_key(name: Column | str) -> Column:
    """Build a key of sorted a-z words, ignoring case, Spanish accents, punctuation and order."""
    normalized = F.translate(
        name,
        _SPANISH_ACCENTED + string.ascii_uppercase,
        _SPANISH_UNACCENTED + string.ascii_lowercase,
    )
    return F.array_join(
        F.sort_array(F.regexp_extract_all(normalized, F.lit("[a-z]+"), 0)), " "
    )


def normalize_words(text: Column | str) -> Column:
    """Return the distinct words in any script, in input order, lowercased and without accents."""
    normalized = F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}", ""),
        _ACCENTED_LETTERS,
        _UNACCENTED_LETTERS,
    )
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    )
