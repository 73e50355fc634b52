"""Text normalisation, so that spelling variants of a name compare equal."""

from casaflow.functions.sql import literal

COMBINING_MARKS = r"[\u0300-\u036f]"


def lower_unaccent(text: str) -> str:
    """Lowercase a string and strip Spanish diacritics."""
    return f"translate(lower({text}), 'áéíóúüñ', 'aeiouun')"


def normalize_name(text: str) -> str:
    """Lowercase a name and strip accents, combining marks and surrounding spaces."""
    return (
        f"trim(regexp_replace({lower_unaccent(text)}, {literal(COMBINING_MARKS)}, ''))"
    )


def match_key(text: str) -> str:
    """Build a match key containing only lowercase, unaccented letters and digits."""
    return f"regexp_replace({lower_unaccent(text)}, '[^a-z0-9]+', '')"


def sentence_case(text: str) -> str:
    """Uppercase the first character and lowercase the rest, unlike `initcap`, which capitalises every word."""
    return f"concat(upper(left({text}, 1)), lower(substr({text}, 2)))"
