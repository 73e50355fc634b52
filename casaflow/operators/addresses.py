"""Parse free-form street addresses into canonical components."""

from pyspark.sql import DataFrame

from casaflow.frames import with_columns_no_pushdown
from casaflow.functions.sql import case_when, literal, map_values
from casaflow.functions.text import normalize_name, match_key

# Canonical street types and their spellings in listings.
STREET_TYPES = {
    "avenida": ("avenida", "avda", "av"),
    "boulevard": ("boulevard", "bulevar", "blvd", "bv"),
    "calle": ("calle",),
    "pasaje": ("pasaje", "psje", "pje"),
}

# Placeholder values that indicate a missing address.
PLACEHOLDERS = (
    "consultar",
    "a consultar",
    "sin direccion",
    "direccion no disponible",
    "no disponible",
    "s/d",
)

# Titles in street names, and their usual abbreviations.
TITLES = {
    "almirante": ("alte", "almte"),
    "capitan": ("cap",),
    "coronel": ("cnel",),
    "doctor": ("dr",),
    "general": ("gral",),
    "gobernador": ("gob", "gdor"),
    "ingeniero": ("ing",),
    "presidente": ("pte", "pres"),
    "santa": ("sta",),
    "sargento": ("sgto",),
    "teniente": ("tte",),
}

_CANONICAL_STREET_TYPES = {
    variant: name for name, variants in STREET_TYPES.items() for variant in variants
}
_CANONICAL_TITLES = {
    variant: name for name, variants in TITLES.items() for variant in variants
}
_MONTHS = "enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre"
_GROUND_FLOOR = r"\b(?:pb|planta baja)\b"
# The floor number can follow "piso" ("Heleril 12 piso 3") or precede it ("Heleril 12, 3 piso").
_FLOOR = r"\bpiso [0-9]{1,3}(?![0-9])[^ ]*|\b[0-9]{1,2}(?:[°º][^ ]*(?: piso\b)?|[a-z]{2,3} piso\b| piso\b(?! [0-9]))"
_UNIT = r"\b(?:depto|dpto|dto|departamento|unidad|uf|oficina|of|local|cuerpo) (?:[a-z]|[0-9]+[a-z]?)\b"
_NUMBERED_ROAD_PATTERN = "(?:ruta(?: nacional| provincial)?|autopista|diagonal) (?:nro |n[°º] ?)?[0-9]{1,3}(?![^ ])"

# Capture groups: street type, street, number prefix ("al" marks a block) and house number. Dates ("9 de julio") and
# road numbers belong to the street name. Without a house number, the whole text is treated as the street.
_ADDRESS_PATTERN = (
    rf"\A(?:({'|'.join(_CANONICAL_STREET_TYPES)}) )?((?>{_NUMBERED_ROAD_PATTERN}|.).*?)"
    rf"(?: (al |nro |n[°º] ?)?([0-9]{{1,9}})(?:[a-z]|bis)?(?![^ ]| de (?:{_MONTHS}))|(?: s/n\b.*)?\z)"
)


def _normalise_address_text(address: str) -> str:
    """Normalise case, accents, punctuation, spacing, thousands separators and titles. Placeholders become empty."""
    replacements = {
        "’": "'",
        r"(?<=[0-9])\.(?=[0-9]{3}(?![0-9]))": "",
        "[^a-z0-9/°º']+": " ",
        rf"^ ?(?:{'|'.join(PLACEHOLDERS)})\b.*": "",
    }
    normalised = normalize_name(address)
    for pattern, replacement in replacements.items():
        normalised = (
            f"regexp_replace({normalised}, {literal(pattern)}, {literal(replacement)})"
        )
    expanded_word = f"coalesce({map_values('word', _CANONICAL_TITLES)}, word)"
    return f"array_join(transform(split(trim({normalised}), ' '), word -> {expanded_word}), ' ')"


def _strip_floor_and_unit(address: str) -> str:
    """Remove the floor and unit from any position in a normalised address."""
    floor_or_unit_pattern = (
        rf"(?:(?:{_GROUND_FLOOR}|{_FLOOR})(?: [a-z](?![^ ]))?|{_UNIT}) ?"
    )
    return f"trim(regexp_replace({address}, {literal(floor_or_unit_pattern)}, ''))"


def _extract_floor(address: str) -> str:
    floor_number = (
        f"int(regexp_substr(regexp_substr({address}, {literal(_FLOOR)}), '[0-9]+'))"
    )
    return f"coalesce({floor_number}, if({address} RLIKE {literal(_GROUND_FLOOR)}, 0, NULL))"


def _extract_address_part(group: int) -> str:
    return (
        f"nullif(regexp_extract(_building, {literal(_ADDRESS_PATTERN)}, {group}), '')"
    )


def standardise_addresses(listings: DataFrame) -> DataFrame:
    """Add `street_type`, `street`, `house_number`, `block`, `floor`, `precision` and `building_key`.

    `precision` is "building" with a house number, "block" if the listing only gives the hundred block ("al 2700"),
    "street" without any number, and "unknown" for empty or placeholder addresses. Variants of a building's address
    share a `building_key`, regardless of case, accents, punctuation, floor, street type or trailing remarks.
    """
    parsed = with_columns_no_pushdown(
        with_columns_no_pushdown(
            with_columns_no_pushdown(
                listings, _words=_normalise_address_text("address")
            ),
            _building=_strip_floor_and_unit("_words"),
        ),
        _type=_extract_address_part(1),
        street=_extract_address_part(2),
        _is_block=f"{_extract_address_part(3)} <=> 'al '",
        _number=f"int({_extract_address_part(4)})",
    )
    precision = case_when(
        {
            "unknown": "street IS NULL",
            "street": "_number IS NULL",
            "block": "_is_block",
        },
        "building",
    )
    return parsed.selectExpr(
        *listings.columns,
        f"{map_values('_type', _CANONICAL_STREET_TYPES)} AS street_type",
        "street",
        "if(_is_block, NULL, _number) AS house_number",
        "_number - _number % 100 AS block",
        f"{_extract_floor('_words')} AS floor",
        f"{precision} AS precision",
        f"if(_is_block, NULL, concat({match_key('street')}, ':', _number)) AS building_key",
    )
