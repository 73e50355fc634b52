"""Canonical names for operations, currencies and property types, and mappings from their raw spellings."""

from collections.abc import Mapping
from dataclasses import dataclass

from casaflow.functions.sql import case_when, map_values, is_in


@dataclass(frozen=True)
class Vocabulary:
    """Canonical names and their lowercase aliases. Matching is case-insensitive but does not trim whitespace."""

    spellings: Mapping[str, tuple[str, ...]]
    default: str

    def normalised(self, raw: str) -> str:
        """Map a raw value to its canonical name, or to the default if it is unknown or null."""
        non_default = {
            name: aliases
            for name, aliases in self.spellings.items()
            if name != self.default
        }
        return case_when(
            {
                name: is_in(f"lower({raw})", aliases)
                for name, aliases in non_default.items()
            },
            self.default,
        )

    def knows(self, raw: str) -> str:
        """Check whether a raw value is a known alias, as opposed to one that falls back to the default."""
        return is_in(
            f"lower({raw})",
            [alias for aliases in self.spellings.values() for alias in aliases],
        )


# Aliases that portals use for each canonical name.
OPERATIONS = Vocabulary(
    {"sale": ("venta", "sale"), "rent": ("alquiler", "alquiler temporal", "renta")},
    "rent",
)
CURRENCIES = Vocabulary(
    {"USD": ("usd", "u$s", "dolares", "dólares"), "ARS": ("ars",)}, "ARS"
)
PROPERTY_TYPES = Vocabulary(
    {"DEPARTAMENTO": ("departamento",), "CASA": ("casa",), "PH": ("ph",)},
    "DEPARTAMENTO",
)

# Maps live table operations to the Spanish labels used in chat.
SPANISH_OPERATIONS = {"sale": "venta", "rent": "alquiler"}

# Maps live table property types to their history table equivalents.
HISTORY_TYPES = {"DEPARTAMENTO": "Departamento", "PH": "PH", "CASA": "Casa"}


def to_spanish_operation(operation: str) -> str:
    """Map a canonical operation to its user-facing Spanish label."""
    return map_values(operation, SPANISH_OPERATIONS)


def parse_operation(label: str) -> str:
    """Map a request's Spanish label to its canonical operation, ignoring case. Return null if it is unknown."""
    return map_values(
        f"lower({label})",
        {spanish: canonical for canonical, spanish in SPANISH_OPERATIONS.items()},
    )
