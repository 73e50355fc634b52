"""Chat reply templates and formatting."""

from casaflow.functions.sql import literal
from casaflow.functions.text import sentence_case
from casaflow.functions.vocabulary import to_spanish_operation

# User-facing messages and templates.
SEARCH_HEADING = "Resultados de la búsqueda:\n\n"
SEARCH_LINE = "- [%s en %s en %s de %s ambientes: %s %s](%s)"
NO_RESULTS_MESSAGE = "No se encontraron propiedades con los parámetros especificados."
VALUATION_TEMPLATE = "El valor estimado de tu propiedad es %s ARS (%s USD)"
NO_VALUATION_MESSAGE = "No se pudo estimar el valor de tu propiedad ya que no se encontraron propiedades similares."


def format_listing_line() -> str:
    """Format the live listing in the current row as a Markdown link."""
    return f"""format_string(
        {literal(SEARCH_LINE)}, {sentence_case("property_type")}, {to_spanish_operation("operation")},
        neighborhood, rooms, format_number(price, 0), currency, url
    )"""


def format_search_reply(lines: str) -> str:
    """Format a search reply from an array of lines, or return the no-results message if the array is null."""
    return rf"coalesce(concat({literal(SEARCH_HEADING)}, array_join({lines}, '\n')), {literal(NO_RESULTS_MESSAGE)})"


def format_valuation_reply(value_ars: str, value_usd: str) -> str:
    """Format a valuation reply, or return the no-valuation message if `value_ars` is null."""
    reply = f"format_string({literal(VALUATION_TEMPLATE)}, format_number({value_ars}, 0), format_number({value_usd}, 0))"
    return f"if({value_ars} IS NULL, {literal(NO_VALUATION_MESSAGE)}, {reply})"
