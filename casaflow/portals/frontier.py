"""Seed requests for a crawl, generated before fetching starts."""

from pyspark.sql import DataFrame

from casaflow.frames import aggregate
from casaflow.functions.sql import literal, named_struct
from casaflow.portals import api_portal, api_searches
from casaflow.portals.api_portal import ApiPortal
from casaflow.portals.card_portal import CardPortal
from casaflow.portals.json_portal import JsonPortal

# Portal URLs: a result list template per page portal (takes the Spanish operation name) and the API search endpoint.
RESULT_LIST_URL_TEMPLATES = {
    JsonPortal.page: f"{JsonPortal.site}/casas-departamentos-ph-{{}}-capital-federal.html",
    CardPortal.page: f"{CardPortal.site}/departamento-y-casa-{{}}-localidad-capital-federal",
}
OPERATION_NAMES = {"sale": "venta", "rent": "alquiler"}
API_SEARCH_URL = "https://portal-c.example/sites/MLA/search?category=MLA1473"


def _percent_encode(text: str) -> str:
    """Percent-encode a string expression. Spark's `url_encode` uses form encoding, which differs in three characters."""
    return f"replace(replace(replace(url_encode({text}), '+', '%20'), '*', '%2A'), '%7E', '~')"


def _plan_search_calls(listings_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Plan pagination offsets from each searched term's latest crawl. Unsearched neighborhoods get all offsets."""
    latest_df = aggregate(searches_df, ["term"], crawl_date="max(crawl_date)")
    neighborhoods_df = listings_df.selectExpr(
        "translate(trim(neighborhood), 'áéíóúüñÁÉÍÓÚÜÑ', 'aeiouunAEIOUUN') AS term"
    ).distinct()
    unsearched_df = neighborhoods_df.join(latest_df, "term", "left_anti")
    combined_df = searches_df.join(
        latest_df, latest_df.columns, "left_semi"
    ).unionByName(unsearched_df, allowMissingColumns=True)
    return api_searches.plan_offsets(combined_df.filter("term != ''"))


def build_seed_requests(listings_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Build the `request_url` for both page portals' result lists and for every required API search call."""
    url = f"concat({literal(API_SEARCH_URL)}, '&q=', {_percent_encode('term')}, '&offset=', result_offset)"
    api_requests_df = _plan_search_calls(listings_df, searches_df).selectExpr(
        f"{ApiPortal.page} AS page",
        f"{literal(api_portal.OPERATION)} AS operation",
        "term",
        "result_offset",
        f"{url} AS request_url",
    )
    result_list_structs = ", ".join(
        named_struct(
            page=literal(page),
            operation=literal(operation),
            request_url=literal(url_template.format(name)),
        )
        for page, url_template in RESULT_LIST_URL_TEMPLATES.items()
        for operation, name in OPERATION_NAMES.items()
    )
    return api_requests_df.unionByName(
        listings_df.sparkSession.sql(f"SELECT inline(array({result_list_structs}))"),
        allowMissingColumns=True,
    )
