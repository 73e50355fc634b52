"""Input table schemas and column groups shared across jobs."""


def parse_column_types(schema: str) -> dict[str, str]:
    """Map each column of a flat DDL schema to its type, preserving column order."""
    return dict(field.split() for field in schema.split(","))


RAW_LISTINGS_SCHEMA = """
    listing_id bigint, created_on string, l2 string, l3 string, rooms int, bedrooms int, bathrooms int,
    surface_total double, surface_covered double, price double, currency string, property_type string,
    operation_type string, title string, description string
"""
LISTING_FILES_SCHEMA = "url string, csv_text string"
FILE_MANIFEST_SCHEMA = "url string, file_name string, loaded boolean"
PROPERTY_HISTORY_SCHEMA = """
    created_on date, neighborhood string, rooms int, bedrooms int, surface_covered float, bathrooms int,
    surface_total float, price int, currency string, property_type string, operation_type string
"""
LIVE_LISTINGS_SCHEMA = """
    url string, property_type string, price int, currency string, expenses int, total_surf int,
    covered_surf int, rooms int, bedrooms int, bathrooms int, address string, neighborhood string,
    garage int, page int, operation string
"""
RESULT_PAGES_SCHEMA = """
    fetch_id bigint, crawl_date date, operation string, base_url string, page_no int,
    fetched_at timestamp_ntz, html string
"""
API_SEARCHES_SCHEMA = """
    search_id bigint, crawl_date date, term string, result_offset int, fetched_at timestamp_ntz, body string
"""
API_ITEMS_SCHEMA = (
    "fetch_id bigint, search_id bigint, fetched_at timestamp_ntz, body string"
)
BOT_MESSAGES_SCHEMA = "event_id bigint, ts timestamp_ntz, body string"
BATCH_REQUESTS_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, command string, operacion string, ubicacion string,
    ambientes int, precio int, moneda string, tipo string, superficie int
"""
FX_QUOTES_SCHEMA = "fetched_at timestamp_ntz, body string"

INPUT_TABLES = {
    "raw_listings": RAW_LISTINGS_SCHEMA,
    "listing_files": LISTING_FILES_SCHEMA,
    "file_manifest": FILE_MANIFEST_SCHEMA,
    "property_history": PROPERTY_HISTORY_SCHEMA,
    "live_listings": LIVE_LISTINGS_SCHEMA,
    "json_pages": RESULT_PAGES_SCHEMA,
    "card_pages": RESULT_PAGES_SCHEMA,
    "damaged_card_pages": RESULT_PAGES_SCHEMA,
    "api_searches": API_SEARCHES_SCHEMA,
    "api_items": API_ITEMS_SCHEMA,
    "bot_messages": BOT_MESSAGES_SCHEMA,
    "batch_requests": BATCH_REQUESTS_SCHEMA,
    "fx_quotes": FX_QUOTES_SCHEMA,
}

RAW_COLUMNS = tuple(parse_column_types(RAW_LISTINGS_SCHEMA))
HISTORY_COLUMNS = tuple(parse_column_types(PROPERTY_HISTORY_SCHEMA))
LIVE_COLUMNS = tuple(parse_column_types(LIVE_LISTINGS_SCHEMA))

# A source is keyed by portal (`page`) and operation; a crawl is keyed by source and date.
SOURCE_KEYS = ("page", "operation")
CRAWL_KEYS = (*SOURCE_KEYS, "crawl_date")
AD_KEYS = (*SOURCE_KEYS, "url")
POSTING_COLUMNS = tuple(column for column in LIVE_COLUMNS if column not in SOURCE_KEYS)
