"""Parse the saved pages and responses of the three listing portals into postings and crawl plans."""

from casaflow.portals.api_portal import ApiPortal
from casaflow.portals.base import Crawl, PagePortal, Portal
from casaflow.portals.card_portal import CardPortal, DamagedCardPortal
from casaflow.portals.json_portal import JsonPortal

__all__ = [
    "ApiPortal",
    "CardPortal",
    "Crawl",
    "DamagedCardPortal",
    "JsonPortal",
    "PagePortal",
    "Portal",
]
