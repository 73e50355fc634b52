-- uses: property_history = ingest_pending_files, live_listings = refresh_all_portals, answer_all_messages
FROM answer_all_messages
