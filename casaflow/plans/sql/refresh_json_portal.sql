-- uses: refresh_all_portals
FROM live_listings WHERE page != 0 UNION ALL FROM refresh_all_portals WHERE page = 0
