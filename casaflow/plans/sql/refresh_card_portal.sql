-- uses: refresh_all_portals
FROM live_listings WHERE page != 1 UNION ALL FROM refresh_all_portals WHERE page = 1
