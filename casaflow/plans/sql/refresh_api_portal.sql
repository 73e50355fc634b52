-- uses: refresh_all_portals
FROM live_listings WHERE page != 2 UNION ALL FROM refresh_all_portals WHERE page = 2
