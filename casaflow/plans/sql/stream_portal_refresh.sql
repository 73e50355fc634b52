-- uses: refresh_all_portals
FROM live_listings WHERE page NOT IN (0, 1) UNION ALL FROM refresh_all_portals WHERE page IN (0, 1)
