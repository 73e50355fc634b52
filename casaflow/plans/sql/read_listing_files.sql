-- uses: csv_lines = file_lines, file_listings
FROM file_listings
