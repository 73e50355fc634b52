-- uses: csv_lines = joined_file_lines, file_listings
FROM file_listings
