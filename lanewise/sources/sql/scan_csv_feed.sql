SELECT download_id, url, verdict, records, first_day, last_day
FROM scanned_downloads
