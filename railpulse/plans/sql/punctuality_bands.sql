SELECT band, "count", ((2000 * "count" + total) // (2 * total)) / 10 AS pct FROM newest_bands
ORDER BY place
