SELECT * FROM ranked_stops WHERE stop_rank <= 15
