SELECT user_id, country, event_time FROM latest_countries
