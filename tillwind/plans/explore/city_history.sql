SELECT * FROM history_day WHERE country = 'DE' AND city_name = 'Hamburg'
