-- uses: city_wind_history
SELECT * FROM city_wind_history WHERE strftime(date_valid_std, '%Y-%m') = '2022-02'
