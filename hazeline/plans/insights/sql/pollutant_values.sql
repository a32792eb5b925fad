-- uses: mart_pollutants
UNPIVOT mart_pollutants ON COLUMNS(* EXCLUDE (city_id, observed_at)) INTO NAME pollutant VALUE value
