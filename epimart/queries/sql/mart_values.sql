-- The mart in long form.
UNPIVOT (SELECT country, COLUMNS(* EXCLUDE (country))::DOUBLE AS '\0' FROM ${country_mart})
ON COLUMNS(* EXCLUDE (country))
INTO NAME measure VALUE value
