-- The reports and countries that list each vaccine.
WITH listed AS (
    SELECT
        upper(country) AS country,
        if(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), TRY_CAST(date AS DATE), NULL)
            AS day,
        unnest(list_distinct([trim(piece, ' ') FOR piece IN string_split(vaccines, ',')]))
            AS vaccine
    FROM vaccinations
    WHERE country <> ''
),
counted AS (
    SELECT *, count(DISTINCT vaccine) OVER (PARTITION BY country) AS n_products
    FROM listed
    WHERE vaccine <> ''
)
SELECT
    vaccine,
    count(*) AS n_reports,
    count(DISTINCT country) AS n_countries,
    count(DISTINCT country) FILTER (n_products = 1) AS n_sole_countries,
    min(day) FILTER (day >= DATE '0001-01-01') AS first_day
FROM counted
GROUP BY vaccine
