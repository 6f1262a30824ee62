-- Each name's usual code, and the most used name of that code unless a dataset tells them apart.
WITH reports(dataset, name, code, date_text) AS (
    SELECT 1, country, iso_code, date FROM vaccinations
    UNION ALL SELECT 2, country_name, country_code, dateofrecord FROM cases
    UNION ALL SELECT 3, location, iso_code, date_noted FROM indicators
),
keyed AS (
    SELECT
        dataset,
        upper(name) AS country,
        nullif(upper(trim(code, ' ')), '') AS given_code,
        if(
            regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001',
            TRY_CAST(date_text AS DATE),
            NULL
        ) AS report_day
    FROM reports
    WHERE trim(name, ' ') <> ''
),
uses AS (
    SELECT
        dataset,
        country,
        first(given_code ORDER BY n DESC, given_code) FILTER (given_code IS NOT NULL) AS own_code,
        count(*) AS n_uses,
        min(report_day) AS first_day,
        max(report_day) AS last_day
    FROM (SELECT *, count(*) OVER (PARTITION BY dataset, country, given_code) AS n FROM keyed)
    GROUP BY dataset, country
),
names AS (
    SELECT
        country,
        first(own_code ORDER BY n_votes DESC, n DESC, own_code) AS code,
        sum(n)::BIGINT AS n_rows
    FROM (
        SELECT country, own_code, count(own_code) AS n_votes, sum(n_uses) AS n
        FROM uses
        GROUP BY country, own_code
    )
    GROUP BY country
),
coded AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, code ORDER BY n_rows DESC, country) AS place
    FROM uses JOIN names USING (country)
    WHERE own_code IS NOT NULL
),
conflicts AS (
    SELECT other.country, min(chief.country) AS conflicts_with
    FROM coded AS other JOIN coded AS chief USING (dataset, code)
    WHERE chief.place = 1
        AND other.own_code <> chief.own_code
        AND other.first_day <= chief.last_day
        AND chief.first_day <= other.last_day
    GROUP BY other.country
)
SELECT
    country,
    code,
    n_rows,
    if(code IS NULL OR conflicts_with IS NOT NULL, country, first(country) OVER most_used)
        AS canonical,
    conflicts_with
FROM names LEFT JOIN conflicts USING (country)
WINDOW most_used AS (PARTITION BY code ORDER BY n_rows DESC, country)
