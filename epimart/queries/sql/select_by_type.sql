-- The vaccinations with their three double columns last.
SELECT COLUMNS(lambda name: name NOT LIKE '%per_hundred'), COLUMNS('per_hundred$')
FROM vaccinations
