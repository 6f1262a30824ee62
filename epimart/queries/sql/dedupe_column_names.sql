-- The combined summaries without the indicator measures that repeat a vaccination measure's name.
SELECT COLUMNS(lambda name: name NOT LIKE '%_indicators') FROM ${combine_inner}
