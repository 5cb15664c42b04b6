-- Cross-tab rows matched to lookup countries by two-letter code.
SELECT p.indic_geo AS key, p.area, l.country, l.country_code_3_digit, p.y2019 AS share_text
FROM (SELECT *, CASE WHEN strpos(indic_geo, ',') > 0 THEN substr(indic_geo, strpos(indic_geo, ',') + 1) END AS area FROM population_by_age) p
JOIN country_lookup l ON p.area = l.country_code_2_digit
