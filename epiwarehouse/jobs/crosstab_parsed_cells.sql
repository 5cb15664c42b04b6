-- Every cross-tab cell parsed to an exact decimal.
SELECT indic_geo AS key,
       CAST(substr(year_column, 2) AS INTEGER) AS year,
       cell,
       TRY_CAST(trim(regexp_replace(cell, '[a-z]', '', 'g')) AS DECIMAL(4,2)) AS share
FROM (UNPIVOT population_by_age
      ON y2008, y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019
      INTO NAME year_column VALUE cell)
