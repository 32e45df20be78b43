SELECT * EXCLUDE (reconciled_country, next_effective_from)
         REPLACE (reconciled_country AS country_iso2,
                  if(effective_to > next_effective_from, next_effective_from, effective_to) AS effective_to)
FROM compared_profiles
