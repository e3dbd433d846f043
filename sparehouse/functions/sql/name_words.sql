[coalesce(MAP {'TOR': 'TORVANIC', 'DIST': 'DISTRIBUTION', 'CTR': 'CENTER', 'SYS': 'SYSTEMS'}[word], word)
 FOR word IN regexp_split_to_array(replace(upper($1), '&', ' AND '), '[ .,;:''"()/-]')
 IF word NOT IN ('', 'INC', 'LLC', 'CO', 'COMPANY', 'CORPORATION')]
