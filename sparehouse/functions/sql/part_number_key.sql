nullif(ltrim(replace(replace(upper($1), ' ', ''), '-', ''), '0'), '')
