CASE upper(trimmed($1)) WHEN 'Y' THEN 'Y' WHEN 'YES' THEN 'Y' WHEN 'N' THEN 'N' END
