-- Two-digit years are first written out, and quarters turned into their first month.
list_transform(
    [regexp_replace(regexp_replace(regexp_replace(upper(trimmed($1)),
        '^([0-9]{1,2}/[0-9]{1,2}/|[0-9]{1,2}-[A-Z]{3}-)([5-9][0-9])$', '\119\2'),
        '^([0-9]{1,2}/[0-9]{1,2}/|[0-9]{1,2}-[A-Z]{3}-)([0-4][0-9])$', '\120\2'),
        '^([A-Z]{3})-([0-9]{2})$', '\1 20\2')],
    lambda t: CASE
        WHEN leading_iso_date(t) IS NOT NULL THEN leading_iso_date(t)
        WHEN t SIMILAR TO '[0-9]{5}' THEN DATE '1899-12-30' + try_cast(t AS INT)
        WHEN t SIMILAR TO '[12][0-9]{7}' THEN try_cast(t[1:4] || '-' || t[5:6] || '-' || t[7:8] AS DATE)
        WHEN t SIMILAR TO '[12][0-9]{3}-[0-9]{2}' THEN try_cast(t || '-01' AS DATE)
        WHEN t SIMILAR TO 'Q[1-4] [12][0-9]{3}' THEN make_date(t[4:7]::INT, 3 * t[2]::INT - 2, 1)
        WHEN t SIMILAR TO '([0-9]{1,2}/[0-9]{1,2}/|[0-9]{1,2}-[A-Z]{3}-|[A-Z]+ )[12][0-9]{3}'
            THEN try_strptime(t, ['%m/%d/%Y', '%d-%b-%Y', '%b %Y', '%B %Y'])::DATE
    END
)[1]
