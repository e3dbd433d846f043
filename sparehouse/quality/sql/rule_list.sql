-- One letter per rule, in number order. S stands for Consistency.
WITH sources (source, dimensions, severities) AS (VALUES
    ('M-BR', 'CVSSUVV', 'HMLLHLL'), ('M-PF', 'UCCSVVC', 'HHMLHLM'), ('M-PC', 'CIIVS', 'HHMHL'),
    ('M-PR', 'SCVIU', 'MHMHH'), ('M-SU', 'UCVVVSSI', 'HHMHMLLH'), ('M-EQ', 'ICSVVSU', 'HHLMMMH'),
    ('M-PT', 'VSCCVVISVUV', 'MLHHHMHLLHM'), ('E-SO', 'UCIVCVVVVSS', 'HHHLHHLHMML'), ('E-DM', 'UCIVVI', 'HHHHMH'),
    ('E-PO', 'UIICVVVSC', 'HHMMMHMMM'), ('E-GR', 'UCVIVV', 'HHHHML'), ('E-IT', 'UVCSVC', 'HHHLLH'),
    ('B-SS', 'VCVVVIUS', 'HHMMMHHL'), ('B-IP', 'SVVV', 'MHHH'), ('B-SX', 'IVVVS', 'MHLML'),
    ('B-CP', 'VVSVSU', 'HMLLMM'), ('S-FO', 'CVUV', 'HHHH'), ('X-EI', 'VC', 'ML'), ('X-WA', 'V', 'L'), ('X-SE', 'V', 'L')
)
SELECT printf('%s-%02d', source, n) AS rule_id, source,
       MAP {'C': 'Completeness', 'V': 'Validity', 'S': 'Consistency', 'U': 'Uniqueness',
       'I': 'Integrity'}[dimensions[n]]
           AS dq_dimension,
       MAP {'H': 'High', 'M': 'Medium', 'L': 'Low'}[severities[n]] AS severity
FROM sources, unnest(generate_series(1, length(dimensions))) AS numbers (n)
