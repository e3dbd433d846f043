WITH approved (name, code, segment) AS (VALUES
    ('Digging', 'DIG', 'Building'), ('Site Grading', 'GRD', 'Building'), ('Lifting', 'LFT', 'Building'),
    ('Surfacing', 'SRF', 'Building'), ('Tools & Couplers', 'TLC', 'Building'),
    ('Surface Mining', 'SMN', 'Resources'), ('Deep Mining', 'DMN', 'Resources'), ('Timber', 'TMB', 'Resources'),
    ('Standby Power', 'SBP', 'Energy'), ('Harbor & Rig', 'HBR', 'Energy')
)
SELECT *, if(code IS NULL, NULL, min(family_id) OVER (PARTITION BY code)) AS survivor
FROM (
    SELECT DISTINCT ON (family_id) * FROM typed_hierarchy
    WHERE record_type = 'family' AND family_id IS NOT NULL ORDER BY row_no
)
LEFT JOIN approved ON replace(name_key(approved.name), ' ', '') = replace(name_key(family_name), ' ', '')
